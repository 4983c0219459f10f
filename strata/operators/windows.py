"""Ordered operators: latest version per key, validity repair, gap-free numbering, periods.

None of them moves a whole table into one partition.  Deduplication is an
aggregate with a map-side partial step, so a key holding a large share of the
rows is reduced before the shuffle; numbering 1..N numbers rows inside
sampled ranges and adds each range's offset instead of running a global
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import fold
from strata.session import shuffle_partitions, stage


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep one whole row per key: the one with the greatest ``order`` value.

    A NULL ``order`` loses to any value and wins only when every row of the
    key is NULL there.  Remaining ties are broken by the other columns, so the
    survivor does not depend on partitioning or input order.  Expressed as a
    ``max`` over a struct, the choice is pre-aggregated on the map side.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in keys]) \
        .select(*df.columns)


def next_in_group(df: DataFrame, group: Column, order: Sequence[str], value: str, name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same group in ``order`` (NULL first),
    or NULL for a group's last row; like ``lead`` over a window partitioned by ``group``.

    A window partitioned by the group would put a group holding a large share
    of the rows into one task.  Instead the rows are range-partitioned on the
    group and the order columns, so a large group is cut into consecutive
    chunks on several partitions, and each row's chunk is stored with it
    (under the shared checkpoint folder); ``lead`` runs per (group, chunk),
    and the last row of each chunk takes the first row of the group's next
    chunk from a small table with one row per (group, chunk).
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    sort = [F.col(c).asc_nulls_first() for c in order]
    chunked = (df.withColumn("_group", group)
               .repartitionByRange(n, F.col("_group").asc_nulls_first(), *sort)
               .withColumn("_chunk", F.spark_partition_id()))
    # Range bounds come from a sample, so the chunk of a row is fixed once by storing it; both
    # uses below then read the same assignment, also when tasks are retried.
    staged, _ = stage(chunked)
    in_chunk = Window.partitionBy("_group", "_chunk").orderBy(*sort)
    with_next = (staged.withColumn(name, F.lead(value).over(in_chunk))
                 .withColumn("_chunk_last", F.lead(F.lit(True)).over(in_chunk).isNull()))
    first_row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    firsts = staged.groupBy("_group", "_chunk").agg(F.min(first_row).alias("_first"))
    following = firsts.select(
        F.col("_group").alias("_g"), F.col("_chunk").alias("_c"),
        F.lead(F.col("_first._v")).over(Window.partitionBy("_group").orderBy("_chunk")).alias("_next_first"))
    joined = with_next.join(following, with_next["_group"].eqNullSafe(following["_g"])
                            & (with_next["_chunk"] == following["_c"]), "left")
    filled = F.when(F.col("_chunk_last"), F.col("_next_first")).otherwise(F.col(name))
    return joined.withColumn(name, filled).select(*df.columns, name)


def repair_validity(df: DataFrame, key: str = "prd_key", start: str = "prd_start_dt",
                    end: str = "prd_end_dt", tiebreak: Sequence[str] = ("prd_id",)) -> DataFrame:
    """Repair inverted validity ranges: an end before its start becomes the day before
    the next version's start (NULL when there is none).  Other ends, NULL included,
    become their date unchanged.

    Versions are grouped by the stored key compared ignoring case and trailing
    spaces, and ordered by start with NULL first.  Returns ``df`` with ``end``
    replaced by a date column.  The next version is found with
    ``next_in_group``, so a key with very many versions is not one task.
    """
    with_next = next_in_group(df, fold(key), [start, *tiebreak], start, "_next_start")
    repaired = F.when(F.col(end) < F.col(start), F.date_sub(F.col("_next_start").cast("date"), 1)) \
        .otherwise(F.col(end).cast("date"))
    return with_next.withColumn(end, repaired).drop("_next_start")


def surrogate_key(df: DataFrame, order: Sequence[Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..N without gaps in ``order``; rows tied on ``order`` take
    consecutive keys in an unspecified order.

    The rows are range-partitioned on ``order`` with bounds sampled from the
    data, so every task sorts about the same number of rows whatever values
    dominate; only rows tied on the whole order stay together.  Each row is
    stored with its partition and its place there, and a partition starts
    after the running count of all earlier ones, a table of one row per
    partition.  Since the sampled bounds are fixed by storing the rows, this
    starts a job; the result reads the stored rows.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    # monotonically_increasing_id holds the partition above bit 33 and the row's place in it below.
    placed, _ = stage(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                      .withColumn("_at", F.monotonically_increasing_id()))
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")) \
        .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), part == F.col("_part")) \
        .select(*df.columns, (F.col("_start") + place + 1).alias(name))


def version_periods(df: DataFrame, key: str, valid_from: str) -> DataFrame:
    """Type-2 history: one period per (key, valid_from) with its end and current flag.

    Rows with a ``valid_from`` become periods ending the day before the next
    later ``valid_from`` of the same key (NULL for the latest).  A key with no
    dated row keeps one undated, current row; undated rows of dated keys are
    ignored.  One representative row is kept per (key, valid_from), chosen by
    the largest remaining columns.  Deduplication is an aggregate, so repeated
    versions are reduced before the shuffle.
    """
    rest = [c for c in df.columns if c not in (key, valid_from)]
    versions = df.groupBy(key, valid_from).agg(F.max(F.struct(*[F.col(c) for c in rest])).alias("_v"))
    dated = F.max(F.col(valid_from).isNotNull().cast("int")).over(Window.partitionBy(key))
    w = Window.partitionBy(key).orderBy(F.col(valid_from).asc_nulls_first())
    periods = (versions.withColumn("_dated", dated)
               .where(F.col(valid_from).isNotNull() | (F.col("_dated") == 0))
               .withColumn("valid_to", F.date_sub(F.lead(F.col(valid_from)).over(w), 1))
               .withColumn("is_current", F.col("valid_to").isNull()))
    return periods.select(key, *[F.col(f"_v.{c}").alias(c) for c in rest], F.col(valid_from).alias("valid_from"),
                          "valid_to", "is_current")


def disjoint_periods(versions: DataFrame, key: Column, start: str, end: str, rank: str, kept: Sequence[str] = ()) -> DataFrame:
    """Cut overlapping validity periods so that every day of a key has one version at most.

    On each day the version with the latest ``start`` is taken, then the one with
    the greatest ``rank``; ``start`` and ``end`` are dates, both valid, and a NULL
    end means open.  Versions without a start, or ending before it, have no day.
    Returns ``key``, ``valid_from``, ``valid_to`` (never NULL), ``rank`` and ``kept``.
    Of versions with equal periods only one is looked at, so a key's share of the
    work is bounded by the calendar, not by its rows.
    """
    last = F.coalesce(F.col(end), F.lit("9999-12-31").cast("date"))
    best = versions.where(F.col(start) <= last).groupBy(key.alias("key"), F.col(start).alias("valid_from"), last.alias("valid_to")) \
        .agg(F.max(F.struct(rank, *kept)).alias("version"))
    in_order = F.array_sort(F.collect_list(F.struct("valid_from", "version", "valid_to")))

    def lay_over(laid: Column, new: Column) -> Column:
        def piece(old: Column, first: Column, until: Column) -> Column:
            return F.struct(first.alias("valid_from"), old["version"].alias("version"), until.alias("valid_to"))
        before = F.transform(laid, lambda p: piece(p, p["valid_from"], F.least(p["valid_to"], F.date_sub(new["valid_from"], 1))))
        after = F.transform(laid, lambda p: piece(p, F.greatest(p["valid_from"], F.date_add(new["valid_to"], 1)), p["valid_to"]))
        return F.filter(F.concat(before, F.array(new), after), lambda p: p["valid_from"] <= p["valid_to"])

    cut = best.groupBy("key").agg(in_order.alias("versions"))
    laid = F.aggregate(F.slice("versions", F.lit(2), F.size("versions")), F.slice("versions", 1, 1), lay_over)
    return cut.select("key", F.inline(laid)).select("key", "valid_from", "valid_to", "version.*")
