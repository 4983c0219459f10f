"""Line deduplication by site: drop the lines that a large share of a site's pages repeat.

For every site the pages containing a line are divided by all pages of the
site.  A line above the boilerplate ratio, such as a menu or a notice, is
dropped from all pages of that site and stays on sites where it is rare.  The
ratio falls with the length of the line: many pages may share a short everyday
sentence by chance, but hardly a long passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import read_table
from strata.session import stage

MAX_RATIO = 0.1  # greatest share of a site's pages that may hold a short line
SHORT_CHARS = 40  # for lines longer than this the ratio falls with the square of their length
MIN_PAGES = 5  # pages that must hold a line before it can be boilerplate, so that small sites keep their texts
BROADCAST_BYTES = 8 << 20


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_keys(text: Column) -> Column:
    """A 64-bit key and the length of each line, spaces around it ignored; blank lines have none."""
    trimmed = F.transform(_lines(text), lambda line: F.trim(line))
    return F.transform(F.filter(trimmed, lambda line: line != ""), lambda line: F.struct(F.xxhash64(line).alias("key"), F.length(line).alias("chars")))


def boilerplate_lines(pages: DataFrame, site: str, text: str, max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``site``, ``line_key``, ``pages`` and ``ratio`` of each site's boilerplate lines.

    A page stored several times counts once, and so does a line that a page
    repeats, so copies do not turn a text into boilerplate.  Counts are summed
    before rows move, so a site or line with a large share of all rows costs
    no more than any other.  ``max_ratio`` holds for lines of up to
    ``SHORT_CHARS`` characters; one of twice that length may be on a quarter as
    many pages.
    """
    known = pages.where(F.col(text).isNotNull()).select(F.col(site).alias("site"), F.array_distinct(_line_keys(F.col(text))).alias("keys"))
    distinct = known.groupBy("site", F.xxhash64("keys").alias("page")).agg(F.first("keys").alias("keys"))
    page = F.array(F.lit(None).cast("struct<key:bigint,chars:int>"))
    counted, _ = stage(distinct.select("site", F.explode(F.concat(page, "keys")).alias("line"))
                       .groupBy("site", F.col("line.key").alias("line_key"), F.col("line.chars").alias("chars")).agg(F.count(F.lit(1)).alias("pages"))
                       .where((F.col("pages") >= min_pages) | F.col("line_key").isNull()))
    totals = counted.where(F.col("line_key").isNull()).select(F.col("site").alias("of"), F.col("pages").alias("total"))
    ratio = F.col("pages") / F.col("total")
    longer = F.greatest(F.col("chars") / SHORT_CHARS, F.lit(1.0))
    return (counted.where(F.col("line_key").isNotNull()).join(totals, F.col("site").eqNullSafe(F.col("of")))
            .withColumn("ratio", ratio).where(F.col("ratio") * longer * longer > max_ratio).select("site", "line_key", "pages", "ratio"))


def drop_boilerplate(pages: DataFrame, site: str, text: str, max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``, and ``lines_dropped``.

    Other lines keep their order and spacing.  A page made of boilerplate lines
    alone is a copied page rather than a frame around a text, and keeps them
    all.  NULL and empty texts stay as they are; pages without a site count as
    one site.
    """
    lines, _ = stage(boilerplate_lines(pages, site, text, max_ratio, min_pages).groupBy("site")
                     .agg(F.collect_set("line_key").alias("_drop")).withColumnRenamed("site", "_site"))
    size = lines.agg(F.sum(8 * F.size("_drop") + 64)).first()[0] or 0
    joined = pages.join(F.broadcast(lines) if size <= BROADCAST_BYTES else lines, F.col(site).eqNullSafe(F.col("_site")), "left")
    kept = F.filter(_lines(F.col(text)), lambda line: ~F.array_contains("_drop", F.xxhash64(F.trim(line))))
    marked = joined.withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept))
    cut = F.exists("_kept", lambda line: F.trim(line) != "")
    dropped = F.when(cut, F.size(_lines(F.col(text))) - F.size("_kept")).otherwise(0)
    return marked.withColumns({"lines_dropped": F.coalesce(dropped, F.lit(0)),
                               text: F.when(cut, F.array_join("_kept", "\n")).otherwise(F.col(text))}) \
        .drop("_site", "_drop", "_kept")


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats on many pages."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, "source", "text").select("doc_id", "source", "lines_dropped", "text")
