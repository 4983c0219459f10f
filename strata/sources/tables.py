"""Warehouse storage: layers as databases, tables as Parquet folders, safe full refresh.

Each layer (bronze, silver, gold) is a database ``<prefix>_<layer>`` in the
session catalog.  A table is an external Parquet table whose location is one
*version folder* under ``<root>/<layer>/<table>/``.  A refresh writes the new
contents to a fresh version folder and repoints the table only after the write
succeeded, so a failed load leaves the previous contents readable and a rerun
replaces rather than appends.

Tables that deliveries are merged into (``MERGE_KEYS``) are kept in *parts*: rows
are dealt by a hash of their key to a fixed number of catalog partitions, each
with a location of its own.  A merge writes the parts it touches anew and
repoints only these.

A warehouse object knows the version folders made through it.  ``reset_layers``
removes their files; versions from earlier sessions are left to the storage's
own retention.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from strata.functions.cleanse import fold
from strata.schemas import TEXT_LIMIT
from strata.session import checkpoint_dir

LAYERS = ("bronze", "silver", "gold")
# Tables kept in parts, with the columns of the key that decides a row's part (case and trailing spaces ignored).
MERGE_KEYS = {("silver", "crm_sales_details"): ("sls_ord_num", "sls_prd_key")}
PART = "merge_part"
PARTS_PROPERTY = "strata.parts"
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32


@dataclass
class Warehouse:
    """Where a warehouse keeps its tables: a storage root and a database-name prefix.

    ``parts`` is the number of parts that new tables with a merge key get.  It
    stays with the table, so choose it for the size the table will reach: a part
    is the least that a merge rewrites.
    """

    spark: SparkSession
    root: str
    prefix: str = "dwh"
    parts: int = 16
    made: list[str] = field(default_factory=list, repr=False)

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def table_root(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def new_version_path(self, layer: str, table: str) -> str:
        path = f"{self.table_root(layer, table)}/v-{uuid.uuid4().hex}"
        self.made.append(path)
        return path


def fresh_warehouse(spark: SparkSession, prefix: str | None = None) -> Warehouse:
    """A new, empty warehouse under the session's shared checkpoint folder."""
    tag = uuid.uuid4().hex[:12]
    root = f"{checkpoint_dir(spark).rstrip('/')}/strata-warehouse-{tag}"
    return Warehouse(spark, root, prefix or f"dwh_{tag}")


def init_layers(wh: Warehouse, reset: bool = False) -> None:
    """Create the three layer databases; with ``reset``, drop them first with all they hold (see ``reset_layers``)."""
    if reset:
        reset_layers(wh)
    for layer in LAYERS:
        wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.database(layer)} "
                     f"LOCATION '{wh.root.rstrip('/')}/{layer}/_database'")


def reset_layers(wh: Warehouse) -> None:
    """Drop the layers with their tables and views, then remove every version folder made through ``wh``.

    Superseded versions and what failed writes left are removed too.  Nothing
    outside these folders is touched.
    """
    for layer in LAYERS:
        wh.spark.sql(f"DROP DATABASE IF EXISTS {wh.database(layer)} CASCADE")
    while wh.made:
        delete_path(wh.spark, wh.made[-1])
        wh.made.pop()  # only now, so that a reset that stopped here can be repeated


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def define_table(wh: Warehouse, layer: str, name: str, schema: StructType) -> str:
    """Drop the table if present and recreate it empty, at a fresh location."""
    location = wh.new_version_path(layer, name)
    columns, parted = _ddl_columns(schema), ""
    if (layer, name) in MERGE_KEYS:
        columns += f", {PART} int"
        parted = f"PARTITIONED BY ({PART}) TBLPROPERTIES ('{PARTS_PROPERTY}' = '{wh.parts}')"
    else:
        wh.spark.createDataFrame([], schema).write.parquet(location)
    wh.spark.sql(f"DROP TABLE IF EXISTS {wh.qualified(layer, name)}")
    wh.spark.sql(f"CREATE TABLE {wh.qualified(layer, name)} ({columns}) USING parquet {parted} LOCATION '{location}'")
    return location


def table_exists(wh: Warehouse, layer: str, name: str) -> bool:
    return wh.spark.catalog.tableExists(wh.qualified(layer, name))


def ensure_table(wh: Warehouse, layer: str, name: str, schema: StructType) -> None:
    """Create the table empty unless it already exists."""
    if not table_exists(wh, layer, name):
        define_table(wh, layer, name, schema)


def scan_table(wh: Warehouse, layer: str, name: str) -> DataFrame:
    """Read a whole table or view by layer and name, without the number of a row's part."""
    return wh.spark.table(wh.qualified(layer, name)).drop(PART)


def conform_schema(df: DataFrame, schema: StructType, text_limit: int = TEXT_LIMIT) -> DataFrame:
    """Take ``schema``'s columns by name, in its order and types, failing on long text.

    Any text value longer than ``text_limit`` characters once trailing spaces
    are removed makes the job fail before anything is written.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, StringType):
            too_long = F.length(F.rtrim(c)) > F.lit(text_limit)
            message = F.lit(f"text over {text_limit} characters in column {f.name}")
            c = F.when(too_long, F.raise_error(message).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _folder(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as this system takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process has written."""
    files, place = _folder(spark, path)
    files.delete(place, True)


def data_files(wh: Warehouse, layer: str, name: str) -> set[str]:
    """All data files in a table's storage, those of superseded versions included."""
    files, place = _folder(wh.spark, wh.table_root(layer, name))
    found = set()
    if files.exists(place):
        each = files.listFiles(place, True)
        while each.hasNext():
            found.add(each.next().getPath().toString())
    return {f for f in found if f.endswith(".parquet")}


@contextmanager
def open_files(spark: SparkSession, limit: int) -> Iterator[None]:
    """Let a task keep a file open for each of up to ``limit`` values of ``partitionBy``.

    By default it has one open at a time and sorts all its rows for that, which
    spills once they outgrow its memory.  With more values it sorts the rest.
    """
    before = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, limit)
    try:
        yield
    finally:
        spark.conf.set(WRITERS, before)


def write_version(wh: Warehouse, df: DataFrame, layer: str, name: str, by: Sequence[str] = ()) -> tuple[str, int]:
    """Write ``df`` to a fresh version folder; returns the folder and the rows written.

    The rows are counted during the write (an observed metric, no extra pass).
    If the write fails, the partly written folder is removed.
    """
    location = wh.new_version_path(layer, name)
    obs = Observation(f"rows_{uuid.uuid4().hex[:12]}")
    try:
        with open_files(wh.spark, OPEN_FILES):
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy(*by).parquet(location)
    except Exception:
        delete_path(wh.spark, location)
        raise
    return location, int(obs.get["rows"])


def point_table(wh: Warehouse, layer: str, name: str, *locations: str) -> None:
    """Let a table show the files of another folder from now on; of several folders, of one after the other."""
    for location in locations:
        wh.spark.sql(f"ALTER TABLE {wh.qualified(layer, name)} SET LOCATION '{location}'")
    wh.spark.catalog.refreshTable(wh.qualified(layer, name))


def full_refresh(wh: Warehouse, df: DataFrame, layer: str, name: str) -> int:
    """Replace the table's contents with ``df``; returns the rows written.

    The table is repointed only after the write finished; if the write fails,
    it keeps its previous contents.
    """
    if (layer, name) in MERGE_KEYS:
        return replace_parts(wh, df.withColumn(PART, part_of(wh, layer, name)), layer, name, whole=True)
    location, rows = write_version(wh, df, layer, name)
    point_table(wh, layer, name, location)
    return rows


def part_of(wh: Warehouse, layer: str, name: str, key: Sequence[Column] | None = None) -> Column:
    """The part of a stored table that a row belongs to, by its merge key (by default that of the table's own columns)."""
    parts = wh.spark.sql(f"SHOW TBLPROPERTIES {wh.qualified(layer, name)} ('{PARTS_PROPERTY}')").first()["value"]
    key = key or [fold(c) for c in MERGE_KEYS[layer, name]]
    return F.pmod(F.xxhash64(*key), F.lit(int(parts))).cast("int")


def replace_parts(wh: Warehouse, df: DataFrame, layer: str, name: str, whole: bool = False) -> int:
    """Replace the parts of a table that occur in ``df`` (in its column ``PART``); returns the rows written.

    All rows are written before the first part is repointed, and the other
    parts keep their files.  With ``whole``, parts absent from ``df`` become empty.
    Rows are not shuffled for this: every task writes a file for each part it meets.
    Parts are repointed one by one, so repeat a call that was stopped there.
    """
    table = wh.qualified(layer, name)
    location, rows = write_version(wh, df, layer, name, [PART])
    written = {r[0] for r in wh.spark.read.schema(df.schema).parquet(location).select(PART).distinct().collect()}
    known = {int(r[0].split("=")[1]) for r in wh.spark.sql(f"SHOW PARTITIONS {table}").collect()}

    def at(part: int) -> str:
        return f"LOCATION '{location}/{PART}={part}'"

    for part in sorted(written & known):
        wh.spark.sql(f"ALTER TABLE {table} PARTITION ({PART} = {part}) SET {at(part)}")
    if written - known:
        added = " ".join(f"PARTITION ({PART} = {part}) {at(part)}" for part in sorted(written - known))
        wh.spark.sql(f"ALTER TABLE {table} ADD {added}")
    if whole and known - written:
        gone = ", ".join(f"PARTITION ({PART} = {part})" for part in sorted(known - written))
        wh.spark.sql(f"ALTER TABLE {table} DROP {gone}")
    wh.spark.catalog.refreshTable(table)
    return rows


def publish_view(wh: Warehouse, layer: str, name: str, select: str, comments: dict[str, str]) -> None:
    """Create or replace a view in a layer's database from the text of a SELECT.

    The statement is resolved anew on every read, so the view follows tables
    that are reloaded.  ``comments`` names its columns in order, each with its
    description.
    """
    cols = ", ".join(f"`{c}` COMMENT '{_quote(text)}'" for c, text in comments.items())
    wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.qualified(layer, name)} ({cols}) AS {select}")


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
