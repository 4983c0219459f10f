"""A Merkle manifest of a dataset: one root digest, and for every row a proof that the root covers it.

Rows are leaves.  Within each group (a source, say) leaves stand in order, and
every ``ARITY`` consecutive nodes become their parent, the digest of their
digests, until one node is left.  The groups' last nodes are joined in the same
way to the root.

Only every ``KEPT_EVERY``-th level is stored.  The levels between two stored
ones fall into aligned subtrees of at most ``ARITY ** KEPT_EVERY`` nodes.  To
prove a row, each subtree's missing levels are computed again from its stored
nodes, the siblings on every node's way up are noted, and the levels are
dropped.  Subtrees have a fixed size, so neither a huge group nor a huge
dataset makes a large task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import read_table
from strata.operators.joins import attach_dimension
from strata.operators.windows import surrogate_key
from strata.session import stage

ARITY = 3
KEPT_EVERY = 4
SUBTREE = ARITY ** KEPT_EVERY
HIGHEST = 40  # levels above any number of rows that a 64-bit number can hold


def digest(*texts: Column) -> Column:
    """Lower-case hex SHA-256 of texts put together."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(columns: Sequence[str]) -> Column:
    """Digest of a row: every value as its size in bytes, a colon and its text; ``-`` for NULL."""
    def framed(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*map(framed, columns))


def parents(nodes: Column) -> Column:
    """The level above an array of digests."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(nodes, i * ARITY + 1, F.lit(ARITY)), "")))


def levels_above(nodes: Column, steps: Column) -> Column:
    """An array of levels: ``nodes`` and the ``steps`` levels above them."""
    counted = F.slice(F.array(*[F.lit(i) for i in range(KEPT_EVERY)]), F.lit(1), steps)
    return F.aggregate(counted, F.array(nodes), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def siblings(levels: Column, place: Column) -> Column:
    """For each level below the last, the digests left and right of a node's ancestor in its run of ``ARITY``."""
    def beside(nodes: Column, level: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(ARITY), level)).cast("int")
        left = own % ARITY
        return F.struct(F.array_join(F.slice(nodes, own - left + 1, left), "").alias("left"),
                        F.array_join(F.slice(nodes, own + 2, ARITY - 1 - left), "").alias("right"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to when combined with the siblings of ``proof``, level by level."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


@dataclass
class Forest:
    """Stored levels of many trees, lowest first; the last one holds a single node for each tree.

    Nodes have ``tree``, ``place`` (from 0) and ``digest``, with ``height``, the
    number of levels above the lowest in their tree.  The lowest level also keeps ``row``.
    """

    levels: list[DataFrame]

    @property
    def tops(self) -> DataFrame:
        return self.levels[-1].select("tree", "digest")

    def proofs(self, above: DataFrame) -> DataFrame:
        """``row``, ``digest`` and ``proof`` of every leaf; ``above`` has the proof of each tree's last node.

        Goes down from the last stored level: each subtree hands its own
        proof, after the siblings found inside it, to the nodes it is made of.
        """
        known = above.select("tree", F.lit(0).cast("long").alias("place"), "proof")
        for depth in reversed(range(len(self.levels) - 1)):
            inside = subtrees(self.levels[depth], depth).join(known, ["tree", "place"])
            nodes = inside.select("tree", "place", "levels", F.col("proof").alias("upper"), F.posexplode("nodes").alias("at", "node"))
            known = nodes.select("tree", (F.col("place") * SUBTREE + F.col("at")).alias("place"), "node.*",
                                 F.concat(siblings(F.col("levels"), F.col("at")), "upper").alias("proof"))
        return known


def subtrees(level: DataFrame, depth: int) -> DataFrame:
    """The aligned subtrees over one stored level: their nodes in order and all their levels up to the next stored one."""
    content = [c for c in level.columns if c not in ("tree", "place", "height")]
    grouped = level.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", F.struct(*content).alias("node")))).alias("sorted"),
        F.first("height").alias("height"))
    steps = F.greatest(F.lit(0), F.least(F.lit(KEPT_EVERY), F.col("height") - depth * KEPT_EVERY))
    return grouped.select("tree", F.col("block").alias("place"), "height", F.col("sorted.node").alias("nodes"),
                          levels_above(F.col("sorted.node.digest"), steps).alias("levels"))


def grow(leaves: DataFrame) -> Forest:
    """Build and store the levels of all trees from ``leaves`` (``tree``, ``place``, ``size``, ``digest``, ``row``).

    ``size`` is the number of leaves in the tree.
    """
    powers = F.array(*[F.lit(ARITY ** i) for i in range(HIGHEST) if ARITY ** i < 1 << 63])
    height = F.size(F.filter(powers, lambda p: p < F.col("size")))
    stored, _ = stage(leaves.select("tree", "place", height.alias("height"), "digest", "row"))
    levels = [stored]
    tallest = stored.agg(F.max("height")).first()[0] or 0
    for depth in range(-(-tallest // KEPT_EVERY) or 1):
        top = F.element_at(F.element_at("levels", -1), 1).alias("digest")
        levels.append(stage(subtrees(levels[-1], depth).select("tree", "place", "height", top))[0])
    return Forest(levels)


@dataclass
class Manifest:
    """Digests of all rows, grouped and joined to one root."""

    groups: Forest
    top: Forest

    @property
    def root(self) -> str | None:
        """The root digest; None for an empty dataset."""
        last = self.top.tops.first()
        return last and last["digest"]

    def proofs(self) -> DataFrame:
        """Every row's ``row`` struct, ``leaf``, ``subroot``, ``root`` and ``proof``, its siblings from the leaf up."""
        start = self.top.tops.select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
        above, n_groups = stage(self.top.proofs(start).select("row.tree", "proof", F.col("digest").alias("subroot")))
        proven = self.groups.proofs(above).select("tree", "row", F.col("digest").alias("leaf"), "proof")
        named = above.select(F.col("tree").alias("_tree"), "subroot")
        with_group = attach_dimension(proven, named, F.col("tree"), F.col("_tree"), n_groups)
        return with_group.select("row", "leaf", "subroot", F.lit(self.root).cast("string").alias("root"), "proof")


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str, kept: Sequence[str]) -> Manifest:
    """A manifest over ``rows``, whose digests stand in the column ``leaf``.

    Leaves of a group ascend by ``order``, NULL first, equal ones by digest;
    groups ascend bytewise, the NULL group first.  Equal rows are leaves of
    their own.  The columns ``kept`` come back with the proofs.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # sorts like the group, NULL first
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("_order"), F.col(leaf).alias("digest"),
                         F.struct(*kept).alias("row"))
    numbered = surrogate_key(leaves, [F.col("tree"), F.col("_order").asc_nulls_first(), F.col("digest")], "_number")
    sizes, n_groups = stage(numbered.groupBy("tree").agg(F.min("_number").alias("_first"), F.count(F.lit(1)).alias("size")))
    sizes = sizes.withColumnRenamed("tree", "_tree")
    placed = attach_dimension(numbered, sizes, F.col("tree"), F.col("_tree"), n_groups)
    groups = grow(placed.withColumn("place", F.col("_number") - F.col("_first")))
    tops = surrogate_key(groups.tops, [F.col("tree")], "_number").select(
        F.lit("").alias("tree"), (F.col("_number") - 1).alias("place"), F.lit(n_groups).cast("long").alias("size"), "digest",
        F.struct("tree").alias("row"))
    return Manifest(groups, grow(tops))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf's up to the root's."""
    return digest(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""))


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place under the dataset's root, and an audit with half of the documents altered.

    The audit takes the line ends out of every text whose document id has an
    even checksum, and folds the altered row with the proof of the stored one:
    ``verified`` tells whether the root still comes out.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, source_dir, "documents").select(columns)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    checked = docs.withColumn("leaf", leaf_digest(columns)) \
        .withColumn("text", F.when(altered, F.translate("text", "\n", "")).otherwise(F.col("text"))) \
        .select("doc_id", "source", "leaf", leaf_digest(columns).alias("found"))
    proven = build_manifest(checked, "source", "doc_id", "leaf", ["doc_id", "found"]).proofs()
    return proven.select(
        "row.doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.col("row.found"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
