"""Benchmark decontamination with a positional index of the rarest test terms.

Each window of test words is looked up by its rarest term alone.  The index
holds where those terms occur in the corpus, each with the words around it.
Moving an occurrence back by the term's place in the window gives the place
where the whole window would have to start, and the words there are compared
one by one.  Neighbouring windows share their rarest term, so a passage of
test text needs few look-ups.

Altered passages are found by several rare terms of each stretch of an item:
their occurrences are moved back in the same way, and enough of them must agree
on about the same beginning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import ascii_lower, read_table, with_row_keys
from strata.session import stage

WINDOW = 10
STRETCH_TERMS = 8  # rare terms looked up for each stretch of an item; half of them near their places are a proximity match
NEAR_TERMS = 3  # fewest terms of a proximity match, unless the stretch has fewer
BROADCAST_BYTES = 16 << 20
# Everything in ASCII but digits and letters parts words; all other characters belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for NULL."""
    parts = F.split(F.concat(F.lit(" "), F.coalesce(ascii_lower(text), F.lit("")), F.lit(" ")), SEPARATORS)
    return F.slice(parts, 2, F.size(parts) - 2)


def _small(df: DataFrame, size: Column) -> DataFrame:
    """``df`` marked for broadcasting if its measured size is within the bound."""
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES else df


def term_counts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``n``, how often each ``term`` of the items occurs in all ``docs``; terms that never do are left out."""
    terms = items.select(F.explode("words").alias("term")).distinct()
    return docs.select(F.explode("words").alias("term")).join(_small(terms, F.length("term") + 24), "term") \
        .groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def rarest_terms(counts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """For each item the places of its rarest terms, with the windows that rely on each.

    ``item``, ``term``, ``place`` in the item's ``words``, the ``size`` of its
    windows and their ``starts``.  Rarity is the number of occurrences in
    ``counts``; of equally rare terms the first is taken.
    """
    placed = items.select("item", "words", F.posexplode("words").alias("place", "term"))
    size = F.least(F.size("words"), F.lit(window))
    ranked = placed.join(counts, "term", "left").groupBy("item").agg(
        F.first("words").alias("words"),
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("terms"))
    windows = ranked.withColumn("size", size).withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))))
    inside = F.transform(F.slice("terms", F.col("start") + 1, F.col("size")), lambda t: F.struct(t["n"], t["place"], t["term"]))
    return windows.withColumn("rarest", F.array_min(inside)).where(F.col("rarest.n") > 0) \
        .groupBy("item", F.col("rarest.term").alias("term"), F.col("rarest.place").alias("place")) \
        .agg(F.first("words").alias("item_words"), F.first("size").alias("size"), F.collect_list("start").alias("starts"))


def term_postings(docs: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """Where the given terms occur: ``doc``, ``term``, ``at``, and the words ``around`` from place ``first`` on."""
    wanted = _small(terms.select("term").distinct(), F.length("term") + 24)
    first = F.greatest(F.col("at") - (window - 1), F.lit(0))
    return docs.select("doc", "words", F.posexplode("words").alias("at", "term")).join(wanted, "term") \
        .select("doc", "term", "at", first.alias("first"), F.slice("words", first + 1, F.col("at") - first + window).alias("around"))


def stretch_terms(counts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The rarest terms of every stretch of two windows' length; stretches of an item begin a window apart.

    ``item``, ``stretch``, ``term``, its ``place`` in the item, a ``bit`` of its
    own, how many terms are ``needed`` for a match, and ``step``, by how many
    words they may be out of place: a tenth of the stretch.  Terms that ``counts``
    lacks are not looked up, but the others are still measured against the whole
    stretch.
    """
    n_words, at = F.col("n_words"), F.floor(F.col("place") / window)
    last = F.greatest(F.ceil((n_words - 2 * window) / window), F.lit(0))
    placed = items.select("item", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "term")) \
        .withColumn("stretch", F.explode(F.sequence(F.greatest(at - 1, F.lit(0)), F.least(at, last))))
    terms = placed.groupBy("item", "stretch", "n_words", "term").agg(F.min("place").alias("place")).join(counts, "term", "left")
    found = F.when(F.col("n").isNotNull(), F.struct("n", "place", "term"))
    ranked = terms.groupBy("item", "stretch", "n_words").agg(
        F.slice(F.array_sort(F.collect_list(found)), 1, STRETCH_TERMS).alias("terms"), F.least(F.count(F.lit(1)), F.lit(STRETCH_TERMS)).alias("wanted"))
    needed = F.greatest(F.ceil(F.col("wanted") / 2), F.least("wanted", F.lit(NEAR_TERMS)))
    step = F.greatest(F.floor(F.least(n_words, F.lit(2 * window)) / 10), F.lit(1))
    return ranked.where(F.size("terms") >= needed).select("item", "stretch", needed.alias("needed"), step.alias("step"), F.posexplode("terms").alias("rank", "t")) \
        .select("item", "stretch", "needed", "step", "t.term", "t.place", F.pow(F.lit(2), "rank").cast("long").alias("bit"))


def near_matches(docs: DataFrame, counts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Each ``doc`` and ``item`` where enough rare terms of a stretch stand about where the item has them.

    An occurrence moved back by its term's place gives where the item would
    begin.  Beginnings are dealt to overlapping bands, so those at most a step
    apart always meet in one, and every band counts its different terms.
    """
    terms, _ = stage(stretch_terms(counts, items, window))
    wanted = _small(terms, F.length("term") + 64)
    band = F.floor((F.col("at") - F.col("place")) / F.col("step"))
    return docs.select("doc", F.posexplode("words").alias("at", "term")).join(wanted, "term") \
        .select("doc", "item", "stretch", "needed", "bit", F.explode(F.array(band, band + 1)).alias("band")) \
        .groupBy("doc", "item", "stretch", "needed", "band").agg(F.bit_or("bit").alias("bits")) \
        .where(F.bit_count("bits") >= F.col("needed")).select("doc", "item").distinct()


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, altered: bool = True) -> DataFrame:
    """``docs`` rows (``doc``, ``words``) that share text with ``items`` rows (``item``, ``words``).

    ``starts`` holds the places where a whole window of the item begins, and
    ``size`` is the window's length; both are NULL in the rows of proximity
    matches, where the phrase may be altered.  An item shorter than ``window``
    words is one window; one without words matches nothing.  Proximity matches
    are looked for only if ``altered`` is set.
    """
    filled, _ = stage(items.where(F.size("words") > 0))
    counts, _ = stage(term_counts(docs, filled))
    terms, _ = stage(rarest_terms(counts, filled, window))
    postings, _ = stage(term_postings(docs, terms, window))
    found = postings.join(_small(terms, 16 * F.size("item_words") + 8 * F.size("starts") + 64), "term")
    origin = F.col("at") - F.col("place")

    def whole(start: Column) -> Column:
        begin = origin + start - F.col("first")
        return (begin >= 0) & (F.slice("around", F.greatest(begin, F.lit(0)) + 1, F.col("size")) == F.slice("item_words", start + 1, F.col("size")))

    hits = found.select("doc", "item", "size", F.transform(F.filter("starts", whole), lambda s: origin + s).alias("starts"))
    exact = hits.where(F.size("starts") > 0).groupBy("doc", "item").agg(
        F.first("size").alias("size"), F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"))
    return exact.unionByName(near_matches(docs, counts, filled, window), allowMissingColumns=True) if altered else exact


def contamination(docs: DataFrame, doc_id: str, text: str, items: DataFrame, item_id: str, item_text: str,
                  window: int = WINDOW, altered: bool = True) -> DataFrame:
    """How much of each document is benchmark text.

    Per row of ``docs``: ``n_words``, ``n_hit`` (words inside an occurrence of
    a window), ``n_items`` and ``items`` (items with occurring windows, as
    sorted strings), ``near_items`` (how many occur exactly or, with ``altered``,
    in altered form) and ``contaminated``.  NULL texts and texts without words have zeros.  Every row
    is matched by itself, whatever its id.  Different texts under one item id
    count as one item; an item without an id counts, but has no name to list.
    """
    worded = with_row_keys(docs.select(F.col(doc_id).alias("id"), words_of(F.col(text)).alias("words"))).withColumnRenamed("_row", "doc")
    named = items.select(F.col(item_id).cast("string").alias("name"), words_of(F.col(item_text)).alias("words")).distinct()
    tests = with_row_keys(named).withColumnRenamed("_row", "item")
    names = _small(tests.select("item", "name"), F.coalesce(F.length("name"), F.lit(0)) + 24)
    matches = benchmark_matches(worded.select("doc", "words"), tests.select("item", "words"), window, altered).join(names, "item")
    counted = F.struct("name", F.when(F.col("name").isNull(), F.col("item")).alias("unnamed"))
    spans = F.transform("starts", lambda s: F.sequence(s, s + F.col("size") - 1))
    exact = F.col("starts").isNotNull()
    per_doc = matches.groupBy("doc").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(F.when(exact, F.flatten(spans)))))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(exact, F.col("name")))).alias("items"),
        F.size(F.collect_set(F.when(exact, counted))).cast("long").alias("n_items"),
        F.size(F.collect_set(counted)).cast("long").alias("near_items"))
    return worded.select("doc", "id", F.size("words").cast("long").alias("n_words")) \
        .join(per_doc, "doc", "left").select(
            F.col("id").alias(doc_id), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.coalesce("near_items", F.lit(0)).alias("near_items"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark text found in each document, with a digest of the items it comes from."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = contamination(docs, "doc_id", "text", read_table(spark, source_dir, "benchmark"), "item_id", "text")
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated", "near_items")
