"""Frequent phrases of a corpus, counted exactly with an FM-index per shard, and scored as collocations.

A task reads its texts in shards and numbers the words of each.  A shard's
FM-index holds the words that stand before its suffixes, sorted (the
Burrows-Wheeler transform), once for reading forwards and once backwards.  A
phrase is an interval of either index, and adding a word on one side narrows
the one and shifts the other, so phrases are listed length by length with their
counts, up to the longest length wanted.  Shard counts are then added up.

Most word sequences are rare, and listing them would cost far more than the
text itself.  Three passes before therefore add up counts of words, pairs and
triples in tables of fixed size, addressed by hash.  What stays below the
smallest count with its whole cell cannot be part of a frequent phrase: texts are
cut at such words and pairs, and phrases with such triples are not extended.
Sequences that share a cell can only keep each other, so every frequent phrase is
counted in full; on a corpus that fills the tables, more rare phrases are listed.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import Numbers, byte_values, read_table
from strata.operators.joins import attach_dimension
from strata.session import stage

ENDS = b".,;:!?\n\x0b\x0c\r"  # no phrase goes across these
NO_LANGUAGE = "und"
SHARD_BYTES = 8 << 20
WORD_CELLS, PAIR_CELLS = 1 << 24, 1 << 26  # cells of the hash tables; one bit each is sent to the tasks
BROADCAST_PHRASES = 50_000  # more part counts than this are joined by shuffle
BITMAP_BITS = 8 * 4096  # how many positions one of Spark's bitmaps covers
# Upper case and phrase ends as one translation; a break is then written as a word of its own.
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + ENDS, string.ascii_lowercase.encode() + b"\n" * len(ENDS))
BREAK = b","


@dataclass
class Shard:
    """Word numbers of texts in one language, 0 for a break, with the distinct words and their hashes."""

    language: str
    words: list[bytes]
    ids: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        seed = xxhash.xxh32_intdigest(self.language)
        return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in self.words), np.uint64, len(self.words))


def shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[Shard]:
    """The texts of a task as shards of about ``shard_bytes`` each, one for every language in them."""
    held, size = {}, 0
    for batch in batches:
        for language, text in zip(batch.column("language").to_pylist(), byte_values(batch.column("text")), strict=True):
            held.setdefault(language, []).append(text)
            size += len(text)
            if size >= shard_bytes:
                yield from map(numbered, held, held.values())
                held, size = {}, 0
    yield from map(numbered, held, held.values())


def numbered(language: str, texts: list[bytes]) -> Shard:
    numbers = Numbers({BREAK: 0})
    parts = [np.zeros(1, np.int64)]
    for text in texts:
        parts += [numbers.of(text.translate(PLAIN).replace(b"\n", b" , ").split()), np.zeros(1, np.int64)]
    return Shard(language, list(numbers), np.concatenate(parts))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (second << np.uint64(31) | second >> np.uint64(33))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(29)


class Sieve:
    """One bit for every cell of a hash table: whether its sequences together reach the smallest count."""

    def __init__(self, cells: int, bitmaps: list) -> None:
        self.cells, self.bits = cells, np.zeros(max(cells, BITMAP_BITS) // 8, np.uint8)
        for number, bitmap in bitmaps:
            at = (number - 1) * BITMAP_BITS // 8
            self.bits[at:at + len(bitmap)] = np.frombuffer(bitmap, np.uint8)[:len(self.bits) - at]

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        cell = (hashes % np.uint64(self.cells)).astype(np.int64)
        return (self.bits[cell >> 3] >> (cell & 7) & 1).astype(bool)


def sieve(texts: DataFrame, cells: int, min_count: int, shard_bytes: int,
          counted: Callable[[Shard], tuple[np.ndarray, np.ndarray]]) -> Sieve:
    """Add up what ``counted`` finds in every shard (hashes and counts) cell by cell, and note the cells to keep."""
    def cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            hashes, counts = counted(shard)
            cell, place = np.unique(hashes % np.uint64(cells), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(
                np.bincount(place, counts, len(cell)).astype(np.int64))], ["cell", "n"])

    kept = texts.mapInArrow(cell_counts, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= min_count).select((F.col("cell").cast("long") + 1).alias("position"))
    bitmaps = kept.groupBy(F.bitmap_bucket_number("position").alias("number")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")))
    return Sieve(cells, bitmaps.collect())


def frequent_pairs(shard: Shard, words: Sieve) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions where two words that may be frequent follow each other, hashes of these pairs, and the words that may be."""
    hashes = shard.hashes
    kept = words.passes(hashes)
    kept[0] = False
    there = kept[shard.ids]
    at = np.flatnonzero(there[:-1] & there[1:])
    return at, pair_hashes(hashes[shard.ids[at]], hashes[shard.ids[at + 1]]), kept


class SuffixIndex:
    """The words standing before the sorted suffixes of a sequence, and where each suffix goes when it takes that word in.

    Suffixes are sorted by their first ``depth`` words, which is all that phrases of this length need.
    """

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        rank, known = ids, 1
        while known < depth:
            ahead = np.concatenate([rank[known:], np.zeros(known, np.int64)])
            rank = np.unique(rank * (rank.max() + 1) + ahead, return_inverse=True)[1]
            known *= 2
        self.before = ids[np.argsort(rank, kind="stable") - 1]
        self.step = np.empty(len(ids), np.int64)
        self.step[np.argsort(self.before, kind="stable")] = np.arange(len(ids))


def extended(index: SuffixIndex, at: np.ndarray, other: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every interval by every word before it: owner, word, and the new intervals in ``index`` and in the opposite one."""
    begin = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(at)), size)
    rows = np.arange(len(owner)) + (at - begin)[owner]
    word = index.before[rows]
    order = np.lexsort((word, owner))
    owner, word, rows = owner[order], word[order], rows[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])]))
    count = np.diff(np.concatenate([first, [len(rows)]]))
    # In the opposite index, the extensions of a phrase stand in the order of the added word, breaks first.
    shifted = other[owner[first]] + first - begin[owner[first]]
    real = word[first] > 0
    first = first[real]
    return owner[first], word[first], index.step[rows[first]], shifted[real], count[real]


def phrases_of(ids: np.ndarray, longest: int,
               promising: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All phrases of 2 to ``longest`` words in a sequence that starts and ends with a break: word numbers and counts.

    Phrases that are not ``promising`` are left out, with all that extend them.
    """
    counts = np.bincount(ids)
    found = np.flatnonzero(counts)[1:]
    if not len(found):
        return
    forwards, backwards = SuffixIndex(ids, longest), SuffixIndex(ids[::-1], longest)
    start, size = (np.cumsum(counts) - counts)[found], counts[found]
    front, back, found = start, start, found[:, None]
    for length in range(2, longest + 1):
        if length % 2:
            owner, word, front, back, size = extended(forwards, front, back, size)
            found = np.column_stack([word, found[owner]])
        else:
            owner, word, back, front, size = extended(backwards, back, front, size)
            found = np.column_stack([found[owner], word])
        if promising:
            chosen = promising(found)
            found, front, back, size = found[chosen], front[chosen], back[chosen], size[chosen]
        if not len(found):
            return
        yield found, size


def joined(words: pa.Array, found: np.ndarray) -> pa.Array:
    """Phrases as text, their words separated by a space."""
    return pc.binary_join_element_wise(*[words.take(pa.array(c)) for c in found.T], b" ").cast(pa.string())


def count_phrases(docs: DataFrame, text: str, language: str, min_count: int = 30, longest: int = 4,
                  shard_bytes: int = SHARD_BYTES, word_cells: int = WORD_CELLS, pair_cells: int = PAIR_CELLS) -> DataFrame:
    """Every phrase of 1 to ``longest`` words that occurs ``min_count`` times or more in texts of one language.

    Returns ``language``, ``phrase``, ``n_words``, ``count`` and the greatest
    counts of the phrase with one more word on its left and on its right
    (``left_extension``, ``right_extension``; 0 if all are below ``min_count``).
    The row without a phrase has the count of all words.  Words are separated
    by spaces and tabs, A-Z count as a-z, and phrases end at ``ENDS``.
    Texts that are NULL or empty have no words; repeated rows count each time;
    a NULL language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(language), F.lit(NO_LANGUAGE)).alias("language"), F.col(text).alias("text")) \
        .where(F.col("text").isNotNull())

    def word_counts(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        return shard.hashes[1:], np.bincount(shard.ids, minlength=len(shard.words))[1:]

    words = sieve(texts, word_cells, min_count, shard_bytes, word_counts)

    def pair_counts(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        _, hashes, _ = frequent_pairs(shard, words)
        return hashes, np.ones(len(hashes), np.int64)

    pairs = sieve(texts, pair_cells, min_count, shard_bytes, pair_counts)

    def triple_counts(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        at, hashes, _ = frequent_pairs(shard, words)
        passed = pairs.passes(hashes)
        at, hashes = at[passed], hashes[passed]
        following = np.flatnonzero(np.diff(at) == 1)
        triples = pair_hashes(hashes[following], shard.hashes[shard.ids[at[following] + 2]])
        return triples, np.ones(len(triples), np.int64)

    triples = sieve(texts, pair_cells, min_count, shard_bytes, triple_counts)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            def rows(phrases: pa.Array, length: int, counts: np.ndarray, language: str = shard.language) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([
                    pa.array([language] * len(counts), pa.string()), phrases, pa.array(np.full(len(counts), length, np.int32)),
                    pa.array(counts.astype(np.int64))], ["language", "phrase", "n_words", "count"])

            def promising(found: np.ndarray, word: np.ndarray = shard.hashes) -> np.ndarray:
                chosen = np.ones(len(found), bool)
                for a, b, c in zip(found.T, found.T[1:], found.T[2:], strict=False):
                    chosen &= triples.passes(pair_hashes(pair_hashes(word[a], word[b]), word[c]))
                return chosen

            at, hashes, kept = frequent_pairs(shard, words)
            counts, text_words = np.bincount(shard.ids, minlength=len(kept)), pa.array(shard.words, pa.binary())
            yield rows(pa.nulls(1, pa.string()), 0, counts[1:].sum(keepdims=True))
            single = np.flatnonzero(kept)
            yield rows(text_words.take(pa.array(single)).cast(pa.string()), 1, counts[single])
            at = at[pairs.passes(hashes)]
            # What is left: runs of words in which all neighbours may be frequent pairs, with a break after each.
            ends = np.flatnonzero(np.diff(at, append=-1) != 1)
            places = np.insert(at, ends + 1, at[ends] + 1)
            left = np.insert(shard.ids[places], np.cumsum(np.diff(ends, prepend=-1) + 1), 0)
            for found, size in phrases_of(np.concatenate([[0], left]), longest, promising):
                yield rows(joined(text_words, found), found.shape[1], size)

    total, _ = stage(texts.mapInArrow(listed, "language string, phrase string, n_words int, count bigint")
                     .groupBy("language", "phrase", "n_words").agg(F.sum("count").alias("count"))
                     .where((F.col("count") >= min_count) | F.col("phrase").isNull()))
    return with_extensions(total)


def with_extensions(phrases: DataFrame) -> DataFrame:
    """Each phrase with the greatest counts of the phrases that have one more word on its left or right."""
    word, none = F.split("phrase", " "), F.lit(0).cast("long")
    own = F.struct("phrase", "n_words", "count", none.alias("on_left"), none.alias("on_right"))

    def inner(start: int, on_left, on_right):
        part = F.array_join(F.slice(word, F.lit(start), F.col("n_words") - 1), " ")
        return F.struct(part.alias("phrase"), (F.col("n_words") - 1).alias("n_words"), none.alias("count"),
                        on_left.alias("on_left"), on_right.alias("on_right"))

    longer = F.array(own, inner(2, F.col("count"), none), inner(1, none, F.col("count")))
    spread = phrases.select("language", F.inline(F.when(F.col("n_words") > 1, longer).otherwise(F.array(own))))
    return spread.groupBy("language", "phrase", "n_words").agg(
        F.max("count").alias("count"), F.max("on_left").alias("left_extension"), F.max("on_right").alias("right_extension"))


def collocations(phrases: DataFrame, covered_percent: int = 80) -> DataFrame:
    """Phrases of two words or more with ``score``: how much of their parts' occurrences they make up, in millionths.

    ``phrases`` is what ``count_phrases`` returns.  A phrase is cut in two at
    the place that gives the lowest score, 2,000,000 x its count / the sum of
    both parts' counts (``left_count``, ``right_count``), rounded down.  Phrases
    are left out if one longer phrase around them has at least
    ``covered_percent`` of their count.
    """
    longest = F.greatest("left_extension", "right_extension").cast("decimal(38,0)")
    alone = phrases.where((F.col("n_words") > 1) & (longest * 100 < F.col("count").cast("decimal(20,0)") * covered_percent))
    word = F.split("phrase", " ")
    cuts = alone.select("language", "phrase", "count", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"),
                        word.alias("words"), "n_words")
    key = F.concat_ws("\t", "language", "phrase")  # no phrase holds a tab
    parts = phrases.where(F.col("phrase").isNotNull()).select(key.alias("part"), F.col("count").alias("part_count"))
    known, n_parts = stage(parts)
    for side, at, size in (("left", F.lit(1), F.col("cut")), ("right", F.col("cut") + 1, F.col("n_words") - F.col("cut"))):
        part = F.concat_ws("\t", "language", F.array_join(F.slice("words", at, size), " "))
        cuts = attach_dimension(cuts.withColumn("_part", part), known, F.col("_part"), F.col("part"), n_parts, BROADCAST_PHRASES) \
            .drop("_part", "part").withColumnRenamed("part_count", f"{side}_count")
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(count AS DECIMAL(20,0)) DIV (left_count + right_count)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "left_count", "right_count")).alias("lowest")
    return cuts.groupBy("language", "phrase", "count").agg(lowest).select("language", "phrase", "count", "lowest.*")


def document_collocations(spark: SparkSession, source_dir: str, top: int = 2000) -> DataFrame:
    """The strongest collocations of every language, with the counts behind their scores."""
    phrases, _ = stage(count_phrases(read_table(spark, source_dir, "documents"), "text", "lang"))
    best = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("count"), "phrase")
    ranked = collocations(phrases).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    words = phrases.where(F.col("phrase").isNull()).select("language", F.col("count").alias("n"))
    return ranked.join(words, "language").select(
        F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"),
        F.col("left_count").alias("l"), F.col("right_count").alias("r"), "n", "score")
