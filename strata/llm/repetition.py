"""Repetition rules: how much of a text lies inside n-grams and lines that it repeats.

Words are numbered per text and n-grams of every length get a rolling hash,
each length from the one before.  An n-gram can repeat only where its first
n - 1 words repeat, so each length looks only at the places the last one left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import Numbers, byte_values, read_table

# Greatest share of a text's word characters inside repeated n-grams of this many words, and inside repeated lines.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
BASE_NGRAM, MIN_WORDS, MAX_REPEATED_PERCENT = 5, 10, 20
SYMBOLS = b"#*$%&|<>"
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

COLUMNS = ["n_words long", "word_chars long", "n_symbols long", "n_dup_lines long", "n_repeat_words long",
           "line_share double", "ngram_shares array<double>"]


def repeated_windows(ids: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length, in rising order, the starts of all n-grams that occur twice or more."""
    keys = (ids.astype(np.uint64) + np.uint64(1)) * MULTIPLIER
    keys ^= keys >> np.uint64(29)
    at, value = np.arange(len(ids)), keys.copy()
    for n in range(1, max(lengths) + 1):
        if n > 1:
            inside = at + n <= len(ids)
            at = at[inside]
            value = value[inside] * MULTIPLIER + keys[at + n - 1]
            value ^= value >> np.uint64(31)
        if len(at):
            _, place, count = np.unique(value, return_inverse=True, return_counts=True)
            twice = count[place] > 1
            at, value = at[twice], value[twice]
        if n in lengths:
            yield n, at


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window of ``n`` words from one of ``starts``."""
    edge = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + n, -1)
    return np.cumsum(edge[:-1]) > 0


def measure(text: bytes, lengths: list[int]) -> tuple:
    """The repetition figures of one text, in the order of ``COLUMNS``."""
    words = text.split()
    number = Numbers()
    ids = number.of(words)
    chars = np.array([len(w.decode()) for w in number], dtype=np.int64)[ids] if words else ids
    total = int(chars.sum())
    seen, repeated_lines, repeated_chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
            repeated_chars += len(line.translate(None, BLANKS).decode())
        elif line.strip():
            seen.add(line)
    repeated_words, shares = 0, []
    for n, starts in repeated_windows(ids, sorted({BASE_NGRAM, *lengths})):
        inside = covered(starts, n, len(ids))
        if n == BASE_NGRAM:
            repeated_words = int(inside.sum())
        if n in lengths:
            shares.append(float(chars[inside].sum()) / total if total else 0.0)
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), total, symbols, repeated_lines, repeated_words, repeated_chars / total if total else 0.0, shares


def repetition_figures(docs: DataFrame, text: str, lengths: tuple[int, ...] = tuple(NGRAM_LIMITS)) -> DataFrame:
    """``docs`` without ``text``, with the counts and shares named in ``COLUMNS``.

    ``line_share`` is the share of word characters in lines equal to an
    earlier line, ``ngram_shares`` the share inside repeated n-grams for each
    of ``lengths``.  A NULL, empty or blank text has zeros throughout.
    """
    names = [c.split()[0] for c in COLUMNS]
    kept = [c for c in docs.columns if c != text and c not in names]
    wanted = sorted(set(lengths))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t, wanted) for t in byte_values(batch.column("_text"))]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            types = [pa.int64()] * 5 + [pa.float64(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept]
                                             + [pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*kept, *names])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *COLUMNS])
    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias("_text")).mapInArrow(measured, schema)


def judge_repetition(docs: DataFrame, text: str, ngram_limits: dict[int, float] | None = None,
                     line_limit: float = LINE_LIMIT) -> DataFrame:
    """The figures of ``repetition_figures`` with ``base_failed`` and ``kept``.

    ``base_failed``: under ten words, or over a fifth of the words in repeated
    five-word windows.  ``kept`` is false for those and for texts in which
    repeated lines or n-grams of any length cover more than their limit.
    """
    limits = dict(sorted((ngram_limits or NGRAM_LIMITS).items()))
    figures = repetition_figures(docs, text, tuple(limits))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    over = F.col("line_share") > line_limit
    for i, limit in enumerate(limits.values()):
        over |= F.col("ngram_shares")[i] > limit
    return figures.withColumn("base_failed", failed).withColumn("kept", ~(failed | over))


def document_repetition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition figures of every document and whether it is fit to train on."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return judge_repetition(docs, "text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "line_share", "ngram_shares")
