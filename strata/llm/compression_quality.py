"""Quality scores from compression: a text is good if a dictionary of good texts shortens it more.

One zstandard dictionary is built from good labelled texts and one from bad
ones.  A text is compressed with both, block by block, so that the dictionary
matters throughout a long text.  The difference of the compressed sizes,
divided by the text's size, becomes the probability of a good text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.labelled import HELD_OUT_FOLD, calibrate, every, labelled_sample, train_in_one_task
from strata.llm.text import byte_values, fold_of, read_table

PER_CLASS = 3000  # most labelled documents learned from, for good and bad each
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1000
SMALLEST_DICTIONARY, FEWEST_BLOCKS = 1024, 16  # below these zstandard cannot build one
LEVEL = 3
GOOD_FROM = 0.3  # score from which a text counts as good


def blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


def build_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of what recurs in ``texts``, smaller for fewer texts; a handful is taken as it is."""
    parts = [b for t in texts for b in blocks(t)]
    np.random.default_rng(5).shuffle(parts)
    size = min(DICTIONARY_BYTES, sum(map(len, parts)) // 8)
    if size < SMALLEST_DICTIONARY or len(parts) < FEWEST_BLOCKS:
        return b"".join(parts) or b" "
    return zstandard.train_dictionary(size, parts, level=LEVEL).as_bytes()


class SizeDifference:
    """Compressed size with the bad dictionary less that with the good one, per byte of text."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.compressors = []
        for data in (bad, good):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary))

    def __call__(self, text: bytes) -> float:
        bad, good = (sum(len(c.compress(b)) for b in blocks(text)) for c in self.compressors)
        return (bad - good) / max(1, len(text))


def fit_quality(texts: list[bytes], labels: np.ndarray, weights: np.ndarray, langs: list[str]) -> bytes:
    """Dictionaries from two thirds of the sample and a calibration on the rest, which they have not seen."""
    kept_back = every(3, labels)
    good, bad = (build_dictionary([t for t, y, k in zip(texts, labels, kept_back, strict=True) if y == of and not k])
                 for of in (1, 0))
    difference = SizeDifference(good, bad)
    values = np.array([difference(t) for t, k in zip(texts, kept_back, strict=True) if k])
    return pickle.dumps((good, bad, calibrate(values, labels[kept_back], weights[kept_back])))


def score_quality(docs: DataFrame, text: str, model: bytes) -> DataFrame:
    """``docs`` without ``text``, with ``score``: the probability that the text is good.

    Only the text decides.  Empty and NULL texts have a size difference of zero.
    """
    kept = [c for c in docs.columns if c not in (text, "score")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad, (slope, offset) = pickle.loads(model)
        difference = SizeDifference(good, bad)
        for batch in batches:
            values = np.array([difference(t) for t in byte_values(batch.column("_text"))], dtype=np.float64)
            score = 1 / (1 + np.exp(-np.clip(slope * values + offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(score)], [*kept, "score"])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "score double"])
    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias("_text")).mapInArrow(scored, schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, source_dir, "documents")
    model = train_in_one_task(labelled_sample(docs, read_table(spark, source_dir, "labels"), "quality", PER_CLASS), fit_quality)
    scored = score_quality(docs.select("doc_id", "text"), "text", model)
    return scored.select("doc_id", (fold_of(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
