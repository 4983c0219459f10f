"""What the corpus operators share: table access, ASCII lower case, learning folds and Arrow batches of bytes."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import stage

# ASCII letters to lower case, every other byte kept.
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One stored table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def with_row_keys(df: DataFrame) -> DataFrame:
    """``df`` stored once with ``_row``, a number that no other row has, whatever its ids are."""
    return stage(df.withColumn("_row", F.monotonically_increasing_id()))[0]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters kept, accented capitals included."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def fold_of(doc_id: Column) -> Column:
    """A document's fold 0 to 4, fixed by its id alone."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5))


def byte_values(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """A text column as UTF-8 bytes; NULL is the empty text."""
    return [b"" if v is None else v for v in column.cast(pa.binary()).to_numpy(zero_copy_only=False)]


class Numbers(dict):
    """Consecutive numbers for words, given when a word is first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def runs(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose sizes add up to about ``limit``; one large item is a range of its own."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def starts_of(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts when items of these sizes lie one after the other."""
    return np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
