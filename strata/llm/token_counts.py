"""Token counts of texts under a byte-level BPE vocabulary, without producing token ids.

A text is cut into words by the vocabulary's split rule, and no token crosses
such a word.  Each distinct word starts as one symbol per byte in a linked
list; a heap hands out the neighbouring pair with the lowest merge rank, the
leftmost of equals, until no pair can merge.  Every merge takes one symbol
away, so the count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import byte_values, read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# How byte-level vocabularies cut a text into words: English contractions, then letters, digits or
# signs with at most one space in front, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 1_000_000  # per worker, for speed alone; at this size the memory starts afresh


def load_vocabulary(path: str | None = None) -> str:
    """A tokenizer file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).read_text()


def byte_symbols() -> list[str]:
    """The character by which vocabulary files write each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenCounter(dict):
    """Token counts of words, computed when a word is first asked for."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        stated = json.loads(vocabulary)
        model, split = stated["model"], stated["pre_tokenizer"]
        plain = split["type"] == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        if model["type"] != "BPE" or not plain or stated["normalizer"] or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.symbols = byte_symbols()
        special = [t["content"] for t in stated["added_tokens"]]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in stated["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        # Strings of added tokens stand for one token each wherever they occur.
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.words = regex.compile(WORDS)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        symbols = [self.symbols[b] for b in word.encode()]
        self[word] = count = len(symbols) - self.merges(symbols)
        return count

    def merges(self, symbols: list[str]) -> int:
        """How many merges the symbols of one word allow, lowest rank first."""
        rank, end = self.rank, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(rank[pair], i, pair) for i, pair in enumerate(pairwise(symbols)) if pair in rank]
        heapq.heapify(heap)
        merged = 0
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if right == end or (symbols[left], symbols[right]) != pair:
                continue  # one of the two has merged with another neighbour since
            symbols[left], symbols[right] = pair[0] + pair[1], ""
            after[left] = after[right]
            if after[left] != end:
                before[after[left]] = left
            merged += 1
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b != end and (symbols[a], symbols[b]) in rank:
                    pair = symbols[a], symbols[b]
                    heapq.heappush(heap, (rank[pair], a, pair))
        return merged

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words.findall(part))) for part in parts)


@lru_cache(maxsize=1)
def counter_of(vocabulary: str) -> TokenCounter:
    """The counter of a vocabulary, with the words that earlier tasks of the same worker have met."""
    return TokenCounter(vocabulary)


def with_token_counts(docs: DataFrame, text: str, vocabulary: str, name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in ``name``.

    No begin, end or other special token is added.  A NULL or empty text has 0
    tokens; a column already called ``name`` is replaced; rows, repeated ones
    included, stay as they are.
    """
    kept = [c for c in docs.columns if c != name]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(vocabulary)
        for batch in batches:
            counts = [counter.count(t.decode()) for t in byte_values(batch.column("_text"))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(counts, pa.int64())], [*kept, name])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), f"`{name}` bigint"])
    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias("_text")).mapInArrow(counted, schema)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one training sequence."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = with_token_counts(docs, "text", load_vocabulary())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
