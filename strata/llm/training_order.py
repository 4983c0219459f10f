"""Token sequences written in training order, in shards that are read front to back.

Texts are encoded and packed into sequences of one length.  A keyed Feistel
permutation gives every sequence its place in the training order: it shuffles
all places without storing or sorting a random number, the same key always
gives the same order, and numbers beyond the last place are sent through it
again until they fall inside.  Each task then writes a range of places as
shards, in which every sequence takes the same number of bytes, so a reader
finds any place by arithmetic and can go on where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strata.llm.sentencepiece_bpe import load_model
from strata.llm.text import byte_values, read_table
from strata.session import checkpoint_dir

SEQUENCE_TOKENS = 1024
SHARD_BYTES = 4 << 20
ROUNDS = 4
KEY = 2027
MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def tokenizer_of(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer of a model, loaded once per worker."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """Each of the numbers 0 to ``size`` - 1 at its place in the shuffled order."""
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**64, ROUNDS, dtype=np.uint64)
    out = places.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            mixed = (right ^ k) * MIX
            mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
            left, right = right, left ^ (mixed >> np.uint64(40) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def pack_sequences(docs: DataFrame, doc_id: str, text: str, model: bytes, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of ``length`` tokens: ``part``, ``place`` in it, ``tokens`` as bytes, and ``doc_ids``.

    Every task lays its texts end to end, each closed by the end token, and
    cuts the stream; the last sequence of a task is filled up with end tokens.
    Texts without tokens, NULL among them, leave nothing.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, place = tokenizer_of(model), TaskContext.get().partitionId(), 0
        width = np.uint16 if tokenizer.vocab_size() <= 1 << 16 else np.uint32
        stride, end = length * width().itemsize, np.array([tokenizer.eos_id()], dtype=width).tobytes()
        held, inside = bytearray(), []
        sequences, members = [], []

        def cut(size: int) -> None:
            sequences.append(bytes(held[:size]))
            members.append(list(inside))
            del held[:size]
            del inside[:-1 if held else None]

        def batch_of() -> pa.RecordBatch:
            nonlocal place
            rows = len(sequences)
            out = pa.RecordBatch.from_arrays([pa.array([part] * rows, pa.int32()), pa.array(range(place, place + rows), pa.int64()),
                                              pa.array(sequences, pa.binary()), pa.array(members, pa.list_(id_type))],
                                             ["part", "place", "tokens", "doc_ids"])
            place += rows
            sequences.clear()
            members.clear()
            return out

        id_type = None
        for batch in batches:
            id_type = batch.column("doc_id").type
            for name, value in zip(batch.column("doc_id").to_pylist(), byte_values(batch.column("text")), strict=True):
                ids = tokenizer.encode(value.decode())
                if ids:
                    held += np.array(ids, dtype=width).tobytes() + end
                    inside.append(name)
                while len(held) >= stride:
                    cut(stride)
                if len(sequences) * stride >= SHARD_BYTES:
                    yield batch_of()
        if held:
            held += end * ((stride - len(held)) // len(end))
            cut(stride)
        if sequences:
            yield batch_of()

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")) \
        .mapInArrow(pack, f"part int, place long, tokens binary, doc_ids array<{kind}>")


def write_training_order(sequences: DataFrame, folder: str, key: int = KEY, shard_bytes: int = SHARD_BYTES) -> None:
    """Write packed ``sequences`` to shards under ``folder`` in the order that ``key`` gives.

    A shard is one row: its number, its ``first_slot``, the ``stride`` in bytes
    of each sequence, all ``tokens`` one after the other, and the documents of
    every slot.  All shards but the last hold equally many sequences.
    """
    parts = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.max(F.length("tokens")).alias("stride")) \
        .orderBy("part").toPandas()  # one row for each task that packed sequences
    starts = np.zeros(parts["part"].max() + 1 if len(parts) else 1, dtype=np.int64)
    starts[parts["part"]] = parts["n"].cumsum() - parts["n"]
    total, stride = int(parts["n"].sum()), int(parts["stride"].max() if len(parts) else 1)
    per_shard = max(1, shard_bytes // stride)
    shards = max(1, -(-total // per_shard))

    @F.pandas_udf(LongType())
    def slot(part: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(permuted(starts[part] + place.to_numpy(), total, key))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tokens, ids, kind = -1, [], [], None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([shard * per_shard]), pa.array([stride], pa.int32()),
                                               pa.array([b"".join(tokens)], pa.binary()), pa.array([ids], pa.list_(kind))],
                                              ["shard", "first_slot", "stride", "tokens", "doc_ids"])

        for batch in batches:
            kind = batch.column("doc_ids").type
            for at, data, members in zip(*(batch.column(c).to_pylist() for c in ("slot", "tokens", "doc_ids")), strict=True):
                if at // per_shard != shard:
                    if tokens:
                        yield row()
                    shard, tokens, ids = at // per_shard, [], []
                tokens.append(data)
                ids.append(members)
        if tokens:
            yield row()

    kind = sequences.schema["doc_ids"].dataType.simpleString()
    ranges = min(shards, max(1, int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    placed = sequences.select(slot("part", "place").alias("slot"), "tokens", "doc_ids")
    by_range = placed.repartitionById(ranges, F.expr(f"cast((slot div {per_shard}) * {ranges} div {shards} as int)"))
    by_range.sortWithinPartitions("slot") \
        .mapInArrow(assemble, f"shard long, first_slot long, stride int, tokens binary, doc_ids array<{kind}>") \
        .write.option("compression", "zstd").parquet(folder)


def read_training_order(spark: SparkSession, folder: str, first_slot: int = 0, end_slot: int | None = None) -> DataFrame:
    """The sequences from ``first_slot`` up to ``end_slot``: ``slot``, ``shard``, ``offset`` in it, ``tokens``, ``doc_ids``.

    Only shards that hold such slots are read.
    """
    shards = spark.read.parquet(folder)
    held = F.size("doc_ids")
    if end_slot is not None:
        shards = shards.where(F.col("first_slot") < end_slot)
    rows = shards.where(F.col("first_slot") + held > first_slot) \
        .select("shard", "first_slot", "stride", F.col("tokens").alias("all"), F.posexplode("doc_ids").alias("at", "doc_ids"))
    offset = F.col("at") * F.col("stride")
    found = rows.select((F.col("first_slot") + F.col("at")).alias("slot"), "shard", offset.alias("offset"),
                        F.substring("all", offset + 1, F.col("stride")).alias("tokens"), "doc_ids")
    return found.where((F.col("slot") >= first_slot) & (F.lit(True) if end_slot is None else F.col("slot") < end_slot))


def documents_in_training_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each token sequence of all documents lies in the written shards, with a digest of its tokens."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/training-order-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    packed = pack_sequences(docs, "doc_id", "text", load_model())
    packed.write.option("compression", "zstd").parquet(f"{folder}/sequences")
    write_training_order(spark.read.parquet(f"{folder}/sequences"), f"{folder}/shards")
    return read_training_order(spark, f"{folder}/shards").select(
        "slot", "shard", "offset", F.sha2("tokens", 256).alias("tokens_sha256"), "doc_ids")
