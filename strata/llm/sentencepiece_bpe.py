"""SentencePiece encoding and decoding of whole texts, equal to the library's own merge order.

Merging pair by pair is replaced by a search.  An Aho-Corasick automaton lists
every vocabulary piece at every place of a segment; the search takes the
longest one and steps back to shorter ones.  Two pieces may stand side by side
only if merging their joined characters again gives just these two pieces, and
a sequence whose neighbours all pass this check is the one that merging
produces.  Places from which no such sequence goes on are kept in a bit field,
so none is tried twice.

Texts are cut into segments that no piece can cross, mostly single words, and
every distinct segment is encoded once per worker.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import byte_values, read_table, runs

SPACE = "▁"  # how pieces write a space
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED_SEGMENTS = 1_200_000  # per worker, for speed alone; at this size the memory starts afresh
BATCH_BYTES = 8 << 20


def load_model(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


class PieceEncoder(dict):
    """Token ids of segments as int32 bytes, computed when a segment is first asked for."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p, ids = self.processor, range(self.processor.vocab_size())
        self.byte_ids = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(p.is_byte, self.byte_ids)):
            raise ValueError("the model has no byte pieces, so it cannot encode every text")
        plain = [i for i in ids if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
        self.pieces = {p.id_to_piece(i): i for i in plain}
        self.score = {piece: p.get_score(i) for piece, i in self.pieces.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        lines = "" if any("\n" in piece for piece in self.pieces) else "\n"
        self.segments = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}{lines}]+|{SPACE}+|\n+")
        joined = {c for piece in self.pieces for last, c in pairwise(piece) if last.isalnum()}
        apart = "".join(c for c in string.punctuation if c not in joined)  # signs that no piece holds after a letter
        self.before_signs = re.compile(f"(?<=[^\\W_])(?=[{re.escape(apart)}])" if apart else "(?!)")

    def __missing__(self, segment: str) -> bytes:
        parts, ids = self.before_signs.split(segment), []
        if len(parts) == 1:
            for piece in self.split(segment):
                known = self.pieces.get(piece)
                ids += [self.byte_ids[b] for b in piece.encode()] if known is None else [known]
        encoded = np.array(ids, dtype=np.int32).tobytes() if ids else b"".join([self[part] for part in parts])
        if len(self) >= REMEMBERED_SEGMENTS:
            self.clear()
        if len(self.fits) >= REMEMBERED_SEGMENTS:
            self.fits.clear()
        self[segment] = encoded
        return encoded

    def encode(self, text: str) -> bytes:
        """The token ids of a whole text as int32 bytes."""
        return b"".join(map(self.__getitem__, self.segments.findall(self.processor.normalize(text))))

    def split(self, segment: str) -> list[str]:
        """The pieces of a segment, found by backtracking from the longest matches."""
        lengths: list[list[int]] = [[] for _ in segment]
        for end, size in self.automaton.iter(segment):
            lengths[end - size + 1].append(size)
        for at in lengths:  # matches of one start come with rising ends, so the longest is last
            if not at or at[0] != 1:
                at.insert(0, 1)  # a character without a piece of its own stands alone
        failed, taken, at = 0, [], 0
        options = [lengths[0].copy()] if segment else []
        while at < len(segment):
            while options[-1]:
                end = at + options[-1].pop()
                piece = segment[at:end]
                if not failed >> end & 1 and (not taken or self.side_by_side(taken[-1], piece)):
                    taken.append(piece)
                    at = end
                    options.append(lengths[at].copy() if at < len(segment) else [])
                    break
            else:
                failed |= 1 << at
                options.pop()
                at -= len(taken.pop())
        return taken

    def side_by_side(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces again ends in exactly these two."""
        found = self.fits.get((left, right))
        if found is None:
            found = self.fits[left, right] = self.merged(left + right) == [left, right]
        return found

    def merged(self, text: str) -> list[str]:
        """Pieces after merging neighbours, best score first and leftmost among equals."""
        parts = list(text)
        while True:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                        if a + b in self.score), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder of a model, with the segments that earlier tasks of the same worker have met."""
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, text: str, model: bytes, decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, and with ``decoded_text`` if asked for.

    Ids are those of the whole text without begin and end tokens.  A NULL text
    is encoded like an empty one: no ids, and an empty decoded text.
    """
    added = {"token_ids": "array<int>"} | ({"decoded_text": "string"} if decode else {})
    kept = [c for c in docs.columns if c not in added]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            texts = byte_values(batch.column("_text"))
            for a, b in runs([len(t) for t in texts], BATCH_BYTES):
                ids = [encoder.encode(t.decode()) for t in texts[a:b]]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
                out = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))]
                if decode:
                    out.append(pa.array([encoder.processor.decode(np.frombuffer(i, np.int32).tolist()) if i else ""
                                         for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(a, b - a) for c in kept] + out, [*kept, *added])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept),
                        *(f"{c} {t}" for c, t in added.items())])
    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias("_text")).mapInArrow(encoded, schema)


def token_digests(docs: DataFrame, text: str, model: bytes) -> DataFrame:
    """Per row of ``docs``: how many tokens its text has, and digests of the ids and of the text decoded from them."""
    whole = encode_texts(docs, text, model, decode=True)
    return whole.select(
        *[c for c in docs.columns if c != text],
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return token_digests(docs, "text", load_model())
