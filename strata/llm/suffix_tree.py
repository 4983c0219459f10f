"""Language-model scores from a probabilistic suffix tree over words.

The tree holds contexts of different lengths.  A context is counted if the
corpus repeats it often enough, and kept if the words that follow it differ
clearly from those that follow its longest kept suffix.  A word is scored by
the longest kept context before it; what that context has not seen often is
left to the next shorter one, down to the smoothed word frequencies.

Frequent contexts and the words they predict hold a minimum share of the
corpus, so this top of the tree has a bounded size and every task can hold it.
Everything below grows with the corpus.  A rare context, one word longer than
the longest frequent one before a token, is learned from its second occurrence
on: all tokens are dealt by their rare context, so that one task sees what
follows it, tests it and scores the tokens after it.  Rare words are looked up
by a join.  Because both are rare, no key is large.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import LOWER, byte_values, fold_of, read_table, runs
from strata.session import stage

HELD_OUT_FOLD = 1
END = b"\n"  # the token that closes every text; no word holds a line break
WORD_SHARE = 1e-6  # a word with this share of all tokens is held by every task: a million words at most
ENTRY_SHARE = 1e-5  # a context predicts words that follow it in this share of the learned tokens
CONTEXT_SHARE = 1e-4  # a context has this share of the learned tokens
DEPTH = 2  # longest context in words
DISTINCT_WORDS = 400_000  # words counted in memory before the counts are handed over
RUN_BYTES = 4 << 20
ROW_BYTES = 128  # counted for a text beside its length, so that a run holds at most 32,768 texts
RARE_CONTEXT_COUNT = 2  # a rare context is learned if the learned texts hold it this often
TOKENS_PER_BUCKET = 1_000_000  # tokens dealt to one group of rare contexts
MIX = np.uint64(0x9E3779B97F4A7C15)
RARE_WORD = 65_535  # the symbol that stands for all words not held by the tasks
STEPS = 256  # log10 probabilities are dealt in steps of one in so many
PACKED = [np.uint32, np.uint16, np.uint16, np.uint16]  # context, symbol, log probability, text and its learning mark


@dataclass
class Level:
    """Contexts of one length with the words they predict, sorted by ``context * words + word``."""

    suffix: np.ndarray  # per context, its place on the level above without its first word
    total: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    log_p: np.ndarray = field(default_factory=lambda: np.zeros(0))
    child: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # per entry, its place among longer contexts
    kept: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))
    rest: np.ndarray = field(default_factory=lambda: np.zeros(0))  # log10 of what a context leaves to its suffix


class SuffixTree:
    """Frequent words with their probabilities, and the levels of contexts above them."""

    def __init__(self, words: list[bytes], learned: np.ndarray, tokens: int, distinct: int) -> None:
        self.number = {w: i for i, w in enumerate(words)}
        self.learned, self.tokens, self.distinct = learned, tokens, distinct
        keys = np.arange(len(words), dtype=np.int64)
        root = Level(np.zeros(1, np.int64), np.array([tokens]), keys, learned, self.base(learned))
        root.kept, root.rest = np.ones(1, bool), np.zeros(1)
        self.levels = [root]
        self._branch(root)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of words by their learned frequency alone."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def _branch(self, level: Level) -> None:
        heavy = level.counts >= max(2, CONTEXT_SHARE * self.tokens)
        if level is self.levels[0] and END in self.number:
            heavy[self.number[END]] = False
        level.child = np.where(heavy, np.cumsum(heavy) - 1, -1)

    def entry(self, level: Level, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The place of each word among those its context predicts, or -1."""
        if not len(level.keys):
            return np.full(len(word), -1)
        key = context * len(self.number) + word
        at = np.minimum(np.searchsorted(level.keys, key), len(level.keys) - 1)
        return np.where((context >= 0) & (word >= 0) & (level.keys[at] == key), at, -1)

    def longer(self, level: Level, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The context one word longer that ``word`` makes of ``context``, or -1."""
        at = self.entry(level, context, word)
        return np.where(at >= 0, level.child[at], -1) if len(level.child) else at

    def log_prob(self, depth: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log10 probability of each word after its context; for words not held here, only what leads to the root."""
        out, waiting = np.zeros(len(word)), np.arange(len(word))
        for level in reversed(self.levels[:depth + 1]):
            at = self.entry(level, context, word[waiting])
            kept = level.kept[context]
            found = kept & (at >= 0)
            out[waiting[found]] += level.log_p[at[found]]
            out[waiting[kept & ~found]] += level.rest[context[kept & ~found]]
            waiting, context = waiting[~found], level.suffix[context[~found]]
        return out

    def grow(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add the next level from what follows its contexts, keeping contexts that pass the divergence test."""
        above, depth = self.levels[-1], len(self.levels)
        parents = np.flatnonzero(above.child >= 0)
        context, word = np.divmod(above.keys[parents], len(self.number))
        suffix = np.zeros(len(parents), np.int64) if depth == 1 else \
            self.longer(self.levels[-2], above.suffix[context], word)
        order = np.argsort(keys)
        level = Level(suffix, above.counts[parents], keys[order], counts[order])
        of, follows = np.divmod(level.keys, len(self.number))
        share = level.counts / (level.total[of] + 1.0)
        shorter = 10 ** self.log_prob(depth - 1, suffix[of], follows)
        size = len(suffix)
        left = 1 - np.bincount(of, share, size)
        left_shorter = np.maximum(1 - np.bincount(of, shorter, size), 1e-12)
        apart = np.bincount(of, share * np.log(share / shorter), size) + left * np.log(left / left_shorter)
        level.kept = level.total * apart > 0.5 * np.bincount(of, minlength=size) * np.log(level.total + 1.0)
        level.log_p, level.rest = np.log10(share), np.log10(left / left_shorter)
        self._branch(level)
        self.levels.append(level)

    def contexts(self, words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        """For every word and context length, the context that ends before it, or -1; ``first`` marks starts of texts."""
        out, ending = [np.zeros(len(words), np.int64)], np.zeros(len(words), np.int64)
        for level in self.levels:
            before = ending if level is self.levels[0] else np.where(first, -1, np.roll(ending, 1))
            ending = self.longer(level, before, words)
            out.append(np.where(first, -1, np.roll(ending, 1)))
        return out

    def score(self, words: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of every word after the longest of its ``contexts``."""
        out, open_ = np.zeros(len(words)), np.ones(len(words), bool)
        for depth in reversed(range(len(self.levels))):
            here = np.flatnonzero(open_ & (contexts[depth] >= 0))
            out[here] = self.log_prob(depth, contexts[depth][here], words[here])
            open_[here] = False
        return out


def _tokens(text: bytes) -> list[bytes]:
    return [*text.translate(LOWER).split(), END]


def _numbered(tree: SuffixTree, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of several texts as numbers (-1: rare), marks at the starts of texts, and the sizes."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.concatenate([np.fromiter((tree.number.get(w, -1) for w in t), np.int64, len(t)) for t in texts])
    first = np.zeros(len(words), bool)
    first[np.cumsum(sizes) - sizes] = True
    return words, first, sizes


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, how often it occurs in learned texts (``learned``) and in all texts (``seen``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: Counter(), False: Counter()}

        def hand_over() -> Iterator[pa.RecordBatch]:
            for learned, own in counts.items():
                n = pa.array(own.values(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()).cast(pa.string()),
                                                  n if learned else pa.array(np.zeros(len(own), np.int64)), n], ["word", "learned", "seen"])
                own.clear()

        for batch in batches:
            for text, learned in zip(byte_values(batch.column("text")), batch.column("learn").to_pylist(), strict=True):
                counts[learned].update(_tokens(text))
                if len(counts[learned]) > DISTINCT_WORDS:
                    yield from hand_over()
        yield from hand_over()

    return docs.select("text", "learn").mapInArrow(count, "word string, learned long, seen long") \
        .groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen"))


def _followers(docs: DataFrame, tree: SuffixTree) -> tuple[np.ndarray, np.ndarray]:
    """How often each word follows each of the longest contexts in learned texts, for pairs with enough share."""
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(tree))  # bounded by the minimum shares
    held = int(np.searchsorted(-tree.learned, -ENTRY_SHARE * tree.tokens, side="right"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(shared.value)
        for batch in batches:
            texts = byte_values(batch.column("text"))
            for a, b in runs([len(t) for t in texts], RUN_BYTES):
                words, first, _ = _numbered(own, [_tokens(t) for t in texts[a:b]])
                context = own.contexts(words, first)[-1]
                pair = (context >= 0) & (words >= 0) & (words < held)
                keys, n = np.unique(context[pair] * len(own.number) + words[pair], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], ["key", "n"])

    found = docs.where("learn").select("text").mapInArrow(count, "key long, n long").groupBy("key") \
        .agg(F.sum("n").alias("n")).where(F.col("n") >= max(2, ENTRY_SHARE * tree.tokens)).toPandas()
    return found["key"].to_numpy(np.int64), found["n"].to_numpy(np.int64)


def grow_tree(docs: DataFrame, vocabulary: DataFrame, depth: int = DEPTH) -> SuffixTree:
    """The suffix tree of the texts of ``docs`` marked ``learn``, given their word counts."""
    tokens, distinct, seen = vocabulary.agg(F.sum("learned"), F.count_if(F.col("learned") > 0), F.sum("seen")).first()
    frequent = vocabulary.where(F.col("seen") >= WORD_SHARE * (seen or 0)).toPandas() \
        .sort_values(["learned", "word"], ascending=[False, True])
    tree = SuffixTree([w.encode() for w in frequent["word"]], frequent["learned"].to_numpy(np.int64), tokens or 0, distinct)
    for _ in range(depth):
        if not (tree.levels[-1].child >= 0).any():
            break
        tree.grow(*_followers(docs, tree))
    return tree


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    return values ^ values >> np.uint64(32)


def _rare_contexts(tree: SuffixTree, tokens: list[list[bytes]], words: np.ndarray, sizes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens with enough words before them, and a hash of the ``known + 1`` words before each."""
    names = _mixed(words.astype(np.uint64) + np.uint64(1))
    rare = words < 0
    names[rare] = np.fromiter(map(xxhash.xxh3_64_intdigest, compress((w for t in tokens for w in t), rare)), np.uint64, int(rare.sum()))
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(place > known)
    keys = _mixed(known[at].astype(np.uint64) + np.uint64(1))
    for back in range(1, len(tree.levels) + 1):
        longer = np.flatnonzero(known[at] + 1 >= back)
        keys[longer] = _mixed(keys[longer] ^ names[at[longer] - back])
    return at, keys


def _pack(columns: list[np.ndarray]) -> bytes:
    """Columns of equal length as compressed bytes, all first bytes before all second ones."""
    return zstandard.compress(b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns), 1)


def _unpack(data: bytes, kinds: list[type]) -> list[np.ndarray]:
    raw, widths = np.frombuffer(zstandard.decompress(data), np.uint8), [np.dtype(k).itemsize for k in kinds]
    n, ends = len(raw) // sum(widths), np.cumsum(widths)
    return [np.ascontiguousarray(raw[(e - w) * n:e * n].reshape(w, n).T).view(k).ravel() for k, w, e in zip(kinds, widths, ends, strict=True)]


def rare_context_gains(context: np.ndarray, symbol: np.ndarray, shorter: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """What each token's log10 probability gains over ``shorter``, its value after the next shorter context.

    The probabilities come from the tokens marked ``learned``.  What a context
    has not seen gets a share that grows with the number of its different
    followers.  Tokens after contexts that are too rare, or that fail the
    divergence test, gain nothing.
    """
    if not len(context):
        return np.zeros(0)
    pair = context.astype(np.uint64) << np.uint64(16) | symbol.astype(np.uint64)
    order = np.argsort(pair)
    pair = pair[order]
    starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    count = np.add.reduceat(learned[order].astype(np.int64), starts)
    before, of = shorter[order[starts]], pair[starts] >> np.uint64(16)
    firsts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    group = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(of))))
    seen = count > 0
    total, kinds = np.add.reduceat(count, firsts), np.add.reduceat(seen.astype(np.int64), firsts)
    share = np.where(seen, count, 1) / np.maximum(total + kinds, 1)[group]
    left = np.maximum(kinds, 1) / np.maximum(total + kinds, 1)
    left_before = np.maximum(1 - np.add.reduceat(np.where(seen, 10 ** before, 0), firsts), 1e-6)
    apart = np.add.reduceat(np.where(seen, share * (np.log(share) - before * np.log(10)), 0), firsts) + left * np.log(left / left_before)
    kept = (total >= RARE_CONTEXT_COUNT) & (total * apart > 0.5 * kinds * np.log(total + 1.0))
    gain = np.where(kept[group], np.where(seen, np.log10(share) - before, np.log10(left / left_before)[group]), 0)
    out = np.empty(len(order))
    out[order] = np.repeat(gain, np.diff(np.append(starts, len(pair))))
    return out


def _gains_of_bucket(table: pa.Table) -> pa.Table:
    """Per run of texts what its texts gain from the rare contexts of one bucket; rows of texts pass unchanged."""
    if table["_bucket"][0].as_py() < 0:
        return table
    parts = [_unpack(data, PACKED) for data in table["_data"].to_pylist()]
    context, symbol, steps, text = (np.concatenate(c) for c in zip(*parts, strict=True))
    gains = rare_context_gains(context, symbol, steps / -STEPS, text & 1 > 0)
    out, end = [], 0
    for part in parts:
        start, end = end, end + len(part[0])
        sums = np.bincount(text[start:end] >> 1, gains[start:end])
        some = np.flatnonzero(sums)
        out.append(_pack([some.astype(np.uint16), np.rint(sums[some] * STEPS).astype(np.int32)]))
    return table.set_column(table.schema.get_field_index("_data"), table.schema.field("_data"), pa.array(out, table.schema.field("_data").type))


def _with_gains(table: pa.Table) -> pa.Table:
    """The texts of one run with all their gains added to ``score``."""
    is_text = np.array([b < 0 for b in table["_bucket"].to_pylist()])
    gains = np.zeros(1 << 16)
    for data in table["_data"].filter(pa.array(~is_text)).to_pylist():
        text, gain = _unpack(data, [np.uint16, np.int32])
        gains[text] += gain / STEPS
    texts = table.filter(pa.array(is_text))
    score = texts["score"].to_numpy() + gains[texts["_place"].to_numpy()]
    return texts.set_column(texts.schema.get_field_index("score"), "score", pa.array(score))


def score_texts(docs: DataFrame, tree: SuffixTree, vocabulary: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``, ``n_known``, ``base_score`` and ``score``."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(pickle.dumps(tree))  # bounded by the minimum shares
    numbers = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c not in ("text", *numbers)]
    seen = vocabulary.agg(F.sum("seen")).first()[0] or 0
    buckets = seen // TOKENS_PER_BUCKET + 1
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "_rare string",
                        "n_tokens long, n_known long, base_score double, score double, _place int, _run long, _bucket long, _data binary"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, run = pickle.loads(shared.value), TaskContext.get().partitionId() << 32
        learned = np.append(own.learned, 0)
        base = np.append(own.base(own.learned), 0.0)
        rare_share = np.log10(max(1 - (10 ** base[:-1]).sum(), 1e-12))
        for batch in batches:
            texts, learn = byte_values(batch.column("text")), batch.column("learn").to_numpy(zero_copy_only=False).astype(np.int64)
            for a, b in runs([len(t) + ROW_BYTES for t in texts], RUN_BYTES):
                run += 1
                tokens = [_tokens(t) for t in texts[a:b]]
                words, first, sizes = _numbered(own, tokens)
                starts = np.cumsum(sizes) - sizes
                contexts = own.contexts(words, first)[:len(own.levels)]
                at, keys = _rare_contexts(own, tokens, words, sizes, sum((c >= 0).astype(np.int64) for c in contexts) - 1)
                log_p = own.score(words, contexts)
                steps = np.clip(np.rint((log_p[at] + np.where(words[at] < 0, rare_share, 0)) * -STEPS), 0, 65_535)
                sums = [np.add.reduceat(v, starts) for v in ((learned[words] > 0).astype(np.int64), base[words], log_p)]
                rare = [b" ".join(compress(t, words[s:s + len(t)] < 0)) for t, s in zip(tokens, starts, strict=True)]
                n = b - a
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(a, n) for c in kept], pa.array(rare, pa.binary()).cast(pa.string()), pa.array(sizes), *map(pa.array, sums),
                     pa.array(np.arange(n, dtype=np.int32)), pa.array(np.full(n, run)), pa.array(np.full(n, -run)), pa.nulls(n, pa.binary())], names)
                text = np.repeat(np.arange(n) * 2 + learn[a:b], sizes)[at]
                bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                columns = [np.split(c[order].astype(k), cuts) for c, k in
                           zip((keys & np.uint64(0xFFFFFFFF), np.where(words[at] < 0, RARE_WORD, words[at] % RARE_WORD), steps, text), PACKED, strict=True)]
                data = [_pack(list(c)) for c in zip(*columns, strict=True)] if len(at) else []
                places = bucket[order][np.append(0, cuts)].astype(np.int64) if len(at) else np.zeros(0, np.int64)
                values = {"_run": pa.array(np.full(len(data), run)), "_bucket": pa.array(places), "_data": pa.array(data, pa.binary())}
                yield pa.RecordBatch.from_arrays([values.get(f.name, pa.nulls(len(data), f.type)) for f in fields(batch)], names)

    names = [*kept, "_rare", *numbers, "_place", "_run", "_bucket", "_data"]

    def fields(batch: pa.RecordBatch) -> list[pa.Field]:
        own = [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        return [*[pa.field(c, batch.schema.field(c).type) for c in kept], *[pa.field(c, t) for c, t in zip(names[len(kept):], own, strict=True)]]

    scored = docs.mapInArrow(score, schema).groupBy("_bucket").applyInArrow(_gains_of_bucket, schema) \
        .groupBy("_run").applyInArrow(_with_gains, schema)
    scored, _ = stage(scored.drop("_bucket", "_data"))
    log_p = F.log10((F.col("learned") + 0.5) / F.lit(tree.tokens + 0.5 * (tree.distinct + 1)))
    row = ["_run", "_place"]
    rare = scored.where("_rare != ''").select(*row, F.explode(F.split("_rare", " ")).alias("word")) \
        .join(vocabulary.where("learned > 0").select("word", "learned"), "word", "left").withColumn("learned", F.coalesce("learned", F.lit(0))) \
        .groupBy(row).agg(F.sum(log_p).alias("_log_p"), F.count_if(F.col("learned") > 0).alias("_known"))
    more, known = F.coalesce("_log_p", F.lit(0.0)), F.coalesce("_known", F.lit(0))
    return scored.drop("_rare").join(rare, row, "left").select(
        *kept, "n_tokens", (F.col("n_known") + known).alias("n_known"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))


def score_documents(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Scores of the ``text`` of ``docs`` by a tree grown from those marked ``learn``, with ``train_tokens``.

    A text's tokens are its words, A-Z in lower case, and one end token, so a
    NULL or empty text has one token.  ``n_known`` counts tokens that the
    learned texts hold, ``base_score`` is the log10 probability of the text by
    word frequencies alone and ``score`` that of the tree.  Without a learned
    text all words are unknown.  A text whose ``learn`` is NULL is not learned.
    """
    docs = docs.drop("train_tokens").withColumn("learn", F.coalesce("learn", F.lit(False)))
    vocabulary, _ = stage(word_counts(docs))
    tree = grow_tree(docs, vocabulary, depth)
    return score_texts(docs, tree, vocabulary).withColumn("train_tokens", F.lit(tree.tokens).cast("long"))


def document_log_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of all documents under a tree learned without the held-out fold.

    A document without an id belongs to no fold, so it is learned.
    """
    held_out = F.coalesce(fold_of(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False))
    docs = read_table(spark, source_dir, "documents").select("doc_id", held_out.alias("held_out"), (~held_out).alias("learn"), "text")
    return score_documents(docs).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
