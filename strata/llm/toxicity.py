"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's embedding is the sum of the vectors of its hashed features: the word
itself and its first four and six characters, so that other forms of a known
word are recognised.  Filters one, two and three words wide slide over the
text, each keeps its strongest response, and a linear layer turns these into a
score.  The network is trained in numpy.  Scores do not depend on the language;
the thresholds for rejecting a text are calibrated for each one.
"""

from __future__ import annotations

import pickle
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.labelled import HELD_OUT_FOLD, calibrate, every, labelled_sample, train_in_one_task
from strata.llm.text import Numbers, byte_values, fold_of, read_table, runs, starts_of

PER_CLASS = 2000  # most labelled documents learned from, for toxic and clean each
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
LEADING = (4, 6)  # leading characters hashed beside the whole word
EPOCHS, BATCH, RATE = 12, 32, 0.02
MIN_TEXTS = 2  # texts of the sample that must hold a feature; rarer ones stay without influence
RUN_WORDS = 400_000  # words convolved at a time
TOXIC_FROM = 0.5
PARTING = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(),
                          string.ascii_lowercase.encode() + b" " * len(string.punctuation))


@lru_cache(maxsize=1 << 18)
def word_features(word: bytes) -> tuple[int, ...]:
    """Hash buckets of a word and of its beginnings; bucket 0 is left free for none."""
    text = word.decode()
    parts = [word, *(f"{n}:{text[:n]}".encode() if len(text) > n else b"" for n in LEADING)]
    return tuple(1 + zlib.crc32(p) % (BUCKETS - 1) if p else 0 for p in parts)


def number_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of all distinct words (row 0: no word), the texts' words as rows of them, and each text's size.

    Every text is followed by blanks, so no filter reaches into the next one.
    """
    number, blank = Numbers({b"": 0}), np.zeros(max(WIDTHS), dtype=np.int64)
    rows = [np.append(number.of(t.translate(PARTING).split()), blank) for t in texts]
    features = np.array([(0,) * (1 + len(LEADING)), *map(word_features, list(number)[1:])], dtype=np.int64)
    return features, np.concatenate(rows), np.array([len(r) for r in rows])


@dataclass
class Network:
    """The weights: ``embedding`` by bucket, ``kernels`` by width, and the output layer."""

    embedding: np.ndarray
    kernels: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, features: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each text's strongest response to every filter, and for each width the responses at all words."""
        vectors = self.embedding[features].sum(axis=1)
        starts, best, responses = starts_of(sizes), [], []
        for w, kernel in enumerate(self.kernels):
            response = np.zeros((len(words), FILTERS), dtype=np.float32)
            for i in range(len(kernel)):
                response[:len(words) - i] += (vectors @ kernel[i])[words[i:]]
            best.append(np.maximum(np.maximum.reduceat(response, starts, axis=0) + self.bias[w], 0))
            responses.append(response)
        return np.concatenate(best, axis=1), responses

    def raw(self, texts: list[bytes]) -> np.ndarray:
        """The output before calibration; a long text is read in overlapping parts."""
        out = np.empty(len(texts))
        for a, b in runs([len(t) // 4 + 1 for t in texts], RUN_WORDS):
            features, words, sizes = number_words(texts[a:b])
            strongest = self.pooled(features, words, sizes)[0] if b - a > 1 else self._long(features, words)
            out[a:b] = strongest @ self.output + self.offset
        return out

    def _long(self, features: np.ndarray, words: np.ndarray) -> np.ndarray:
        parts = [words[i:i + RUN_WORDS + max(WIDTHS)] for i in range(0, len(words), RUN_WORDS)]
        return np.max([self.pooled(features, p, np.array([len(p)]))[0] for p in parts], axis=0)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        slope, offset = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self.raw(texts) + offset, -500, 500)))


def _first_weights(features: np.ndarray, words: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> Network:
    """Random weights, but each feature's first number tells how much more often toxic texts hold it."""
    rng = np.random.default_rng(11)
    text = np.repeat(np.arange(len(sizes)), sizes)
    held = np.stack(np.divmod(np.unique(text[:, None] * BUCKETS + features[words]), BUCKETS))
    held = held[:, held[1] > 0]
    toxic = np.bincount(held[1], labels[held[0]], BUCKETS)
    total = np.bincount(held[1], minlength=BUCKETS)
    share = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((total - toxic + 0.5) / (len(labels) - labels.sum() + 1))
    embedding = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    embedding[:, 0] = np.clip(share, -3, 3) / 3
    embedding[total < MIN_TEXTS] = 0
    kernels = [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in kernels:
        kernel[:, 0, :FILTERS // 2] = 1.0 / len(kernel)
    return Network(embedding, kernels, np.zeros((len(WIDTHS), FILTERS), np.float32),
                   np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), 0.0)


class Adagrad:
    """Steps that shrink for weights that have moved much already."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.sum = weights, np.full(weights.shape, 1e-6, dtype=np.float32)

    def step(self, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        self.sum[rows] += slope ** 2
        self.weights[rows] -= RATE * slope / np.sqrt(self.sum[rows])


def train_network(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS) -> Network:
    """A network fitted to the labels; both labels weigh the same."""
    features, words, sizes = number_words(texts)
    net = _first_weights(features, words, sizes, labels)
    starts, seen = starts_of(sizes), np.abs(net.embedding).sum(axis=1) > 0
    seen[0] = False
    net.embedding[0] = 0
    weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
    offset = np.zeros(1, dtype=np.float32)
    steps = {"e": Adagrad(net.embedding), "b": Adagrad(net.bias), "o": Adagrad(net.output), "c": Adagrad(offset),
             "k": [Adagrad(k) for k in net.kernels]}
    rng = np.random.default_rng(12)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in (order[i:i + BATCH] for i in range(0, len(order), BATCH)):
            own = np.concatenate([words[starts[t]:starts[t] + sizes[t]] for t in batch])
            used, own = np.unique(own, return_inverse=True)
            part, begins = features[used], starts_of(sizes[batch])
            strongest, responses = net.pooled(part, own, sizes[batch])
            error = (1 / (1 + np.exp(-(strongest @ net.output + offset[0]))) - labels[batch]) * weight[batch] / len(batch)
            back = (error[:, None] * net.output * (strongest > 0)).astype(np.float32).reshape(len(batch), len(WIDTHS), FILTERS)
            steps["o"].step((error @ strongest).astype(np.float32) + 1e-4 * net.output)
            steps["c"].step(np.array([error.sum()], dtype=np.float32))
            change = np.zeros((len(part), SIZE), dtype=np.float32)
            for w, kernel in enumerate(net.kernels):
                slope = np.zeros_like(kernel)
                for t in np.flatnonzero(np.abs(back[:, w]).sum(axis=1)):
                    at = begins[t] + responses[w][begins[t]:begins[t] + sizes[batch[t]]].argmax(axis=0)
                    for i in range(len(kernel)):
                        rows = own[np.minimum(at + i, len(own) - 1)]
                        slope[i] += (net.embedding[part[rows]].sum(axis=1) * back[t, w][:, None]).T
                        np.add.at(change, rows, kernel[i].T * back[t, w][:, None])
                steps["k"][w].step(slope)
            steps["b"].step(back.sum(axis=0))
            moved = np.flatnonzero(np.abs(change).sum(axis=1))
            buckets, place = np.unique(part[moved], return_inverse=True)
            total = np.zeros((len(buckets), SIZE), dtype=np.float32)
            np.add.at(total, place.reshape(part[moved].shape), change[moved][:, None, :])
            steps["e"].step(total[seen[buckets]], buckets[seen[buckets]])
    net.offset = float(offset[0])
    return net


def language_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score that parts toxic from clean texts with the fewest errors; the nearest to 0.5 among equals."""
    if not len(scores):
        return TOXIC_FROM
    ends = np.unique(np.concatenate([[0.0, 1.0], scores]))
    between = np.concatenate([(ends[1:] + ends[:-1]) / 2, [TOXIC_FROM]])
    errors = [np.sum((scores >= t) != (labels == 1)) for t in between]
    return float(min(zip(errors, np.abs(between - TOXIC_FROM), between, strict=True))[2])


def fit_toxicity(texts: list[bytes], labels: np.ndarray, weights: np.ndarray, langs: list[str]) -> bytes:
    """A network from three quarters of the sample; scale and thresholds from the rest, which it has not seen."""
    kept_back = every(4, labels)
    rest = np.flatnonzero(kept_back)
    net = train_network([texts[i] for i in np.flatnonzero(~kept_back)], labels[~kept_back])
    held = [texts[i] for i in rest]
    net.scale = calibrate(net.raw(held), labels[rest], weights[rest])
    scores, spoken = net.scores(held), np.array([langs[i] for i in rest])
    for lang in set(langs):
        own = spoken == lang
        net.thresholds[lang] = language_threshold(scores[own], labels[rest][own])
    return pickle.dumps(net)


def score_toxicity(docs: DataFrame, text: str, model: bytes) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic, from the text alone.

    Empty and NULL texts get the score of a text without any known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed size: the weights of one network
    kept = [c for c in docs.columns if c != "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = pickle.loads(shared.value)
        for batch in batches:
            score = pa.array(net.scores(byte_values(batch.column(text))))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], score], [*kept, "score"])
        word_features.cache_clear()  # the worker lives on and later stages need its memory

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "score double"])
    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(scored, schema)


def rejected(score: str, lang: str, model: bytes) -> Column:
    """Whether a score reaches the threshold of the text's language; 0.5 for languages not learned from."""
    limits = [F.when(F.col(lang) == known, limit) for known, limit in sorted(pickle.loads(model).thresholds.items())]
    return F.col(score) >= F.coalesce(*limits, F.lit(TOXIC_FROM))


def learn_toxicity(spark: SparkSession, source_dir: str) -> bytes:
    """A network learned from the labelled documents outside the held-out fold."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    return train_in_one_task(labelled_sample(docs, labels, "toxic", PER_CLASS), fit_toxicity)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether the threshold of its language rejects it."""
    model = learn_toxicity(spark, source_dir)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "lang", "text")
    return score_toxicity(docs, "text", model).select(
        "doc_id", (fold_of(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), rejected("score", "lang", model).alias("rejected"))
