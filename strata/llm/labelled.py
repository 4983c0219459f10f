"""Learning from labelled documents: a bounded sample, one training task and score calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import byte_values, fold_of

HELD_OUT_FOLD = 0
MAX_CHARS = 200_000  # longer texts are scored like all others but not learned from, which bounds the sample's memory


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text``, ``lang``, ``label`` and ``weight`` of at most ``per_class`` documents of each label.

    Documents of the held-out fold are never taken.  The choice follows a hash
    of the id, so it is the same in every run.  ``weight`` restores the share
    that each label has among all labelled documents.
    """
    known = labels.where(F.col(label).isNotNull() & (fold_of(F.col("doc_id")) != HELD_OUT_FOLD)) \
        .groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = None
    for value in (0, 1):
        own = known.where(F.col("label") == value)
        total = own.count()
        part = own.withColumn("order", F.xxhash64("doc_id")).orderBy("order").limit(per_class) \
            .select("doc_id", "label", F.lit(max(1.0, total / per_class)).alias("weight"))
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.where(F.length("text") <= MAX_CHARS).select("doc_id", "text", "lang")
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "lang", "label", "weight")


def train_in_one_task(sample: DataFrame, fit: Callable[[list[bytes], np.ndarray, np.ndarray, list[str]], bytes]) -> bytes:
    """What ``fit`` makes of a bounded sample's texts, labels, weights and languages, computed by one executor task.

    Without labelled documents ``fit`` gets one empty text of no weight.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b.cast(SAMPLE) for b in batches], schema=SAMPLE).sort_by("doc_id")
        model = fit(byte_values(table["text"]), table["label"].to_numpy(), table["weight"].to_numpy(),
                    table["lang"].fill_null("").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    typed = sample.select(F.col("doc_id").cast("string"), "text", F.col("lang").cast("string"), F.col("label").cast("double"), "weight")
    row = typed.repartition(1).mapInArrow(train, "model binary").first() if typed.head(1) else None
    return bytes(row["model"]) if row else fit([b""], np.zeros(1), np.zeros(1), [""])


SAMPLE = pa.schema([("doc_id", pa.string()), ("text", pa.string()), ("lang", pa.string()), ("label", pa.float64()),
                    ("weight", pa.float64())])


def every(n: int, labels: np.ndarray) -> np.ndarray:
    """Marks every ``n``-th text of each label."""
    marked = np.zeros(len(labels), dtype=bool)
    for value in np.unique(labels):
        marked[np.flatnonzero(labels == value)[n - 1::n]] = True
    return marked


def calibrate(values: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn a value into the probability of label 1 by a logistic curve.

    With one label only, the slope is zero and the offset gives that label's
    smoothed share.
    """
    share = (weights @ labels + 0.5) / (weights.sum() + 1.0)
    centre, spread = float(np.mean(values)) if len(values) else 0.0, float(np.std(values)) if len(values) else 0.0
    fit = np.array([0.0, np.log(share / (1 - share))])
    if len(set(labels.tolist())) < 2 or spread == 0:
        return 0.0, float(fit[1])
    x = np.stack([(values - centre) / spread, np.ones(len(values))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-fit @ x))
        slope = x @ (weights * (labels - p)) - 0.01 * fit
        curve = (x * (weights * p * (1 - p))) @ x.T + 0.01 * np.eye(2)
        fit = fit + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(fit[0] / spread), float(fit[1] - fit[0] * centre / spread)
