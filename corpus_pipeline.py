"""From raw documents to training tokens: the corpus operators as one chain of stages.

Each stage takes all documents that the one before kept.  Every result is
stored under the session's checkpoint folder and read back, so a lost executor
never costs more than the stage it was working on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import contamination
from strata.llm.line_dedup import drop_boilerplate
from strata.llm.near_dedup import near_duplicate_rows
from strata.llm.sentencepiece_bpe import load_model, token_digests
from strata.llm.text import read_table, with_row_keys
from strata.llm.toxicity import learn_toxicity, rejected, score_toxicity
from strata.session import checkpoint_dir

ROWS_PER_BATCH = 1000  # sent to a Python worker at a time; documents are long, and workers keep the memory they once took
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language.

    As the first stage it also sets the session's batch size for all stages.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    model = learn_toxicity(spark, source_dir)
    return score_toxicity(docs, "text", model).where(~rejected("score", "lang", model)).select(COLUMNS)


def without_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without lines that their source repeats on many pages."""
    cut = drop_boilerplate(docs, "source", "text")
    return cut.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))) \
        .select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    rows = with_row_keys(docs)
    kept = near_duplicate_rows(rows, "doc_id", "text").where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").select(COLUMNS)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    rows = with_row_keys(docs)
    found = contamination(rows, "_row", "text", read_table(spark, source_dir, "benchmark"), "item_id", "text", altered=False)
    return rows.join(found.where("contaminated").select("_row"), "_row", "left_anti").select(COLUMNS)


def as_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token counts and round-trip digests of what is left to train on."""
    return token_digests(docs.select("doc_id", "text"), "text", load_model())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_boilerplate),
    ("near dedup", one_of_each_group),
    ("decontamination", without_benchmark_text),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir`` and return the last one's result."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
