"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, sanitise and encode.

Each stage takes the full output of the previous stage and computes its statistics from that data. All stages
but the last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.corpus import drop_stored_tables, store
from daybook.llm.decontamination import drop_contaminated
from daybook.llm.jobs import encode_and_verify
from daybook.llm.near_duplicates import drop_near_duplicates
from daybook.llm.quality import drop_low_quality
from daybook.llm.sanitisation import sanitise
from daybook.sources.tables import read_table

# Executors are reused across stages and retain the off-heap buffers of their largest Arrow batch.
ARROW_BATCH_BYTES = 2 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, str(ARROW_BATCH_BYTES)))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows and exact or near duplicates, keeping the lowest id per cluster (nulls last)."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the benchmark in ``sf_dir``. Null and empty texts never match."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them. No rows are dropped, and null text stays null."""
    return sanitise(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids (null for null text) and whether they decode to the original text."""
    _limit_arrow_batch_size(spark)
    return encode_and_verify(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_tables = []
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
        drop_stored_tables(*previous_tables)
        previous_tables = [docs]
    return docs
