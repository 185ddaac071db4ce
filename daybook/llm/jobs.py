"""Jobs that run each operator with production settings on its full input table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.decontamination import find_contamination
from daybook.llm.identifiers import DETECTORS
from daybook.llm.near_duplicates import find_similarity_clusters
from daybook.llm.passages import remove_repeated_passages
from daybook.llm.perplexity import score_documents
from daybook.llm.piece_codec import encode
from daybook.llm.piece_model import PieceModel
from daybook.llm.pitman_yor import fit_pitman_yor
from daybook.llm.quality import assess_quality
from daybook.llm.resharding import ROW_SIZE_SQL, ShardLayout, reshard
from daybook.llm.role_repair import repair_conversations
from daybook.llm.sanitisation import find_personal_data
from daybook.llm.url_filter import index_rules, classify_urls
from daybook.operators.frames import create_local_dataframe, project
from daybook.sources.tables import read_table
from daybook.storage.scratch import allocate_scratch_folder

# Hold out 20% of the documents from training, so that their scores give an unbiased evaluation of the model.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 <=> 1"

NUM_SHARDS = 16

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def compute_pitman_yor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model on the training split and score every document with it."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_pitman_yor(docs.filter(f"NOT ({HOLDOUT_CONDITION})"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def rebalance_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebalance the document files into shards of equal byte size, and return each document's shard assignment.

    New files are written to ``output_dir``, which defaults to a scratch directory.
    """
    old_layout = ShardLayout.one_shard_per_file(spark, f"{data_dir}/documents.parquet")
    new_layout, _ = reshard(
        old_layout,
        old_layout.even_capacities(NUM_SHARDS),
        output_dir or allocate_scratch_folder(spark, "shards"),
    )
    return new_layout.read().selectExpr(
        "row.doc_id",
        f"{ROW_SIZE_SQL} AS size",
        "crc32(coalesce(row.text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repair_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as ChatML with a valid role order, along with the edits applied."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, a summary of the matching items, and spans."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "spans",
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its quality probability, and whether it passes the quality filter."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = assess_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def detect_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of the identifier spans, and all spans to redact."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return project(
        find_personal_data(read_table(spark, data_dir, "documents")),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
            for kind, *_ in DETECTORS
        },
        base_sha256=f"sha2({format_spans("filter(spans, s -> s.kind <> 'term')")}, 256)",
        spans=format_spans("spans"),
    )


def cluster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and the number of documents similar to it."""
    return find_similarity_clusters(read_table(spark, data_dir, "documents"))


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. URLs that match no rule are allowed."""
    rules = index_rules(
        create_local_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        )
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long passages that each document duplicates from earlier documents, and its text with them removed."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def tokenise_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as piece IDs. See ``encode_and_verify``."""
    return encode_and_verify(read_table(spark, data_dir, "documents"), model_path)


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_pieces``, ``ids`` and ``round_trip`` (whether decoding restores the text) for each row.

    The model defaults to ``PIECE_MODEL_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    A null text has null ``ids`` and zero pieces.
    """
    model = PieceModel.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    n_pieces_sql = "bigint(coalesce(array_size(ids), 0)) AS n_pieces"
    return encode(docs, model, verify=True).selectExpr(
        "doc_id", n_pieces_sql, "ids", "round_trip"
    )
