"""Queries that run the text operators with production settings on a directory of tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) and `pages` (page_id, url), each stored as `<name>.parquet`.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, sha2, when, xxhash64
from pyspark.sql.functions import col

from rateboard.llm.columns import text_or_empty
from rateboard.llm.encoding import with_encoded_lengths
from rateboard.llm.language import fit_language_model, predict_language
from rateboard.llm.line_dedup import drop_duplicate_lines
from rateboard.llm.mixing import WILDCARD, MixtureConfig, mix_documents
from rateboard.llm.near_dedup import near_duplicate_components
from rateboard.llm.packing import pack_documents
from rateboard.llm.quality import (
    fit_log_ratios,
    evaluate_quality,
    sample_trusted_documents,
)
from rateboard.llm.segments import get_tokenizer_path
from rateboard.llm.token_counts import with_unigram_counts
from rateboard.llm.token_files import read_token_files, write_token_files
from rateboard.llm.url_filters import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    create_rule_table,
    make_site_rule,
)
from rateboard.session import materialize, new_work_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    make_site_rule(ALLOW, "com", "/"),
    make_site_rule(BLOCK, "example.com", "/en/"),
    make_site_rule(ALLOW, "www.example.com", "/en/"),
    make_site_rule(BLOCK, "net", "/es/"),
    make_site_rule(BLOCK, "net", "/fr/"),
    # Block gambling, login, shopping, listing and download URLs, which have no useful training text.
    Rule("^casino^"),
    Rule("/wp-login.php"),
    Rule("^sessionid="),
    Rule("/checkout^"),
    Rule("/search?*q="),
    Rule("/tag/*/page/"),
    Rule(".exe|"),
    Rule(".zip|"),
)

# Length thresholds that determine a document's domain: snippet, article or long read.
SNIPPET_CHARS = 500
LONG_READ_CHARS = 10_000

# Sources are weighted equally within a language, which downsamples any that dominates the corpus.
TRAINING_MIX = MixtureConfig(
    {("article",): 6, ("long_read",): 3, ("snippet",): 1, (WILDCARD, "en"): 3},
    max_epochs=2,
)

# DuckDB SQL equivalent of `line_dedup`. Expects a view named `documents`.
LINE_DEDUP_SQL = Path(__file__).with_name("line_dedup.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def evaluate_quality_from_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate documents by their similarity to the subset labelled as good."""
    return evaluate_quality(
        docs, fit_log_ratios(sample_trusted_documents(docs, labels), docs)
    )


def with_training_token_counts(docs: DataFrame) -> DataFrame:
    """Add `n_tokens`, matching the counts in the token files."""
    return with_encoded_lengths(docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the length-based `domain` column used by the `TRAINING_MIX` weights."""
    length = F.length(text_or_empty())
    non_snippet_domain = when(length < LONG_READ_CHARS, "article").otherwise(
        "long_read"
    )
    return docs.withColumn(
        "domain", when(length < SNIPPET_CHARS, "snippet").otherwise(non_snippet_domain)
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents by token count, treating identical texts as one cluster."""
    return pack_documents(
        with_training_token_counts(docs).withColumn("cluster", xxhash64("text"))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality_from_labels(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count under the best unigram segmentation."""
    docs = read_table(spark, data_dir, "documents")
    return with_unigram_counts(docs, get_tokenizer_path(PIECE_MODEL)).select(
        "doc_id", "n_tokens"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and summarize each document."""
    output_dir = new_work_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, get_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    stored_docs = read_token_files(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` and return the `verdict` for each page."""
    decisions = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return decisions.select("page_id", "host", "path", "rule", "verdict", "pattern")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents by `TRAINING_MIX`, with one row per epoch in which a document is selected."""
    docs = with_training_token_counts(
        with_domain(read_table(spark, data_dir, "documents"))
    )
    doc_sizes = materialize(docs.select("doc_id", *TRAINING_MIX.levels, "n_tokens"))
    return mix_documents(doc_sizes, TRAINING_MIX)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from model training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = predict_language(
        docs, fit_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of its remaining text."""
    cleaned = drop_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is kept."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))
