"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit

from rateboard.llm.columns import WHITESPACE
from rateboard.llm.line_dedup import drop_duplicate_lines
from rateboard.llm.mixing import apply_mixture, plan_mixture
from rateboard.llm.near_dedup import drop_near_duplicates
from rateboard.llm.queries import (
    TRAINING_MIX,
    evaluate_quality_from_labels,
    pack_for_training,
    read_table,
    with_domain,
    with_training_token_counts,
)
from rateboard.llm.signatures import SimilarityConfig
from rateboard.session import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(percent=80)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows and nulls in other columns get no special handling. Extra columns are dropped,
    as in every stage, and empty input produces empty output.
    """
    evaluated = evaluate_quality_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return evaluated.filter("kept").select(*DOCUMENT_COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in its first document, and recompute `n_chars`.

    A document is dropped only if no words remain, as with null text or an exact duplicate.
    """
    deduped = drop_duplicate_lines(docs.select(*DOCUMENT_COLUMNS))
    non_blank = deduped.filter(btrim("text", lit(WHITESPACE)) != "")
    return non_blank.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster, and drop duplicate rows.

    Texts without words are never treated as near duplicates and are retained.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), NEAR_DUPLICATE_SIMILARITY
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the target weights. Upsampled rows keep their `doc_id`.

    Null and empty texts are excluded because they have nothing to train on. A null language or
    source forms its own group.
    """
    classified = with_domain(docs.select(*DOCUMENT_COLUMNS).filter(col("text") != ""))
    plan = plan_mixture(with_training_token_counts(classified), TRAINING_MIX)
    return apply_mixture(classified, plan, TRAINING_MIX).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, never combining duplicate texts or texts from one source.

    A null or empty text contributes only its end token, and a long text spans multiple sequences.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
