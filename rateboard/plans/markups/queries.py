"""Markup queries: request validation, publishing and version history."""

from pyspark.sql import DataFrame, SparkSession
from rateboard.jobs.publish import publish_markup_matrix
from rateboard.jobs.setup import import_markups
from rateboard.operators import markups
from rateboard.operators.quotes import SERIES
from rateboard.plans.scratch import create_empty_store
from rateboard.session import materialize, new_work_path
from rateboard.sources.inputs import Inputs
from rateboard.sources.tables import MARKUP_VERSIONS, MARKUPS


def markup_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markup requests that fail validation, with their rejection reasons."""
    requests = Inputs(spark, data_dir).table("markup_requests")
    return markups.get_rejected_requests(markups.validate_markup_requests(requests))


def markup_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one record per code, containing the markups for all of its sides."""
    matrix = materialize(
        markups.group_markups_by_code(Inputs(spark, data_dir).markups())
    )
    publish_markup_matrix(matrix, output_dir or new_work_path(spark, "markup-matrix"))
    return matrix


def markup_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the markup history (SCD Type 2), with a validity period for each value."""
    inputs = Inputs(spark, data_dir)
    items = markups.parse_request_items(inputs.table("markup_requests"))
    versions = markups.build_markup_history(inputs.markups(), items)
    return create_empty_store(inputs).save(MARKUP_VERSIONS, versions)


def quotes_with_markup_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each incoming quote with the markup in effect when it was received."""
    inputs = Inputs(spark, data_dir)
    items = markups.parse_request_items(inputs.table("markup_requests"))
    return markups.price_arrivals_as_of_receipt(
        inputs.arrivals(), inputs.markups(), items
    )
