"""Write feed documents to landing folders and read them as polls."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, regexp_extract, struct
from pyspark.sql.functions import col

from rateboard.operators.columns import with_column_evaluated_once
from rateboard.sources.inputs import SCHEMAS

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class LandingScan(NamedTuple):
    """A landing folder's valid polls and rejected records (`file`, `raw_text`, `reason`)."""

    polls: DataFrame
    rejects: DataFrame


def land_polls(polls: DataFrame, folder: str) -> None:
    """Append polls to a landing folder as JSON Lines, with ID, timestamp and string payload.

    Each file holds multiple documents, and payloads are preserved regardless of their content.
    """
    polls.write.mode("append").json(folder, timestampFormat=TIME_FORMAT)


def scan_landed_polls(spark: SparkSession, folder: str) -> LandingScan:
    """Read a landing folder written by `land_polls`."""
    options = {"timestampFormat": TIME_FORMAT, "columnNameOfCorruptRecord": "damage"}
    parsed_poll = from_json("value", f"{SCHEMAS['feed_polls']}, damage string", options)
    parsed_df = with_column_evaluated_once(
        _with_file_path(spark.read.text(folder)), "poll", parsed_poll
    )
    is_valid = col("poll.damage").isNull() & col("poll.poll_id").isNotNull()
    return _split_polls_and_rejects(parsed_df, is_valid, "damaged line")


def scan_documents(spark: SparkSession, folder: str) -> LandingScan:
    """Read a landing folder in which a fetcher saves each response as `<poll_id>.json`.

    The ID may have a prefix, as in `poll-17.json`.
    """
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    poll_id = regexp_extract("_metadata.file_name", r"(\d+)\.json\z", 1).try_cast(
        "long"
    )
    poll = struct(
        poll_id.alias("poll_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("payload"),
    )
    documents = _with_file_path(files).withColumn("poll", poll)
    return _split_polls_and_rejects(
        documents, col("poll.poll_id").isNotNull(), "no poll id in the file's name"
    )


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn("file", col("_metadata.file_path"))


def _split_polls_and_rejects(
    df: DataFrame, is_valid: Column, reason: str
) -> LandingScan:
    return LandingScan(
        df.filter(is_valid).select("poll.poll_id", "poll.fetched_at", "poll.payload"),
        df.filter(~is_valid).select(
            "file", col("value").alias("raw_text"), lit(reason).alias("reason")
        ),
    )
