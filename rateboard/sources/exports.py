"""Versioned JSON Lines exports for clients.

Each export is written to a new version folder, such as `<folder>/edition-000001`, and is marked as
published once complete. The highest published version is current: a new version supersedes the
previous one without deleting files a client may be reading, and a failed export is never visible.
Older versions may be deleted at any time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rateboard.sources.files import Location

VERSION_PREFIX = "edition-"
STARTED_MARKER = "_STARTED"
PUBLISHED_MARKER = "_PUBLISHED"
SECTION = "section"


def export_json(df: DataFrame, folder: str, sections: Sequence[str] = ()) -> str:
    """Publish one JSON object per row, including null fields, and return the version's path.

    If `sections` is given, the output is partitioned by the `section` column, and each listed
    section gets a `section=<name>` folder even if it has no records.
    """
    version_dir = _allocate_version(df.sparkSession, folder)
    writer = df.write.mode("append").option("ignoreNullFields", "false")
    for name in sections:
        (version_dir / f"{SECTION}={name}").make_folder()
    (writer.partitionBy(SECTION) if sections else writer).json(version_dir.address)
    return _publish(version_dir)


def export_lines(lines: DataFrame, folder: str) -> str:
    """Publish a single column of serialized JSON lines and return the version's path."""
    version_dir = _allocate_version(lines.sparkSession, folder)
    lines.write.mode("append").text(version_dir.address)
    return _publish(version_dir)


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version."""
    root = Location(spark, folder)
    for version in reversed(root.numbers(VERSION_PREFIX)):
        if (_version_location(root, version) / PUBLISHED_MARKER).exists():
            return _version_location(root, version).address
    raise FileNotFoundError(f"nothing has been published in {folder}")


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the current version with an explicit schema, failing on malformed records."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    return reader.json(get_current_version_path(spark, folder))


def _version_location(root: Location, version: int) -> Location:
    return root / f"{VERSION_PREFIX}{version:06d}"


def _allocate_version(spark: SparkSession, folder: str) -> Location:
    """Reserve the next version folder, which is unique even across concurrent exports."""
    root = Location(spark, folder)
    while True:
        version_dir = _version_location(
            root, max(root.numbers(VERSION_PREFIX), default=0) + 1
        )
        if (version_dir / STARTED_MARKER).create_text(""):
            return version_dir


def _publish(version_dir: Location) -> str:
    (version_dir / PUBLISHED_MARKER).create_text("")
    return version_dir.address
