"""Publish boards and listings as JSON, using the schemas that clients expect."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    inline,
    left,
    length,
    lit,
    map_from_entries,
    map_values,
    regexp_replace,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
)
from pyspark.sql.functions import col

from rateboard.functions.codes import CATEGORIES
from rateboard.functions.times import format_feed_time
from rateboard.jobs.boards import read_or_build_boards
from rateboard.operators import display, listings
from rateboard.operators.columns import union_by_name
from rateboard.operators.markups import group_markups_by_code
from rateboard.operators.promotions import newest_promotion
from rateboard.sources.exports import (
    SECTION,
    get_current_version_path,
    export_json,
    export_lines,
    read_export,
)
from rateboard.sources.store import Snapshot, Store
from rateboard.sources.tables import (
    HISTORY,
    MARKUPS,
    PROMOTIONS,
    REJECTED_FEED,
    REJECTED_HISTORY,
)

# Maps internal column names to client-facing field names.
CLIENT_FIELD_NAMES = {
    "side": "type",
    "final_price": "price",
    "last_update": "lastUpdate",
}

RAW_COLUMNS = ("code", "side", "price", "last_update")
BOARD_NAMES = ("price", "parity")

VIEWS = (
    *BOARD_NAMES,
    "manual",
    "display",
    "markups",
    "instruments",
    "recent",
    "raw",
    "promotion",
)


def publish_view(store: Store, view: str, output_dir: str, now: datetime) -> None:
    """Publish one of `VIEWS` from a single snapshot. `now` is the manual board's timestamp."""
    snapshot = store.existing_snapshot()
    markups = snapshot.read(MARKUPS)
    match view:
        case "price" | "parity":
            publish_board(
                read_or_build_boards(snapshot).filter(col("board") == view), output_dir
            )
        case "manual":
            publish_nested_board(display.build_manual_board(markups, now), output_dir)
        case "display":
            board = display.display_board(snapshot.read(HISTORY), markups)
            publish_nested_board(display.nest_display_board(board), output_dir)
        case "markups":
            publish_markup_matrix(group_markups_by_code(markups), output_dir)
        case "instruments":
            _publish_instruments(snapshot, output_dir)
        case "recent":
            _publish_recent(snapshot, output_dir)
        case "raw":
            publish_raw_listings(snapshot, output_dir)
        case "promotion":
            publish_promotion(newest_promotion(snapshot.read(PROMOTIONS)), output_dir)
        case _:
            raise ValueError(f"view must be one of {VIEWS}, not {view!r}")


def publish_raw_listings(
    snapshot: Snapshot, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Publish `instruments` and `recent` under `output_dir`, then read back and return both."""
    return (
        _publish_instruments(snapshot, f"{output_dir}/instruments"),
        _publish_recent(snapshot, f"{output_dir}/recent"),
    )


def _publish_instruments(snapshot: Snapshot, output_dir: str) -> DataFrame:
    """Publish all instrument codes in the store, including those with only quarantined rows."""
    tables = (HISTORY, REJECTED_HISTORY, REJECTED_FEED)
    codes = union_by_name(
        snapshot.read(table).select("code") for table in tables
    ).dropna()
    return publish_records(listings.get_instrument_codes(codes), output_dir)


def _publish_recent(snapshot: Snapshot, output_dir: str) -> DataFrame:
    return publish_raw_quotes(
        listings.to_raw_rows(listings.get_recent_quotes(snapshot.read(HISTORY))),
        output_dir,
    )


def publish_records(
    df: DataFrame, output_dir: str, sections: tuple[str, ...] = ()
) -> DataFrame:
    """Publish rows with client-facing field names, and read them back with their original names."""
    records = df.withColumnsRenamed(CLIENT_FIELD_NAMES)
    export_json(records, output_dir, sections)
    published = read_export(df.sparkSession, output_dir, records.schema)
    return published.select(*records.columns).toDF(*df.columns)


def _board_fields() -> list[Column]:
    last_update = format_feed_time(col("event_time")).alias("last_update")
    return [
        col("code"),
        col("side"),
        col("final_price"),
        last_update,
        col("change_ratio"),
    ]


def publish_board(board: DataFrame, output_dir: str) -> DataFrame:
    """Publish a flat board and return the published rows."""
    return publish_records(board.select(*_board_fields()), output_dir)


def publish_live_boards(store: Store, output_dir: str) -> DataFrame:
    """Publish the price and parity boards as sections of one export version, and return them."""
    boards = read_or_build_boards(store.snapshot())
    records = boards.select(*_board_fields(), col("board").alias(SECTION))
    export_json(records.withColumnsRenamed(CLIENT_FIELD_NAMES), output_dir, BOARD_NAMES)
    return boards


def publish_nested_board(board: DataFrame, output_dir: str) -> DataFrame:
    """Publish a nested board in assets, gold and parity sections, and return the published rows.

    In the exported files, `prices` maps each side to its type and price.
    """

    def to_map_entry(element: Column) -> Column:
        side, price = element["side"], element["price"]
        return struct(side, struct(side.alias("type"), price.alias("price")))

    def to_array_element(value: Column) -> Column:
        return struct(value["type"].alias("side"), value["price"].alias("price"))

    records = board.withColumnRenamed("category", SECTION).withColumn(
        "prices", map_from_entries(transform("prices", to_map_entry))
    )
    return (
        publish_records(records, output_dir, CATEGORIES)
        .withColumnRenamed(SECTION, "category")
        .withColumn(
            "prices", sort_array(transform(map_values("prices"), to_array_element))
        )
    )


def publish_raw_quotes(df: DataFrame, output_dir: str) -> DataFrame:
    """Publish string-typed quotes unchanged, and return each `json_line` with its parsed fields."""
    records = df.select(*RAW_COLUMNS).withColumnsRenamed(CLIENT_FIELD_NAMES)
    export_json(records, output_dir)
    lines = df.sparkSession.read.text(
        get_current_version_path(df.sparkSession, output_dir)
    )
    parsed = inline(array(from_json("value", records.schema, {"mode": "FAILFAST"})))
    return lines.select(parsed, "value").toDF(*RAW_COLUMNS, "json_line")


def publish_markup_matrix(matrix: DataFrame, output_dir: str) -> None:
    """Publish one record per code, with the code and one field per side.

    To avoid key collisions, a side named `code` is escaped as `code_`, and `code_` as `code__`.
    """

    def to_map_entry(element: Column) -> Column:
        return struct(
            regexp_replace(element["side"], r"\Acode_*\z", "$0_"), element["markup"]
        )

    code_json = to_json(struct("code"))
    sides_json = to_json(map_from_entries(transform("sides", to_map_entry)))
    # Side names are not known in advance, so merge the two serialized JSON objects.
    line = concat(
        left(code_json, length(code_json) - 1), lit(","), substr(sides_json, lit(2))
    )
    export_lines(matrix.select(line), output_dir)


def publish_promotion(latest_promotion: DataFrame, output_dir: str) -> None:
    """Publish the latest promotion's text and status as separate records."""
    export_json(latest_promotion.select("textvalue"), f"{output_dir}/text")
    export_json(latest_promotion.select("enabled"), f"{output_dir}/status")
