"""Table definitions for the batch jobs. Streaming jobs define theirs in their own modules."""

from rateboard.sources.store import Table

# poll_id or arrival_id identifies the quote's source log row; both are null for imported quotes.
# price_text is the raw price string. correction is the last rule that set the price, or null if the
# price is uncorrected. offered_text preserves the original text when a copied price overwrites it.
HISTORY = Table(
    "quote_history",
    "code string, side string, event_time timestamp, quote_date date, price decimal(20,6), "
    "price_text string, poll_id bigint, arrival_id bigint, correction string, offered_text string",
    key=("code", "side", "event_time"),
    dated_by="quote_date",
)

# request_id identifies the request that set a markup; it is null for imported and default markups.
MARKUPS = Table(
    "markups",
    "code string, side string, markup decimal(20,6), request_id bigint",
    key=("code", "side"),
)

# request_id identifies the request that posted a promotion; it is null for imported promotions.
PROMOTIONS = Table(
    "promotions",
    "last_update string, textvalue string, enabled boolean, request_id bigint",
    key=("last_update",),
)

# Includes each series' two latest prices before markup, so that boards can be updated
# incrementally without reading the history.
BOARDS = Table(
    "boards",
    "code string, side string, board string, event_time timestamp, final_price decimal(21,6), "
    "change_ratio decimal(25,2), price decimal(20,6), prev_time timestamp, "
    "prev_price decimal(20,6)",
    key=("code", "side"),
    buckets=32,
)

DAILY_CANDLES = Table(
    "daily_candles",
    "code string, side string, quote_date date, open_price decimal(20,6), "
    "high_price decimal(20,6), low_price decimal(20,6), close_price decimal(20,6), "
    "quote_count bigint",
    key=("code", "side", "quote_date"),
    dated_by="quote_date",
)

MARKUP_VERSIONS = Table(
    "markup_versions",
    "code string, side string, version_no bigint, markup decimal(20,6), valid_from timestamp, "
    "valid_to timestamp, request_id bigint",
    key=("code", "side", "version_no"),
)

KEY_VIOLATIONS = Table(
    "key_violations",
    "code string, side string, last_update string, violation string, row_count bigint, "
    "stored_rows bigint",
    key=("code", "side", "last_update"),
)

PROMOTION_LOG = Table(
    "promotion_log",
    "request_id bigint, outcome string, total_rows bigint, enabled_rows bigint",
    key=("request_id",),
)

POLL_LOG = Table(
    "poll_log",
    "poll_id bigint, readable boolean, entries bigint, uncoded bigint, bad_times bigint, "
    "inserted bigint, skipped bigint",
    key=("poll_id",),
)

REJECTED_HISTORY = Table(
    "rejected_history",
    "code string, side string, last_update string, price string",
    key=("code", "side", "last_update"),
)

REPAIR_LOG = Table(
    "repair_log",
    "code string, side string, last_update string, price decimal(20,6), event_time timestamp, "
    "outcome string",
    key=("code", "side", "last_update"),
)

REJECTED_FILES = Table(
    "rejected_files",
    "file string, raw_text string, reason string",
    key=("file", "raw_text"),
)

REJECTED_ARRIVALS = Table(
    "rejected_arrivals",
    "arrival_id bigint, received_at timestamp, code string, side string, last_update string, "
    "price string, reason string",
    key=("arrival_id",),
)

REJECTED_FEED = Table(
    "rejected_feed",
    "poll_id bigint, entry_no bigint, code string, raw_text string, reason string",
    key=("poll_id", "entry_no"),
)

REJECTED_MARKUP_REQUESTS = Table(
    "rejected_markup_requests",
    "request_id bigint, received_at timestamp, body string, reason string",
    key=("request_id",),
)

REJECTED_POSTS = Table(
    "rejected_posts",
    "request_id bigint, received_at timestamp, body string, reason string",
    key=("request_id",),
)

BATCH_TABLES = (
    HISTORY,
    MARKUPS,
    PROMOTIONS,
    BOARDS,
    DAILY_CANDLES,
    MARKUP_VERSIONS,
    KEY_VIOLATIONS,
    PROMOTION_LOG,
    POLL_LOG,
    REJECTED_HISTORY,
    REPAIR_LOG,
    REJECTED_FILES,
    REJECTED_ARRIVALS,
    REJECTED_FEED,
    REJECTED_MARKUP_REQUESTS,
    REJECTED_POSTS,
)
