"""Registry of the streaming jobs by name, and of the streaming-only tables."""

from rateboard.streaming import alerts, candles, pairs, polls, requests, sessions

STREAM_JOBS = {
    job.name: job
    for job in (
        polls.FEED_QUOTES_JOB,
        polls.HISTORY_JOB,
        polls.BOARDS_JOB,
        requests.MARKUPS_JOB,
        requests.PROMOTIONS_JOB,
        candles.CANDLES_JOB,
        pairs.PAIRS_JOB,
        alerts.ALERTS_JOB,
        sessions.SESSIONS_JOB,
    )
}

STREAM_TABLES = (
    polls.FEED_QUOTES,
    candles.HOURLY_CANDLES,
    candles.CANDLE_QUOTES,
    pairs.SIDE_PAIRS,
    pairs.PAIRED_ARRIVALS,
    alerts.PRICE_ALERTS,
    alerts.CURRENT_QUOTES,
    sessions.SESSIONS,
    sessions.COUNTED_ARRIVALS,
)
