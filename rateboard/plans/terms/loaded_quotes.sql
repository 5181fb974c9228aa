-- The history after one load of all polls.
WITH offers AS (
    SELECT code, side, event_time, price_text, NULL AS poll_id, NULL AS entry_no FROM $quotes
    UNION ALL
    SELECT code, unnest(['buy', 'sell']), event_time, unnest([entry ->> 'alis', entry ->> 'satis']),
           poll_id, entry_no
    FROM $entries WHERE code IS NOT NULL AND event_time IS NOT NULL
), loaded AS (
    SELECT code, side, event_time, price_text FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY code, side, event_time ORDER BY poll_id NULLS FIRST, entry_no) = 1
)
SELECT * FROM $corrected_quotes
