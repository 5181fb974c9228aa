WITH rejected AS (
    SELECT code, side, last_update AS written, price AS amount,
           translate(trim(last_update, ' '), '۰۱۲۳۴۵۶۷۸۹', '0123456789') AS plain
    FROM quote_history WHERE $feed_time IS NULL
), split AS (
    SELECT *, list_filter([
        regexp_extract(plain, '^(\d\d?)-(\d\d?)-(\d{4}) (.*)$', ['d', 'm', 'y', 'clock']),
        regexp_extract(plain, '^(\d\d?)\.(\d\d?)\.(\d{4}) (.*)$', ['d', 'm', 'y', 'clock']),
        regexp_extract(plain, '^(\d{4})-(\d\d?)-(\d\d?) (.*)$', ['y', 'm', 'd', 'clock'])
    ], lambda form: form.y <> '')[1] AS part
    FROM rejected
), respelled AS (
    SELECT *, lpad(part.d, 2, '0') || '-' || lpad(part.m, 2, '0') || '-' || part.y || ' '
              || part.clock AS last_update
    FROM split
), timed AS (
    SELECT code, side, written, $number AS price, $feed_time AS event_time FROM respelled
)
SELECT code, side, written AS last_update, price, event_time,
       CASE WHEN event_time IS NULL THEN 'unreadable'
            WHEN taken OR written > min(written) OVER (PARTITION BY code, side, event_time)
            THEN 'duplicate' ELSE 'restored' END AS outcome
FROM timed
LEFT JOIN (SELECT code, side, event_time, true AS taken FROM $quotes) USING (code, side, event_time)
