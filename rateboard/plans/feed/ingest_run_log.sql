WITH seen AS (
    SELECT poll_id, count(*) AS members, count(code) AS coded,
           count(code) FILTER (event_time IS NOT NULL) AS usable
    FROM $entries GROUP BY poll_id
), firsts AS (
    SELECT min(poll_id) AS poll_id
    FROM $stream_feed_quotes ANTI JOIN $quotes USING (code, side, event_time)
    GROUP BY code, side, event_time
)
SELECT poll_id, readable, coalesce(members, 0) AS entries, coalesce(members - coded, 0) AS uncoded,
       coalesce(coded - usable, 0) AS bad_times, coalesce(added, 0) AS inserted,
       coalesce(2 * usable, 0) - inserted AS skipped
FROM $polls
LEFT JOIN seen USING (poll_id)
LEFT JOIN (SELECT poll_id, count(*) AS added FROM firsts GROUP BY poll_id) USING (poll_id)
