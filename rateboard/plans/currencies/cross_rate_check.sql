WITH sells AS $priced_sells, crosses AS (
    SELECT * FROM $pair_quotes WHERE side = 'sell' AND NOT contains(code, 'IRR')
)
SELECT crosses.code, crosses.event_time, crosses.price, bases.price AS base_price,
       counters.price AS counter_price, crosses.price::DOUBLE * counter_price / base_price AS ratio
FROM crosses
ASOF JOIN sells AS bases
       ON bases.code = crosses.base || 'IRR' AND crosses.event_time >= bases.event_time
ASOF JOIN sells AS counters
       ON counters.code = crosses.counter || 'IRR' AND crosses.event_time >= counters.event_time
WHERE least(bases.event_time, counters.event_time) >= crosses.event_time - INTERVAL 24 HOURS
