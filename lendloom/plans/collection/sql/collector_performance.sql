-- uses: studied_calls
SELECT collector, count(*) AS total_calls, count(DISTINCT deal_reference) AS loans_handled,
    count(*) FILTER (status = 'Pickup') AS total_pickups,
    (20000 * total_pickups // total_calls + 1) // 2 / 100 AS pickup_rate_pct
FROM studied_calls
WHERE collector IS NOT NULL AND day_offset >= 0
GROUP BY collector
HAVING total_calls >= 100
