-- uses: studied_calls
SELECT customer_id, count(*) AS attempts, count(*) - 10 AS excess,
    count(DISTINCT deal_reference) AS loans_called, list(call_day ORDER BY call_day)[11] AS breach_date
FROM studied_calls
WHERE customer_id IS NOT NULL AND call_day - facility_start_date BETWEEN 0 AND 60
GROUP BY ALL
HAVING count(*) > 10
