-- uses: due_date_call_counters
SELECT last_call_offset, count(*) AS loans, sum(total_calls)::BIGINT AS calls, calls / loans AS avg_calls
FROM due_date_call_counters
WHERE last_call_offset >= 0
GROUP BY last_call_offset
