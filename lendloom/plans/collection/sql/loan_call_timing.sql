-- uses: studied_calls
WITH offsets AS (
    SELECT deal_reference,
        min(day_offset) FILTER (day_offset < 0) AS first_before,
        max(day_offset) FILTER (day_offset < 0) AS last_before,
        min(day_offset) FILTER (day_offset >= 0) AS first_after,
        max(day_offset) FILTER (day_offset >= 0) AS last_after
    FROM studied_calls
    WHERE in_first_month
    GROUP BY ALL
)
SELECT deal_reference,
    due_date + first_before AS first_call_before_due, due_date + last_before AS last_call_before_due,
    due_date + first_after AS first_call_after_due, due_date + last_after AS last_call_after_due,
    first_before AS diff_first_call_and_before_due, last_before AS diff_last_call_and_before_due,
    first_after AS diff_first_call_and_after_due, last_after AS diff_last_call_and_after_due
FROM collection_population
LEFT JOIN offsets USING (deal_reference)
