-- uses: loan_pushes
WITH feeds AS (
    SELECT business_date AS report_date, true AS is_call, length(call_time) AS time_length
    FROM collection_calls
    UNION ALL BY NAME
    SELECT created_at::DATE AS report_date, false AS is_call, linked_loan FROM loan_pushes
), calendar AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM feeds
), daily AS (
    SELECT report_date, count(*) FILTER (is_call) AS calls, count(*) FILTER (time_length = 22) AS long_times,
        count(*) FILTER (time_length = 8) AS short_times, calls - long_times - short_times AS other_times,
        count(*) FILTER (NOT is_call) AS pushes, count(linked_loan) AS pushes_with_loan
    FROM calendar
    LEFT JOIN feeds USING (report_date)
    GROUP BY report_date
)
SELECT *, 100 * pushes_with_loan / nullif(pushes, 0) AS extraction_pct, 0 IN (calls, pushes) AS zero_activity,
    (SELECT min(d.report_date - e.report_date) FROM daily e
        WHERE e.report_date <= d.report_date AND e.calls > 0)::INT AS days_since_call,
    (SELECT min(d.report_date - e.report_date) FROM daily e
        WHERE e.report_date <= d.report_date AND e.pushes > 0)::INT AS days_since_push
FROM daily d
