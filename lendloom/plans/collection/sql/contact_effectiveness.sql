-- uses: collection_call_detail
WITH per_customer AS (
    SELECT cohort_month, flag_bad_customer, p.customer_id, count(*) AS calls,
        count(DISTINCT contact_date) AS call_days,
        count(*) FILTER (status IN ('PAYMENT PLAN', 'Pickup', 'UNDER NEGOTIATION')) AS reached,
        count(*) FILTER (status = 'No Answer') AS missed
    FROM collection_population p
    JOIN collection_call_detail USING (deal_reference)
    WHERE contact_date IS NOT NULL AND p.customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT cohort_month, flag_bad_customer, count(*) AS customers, avg(calls) AS avg_calls,
    min(calls) AS min_calls, max(calls) AS max_calls, stddev_samp(calls) AS stddev_calls,
    avg(call_days) AS avg_call_days, 100 * sum(reached) / sum(calls) AS pct_successful_contact,
    100 * sum(missed) / sum(calls) AS pct_no_answer
FROM per_customer
GROUP BY ALL
