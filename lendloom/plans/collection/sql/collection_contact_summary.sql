-- uses: collection_call_detail
SELECT deal_reference, p.customer_id, cohort_month, flag_bad_customer, count(contact_date) AS count_contact,
    count(*) FILTER (status = 'No Answer') AS count_no_answer,
    count(*) FILTER (days_from_due < 0) AS calls_before_due,
    count(*) FILTER (days_from_due = 0) AS calls_on_due,
    count(*) FILTER (days_from_due BETWEEN 1 AND 3) AS calls_1_3_days_after,
    count(*) FILTER (days_from_due BETWEEN 4 AND 7) AS calls_4_7_days_after,
    count(*) FILTER (days_from_due > 7) AS calls_7plus_days_after,
    min(contact_date) AS first_contact, max(contact_date) AS last_contact,
    count(DISTINCT contact_date) AS distinct_days_contacted, avg(days_from_due) AS avg_days_from_due,
    max(dpd) AS max_dpd, count_contact / nullif(distinct_days_contacted, 0) AS avg_calls_per_day,
    100 * count_no_answer / nullif(count_contact, 0) AS no_answer_rate_pct
FROM collection_population p
JOIN collection_call_detail USING (deal_reference)
GROUP BY deal_reference, p.customer_id, cohort_month, flag_bad_customer
