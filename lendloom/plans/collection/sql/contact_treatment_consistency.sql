-- uses: collection_contact_summary
SELECT p.cohort_month, day_maturity, p.flag_bad_customer, count(*) AS loans,
    count(*) - count(first_contact) AS loans_never_called, avg(count_contact) AS avg_calls,
    min(count_contact) AS min_calls, max(count_contact) AS max_calls,
    stddev_samp(count_contact) AS stddev_calls, avg(first_contact - due_date) AS avg_first_call_offset
FROM collection_population p
JOIN collection_contact_summary USING (deal_reference)
GROUP BY ALL
