-- uses: collection_contact_summary
SELECT deal_reference, customer_id, cohort_month, count_contact, avg(count_contact) OVER () AS mean_calls,
    stddev_samp(count_contact) OVER () AS stddev_calls,
    if(count_contact > mean_calls, 'Very High Contact', 'Very Low Contact') AS contact_effort_category
FROM collection_contact_summary
WHERE flag_bad_customer = 1
QUALIFY abs(count_contact - mean_calls) > 2 * stddev_calls
