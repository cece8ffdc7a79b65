-- uses: due_date_call_counters
SELECT if(plafond <= 500000, 'Small', if(plafond <= 1000000, 'Medium', 'Large')) AS loan_size,
    if(messenger > 0, 'Messenger Used', 'Phone Only') AS contact_strategy, count(*) AS loans,
    avg(total_calls) AS avg_calls, avg(pickups) AS avg_pickups, avg(plafond) AS avg_plafond,
    5000 * avg_calls AS collection_cost, 0.3 * avg_plafond - collection_cost AS net_value
FROM collection_population
JOIN due_date_call_counters USING (deal_reference)
WHERE flag_bad_customer = 1 AND call_timing = 'after_due' AND total_calls > 0
GROUP BY loan_size, contact_strategy
