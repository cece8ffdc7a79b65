-- uses: collection_population
SELECT deal_reference, customer_id, due_date, business_date AS contact_date, status, dpd, person_contacted,
    collector, (business_date - due_date)::INT AS days_from_due,
    CASE WHEN days_from_due > 7 THEN '7+ Days After Due' WHEN days_from_due > 3 THEN '4-7 Days After Due'
        WHEN days_from_due > 0 THEN '1-3 Days After Due' WHEN days_from_due = 0 THEN 'On Due Date'
        WHEN days_from_due < 0 THEN 'Before Due Date' ELSE 'Unknown' END AS timing_bucket
FROM collection_population
LEFT JOIN collection_calls
    ON card_no = deal_reference AND business_date BETWEEN facility_start_date AND due_date + 60
