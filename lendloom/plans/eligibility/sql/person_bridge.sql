-- uses: person_latest_facility
SELECT customer_id, business_date, customer_source, id_number, date_of_birth, gender, occupation,
    customer_risk_status, total_balance, balance_tier_description,
    facility_reference, cif, start_date, plafond, facilities
FROM customer_snapshots
LEFT JOIN person_latest_facility USING (business_date, id_number)
