SELECT DISTINCT business_date, facility_reference, cif, status,
    date_diff('month', start_date, business_date)::INT AS mob_facility,
    date_diff('month', start_date, maturity_date)::INT AS tenor_facility,
    strftime(start_date, '%Y%m') AS month_booking,
    if(initial_plafond > plafond, initial_plafond, plafond) AS latest_plafond, -outstanding AS os,
    os::DOUBLE / nullif(latest_plafond, 0) AS utilisation,
    if(dpd_principal <> 0, least(7, greatest(1, ceil(dpd_principal / 30))), 0)::INT AS dpd_bucket_max,
    if(dpd_final <> 0, least(7, greatest(1, ceil(dpd_final / 30))), 0)::INT AS dpd_bucket_final,
    [1, 2, 2, 2, 3, 4, 5, 5][dpd_bucket_max + 1] AS collect_max,
    coalesce(impairment_drawn, 0)::DECIMAL(38, 2) + coalesce(impairment_undrawn, 0) AS impairment
FROM facility_snapshots
WHERE facility_type = 'FDL' AND business_date = least(last_day(business_date), DATE '2025-11-10')
