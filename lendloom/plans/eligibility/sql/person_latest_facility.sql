SELECT f.business_date, c.id_number, f.facility_reference, f.cif, f.start_date, f.plafond,
    count(*) OVER (PARTITION BY f.business_date, c.id_number) AS facilities
FROM (SELECT DISTINCT * FROM facility_snapshots) f
JOIN customer_snapshots c ON c.business_date = f.business_date AND c.customer_id = f.cif
WHERE contains(f.facility_type, 'FDL') AND c.customer_source = 'LP' AND c.id_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY f.business_date, c.id_number ORDER BY f.start_date DESC NULLS LAST, f.facility_reference
) = 1
