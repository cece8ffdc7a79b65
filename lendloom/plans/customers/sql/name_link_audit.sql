WITH named AS (
    SELECT customer_id, customer_source, id_number, nullif(upper(trim(full_name, ' ')), '') AS name
    FROM customer_snapshots
    WHERE business_date = DATE '2025-08-31'
)
SELECT lp.customer_id, count(*) FILTER (app.name = lp.name) AS name_matches,
    count(*) FILTER (app.id_number = lp.id_number) AS id_matches,
    count(*) FILTER (app.name = lp.name AND app.id_number = lp.id_number) AS both_matches,
    CASE name_matches WHEN 0 THEN 'no_name_match' WHEN 1 THEN if(both_matches = 1, 'confirmed', 'unconfirmed')
        ELSE 'ambiguous' END AS verdict
FROM (FROM named WHERE customer_source = 'LP') lp
LEFT JOIN (FROM named WHERE customer_source = 'LFS') app ON app.name = lp.name OR app.id_number = lp.id_number
GROUP BY lp.customer_id
