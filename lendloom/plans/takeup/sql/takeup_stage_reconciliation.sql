-- uses: offer_campaign_attribution
SELECT business_date, count(*) AS snapshot_rows, count(d.customer_id) AS demographics_rows,
    count(c.customer_id) AS campaign_rows, count(DISTINCT s.customer_id) AS snapshot_customers,
    count(DISTINCT c.customer_id) AS campaign_customers, snapshot_rows - demographics_rows AS lost_rows,
    count(DISTINCT c.customer_id) FILTER (c.offers > 1) AS multi_row_customers,
    snapshot_rows = demographics_rows AND snapshot_rows = campaign_rows AS conserved
FROM offer_base_snapshot s
LEFT JOIN offer_demographics d USING (business_date, loan_offer_id)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY business_date, customer_id) AS offers
    FROM offer_campaign_attribution
) c USING (business_date, loan_offer_id)
GROUP BY business_date
