-- uses: offer_demographics, offer_score_attachment
WITH counted AS (
    SELECT product_code, propensity_score_bin, count(DISTINCT d.customer_id) AS customers,
        sum(customers) OVER (PARTITION BY product_code) AS of_product
    FROM offer_demographics d
    JOIN offer_score_attachment USING (business_date, loan_offer_id)
    WHERE business_date BETWEEN DATE '2025-03-01' AND DATE '2025-10-31' AND propensity_score_bin IS NOT NULL
    GROUP BY product_code, propensity_score_bin
)
SELECT * EXCLUDE (of_product), (20000 * customers + of_product) // (2 * of_product) / 100 AS pct_within_product
FROM counted
