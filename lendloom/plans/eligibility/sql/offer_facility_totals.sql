-- uses: offer_facility_trace
SELECT business_date, count(*) AS offers, sum(flag_disburse)::BIGINT AS disbursed,
    sum(takeup_inclusive)::BIGINT AS takeup_inclusive, sum(takeup_plus_one)::BIGINT AS takeup_plus_one,
    sum(takeup_same_month)::BIGINT AS takeup_same_month, 100 * disbursed / offers AS disbursed_pct
FROM offer_facility_trace
GROUP BY business_date
