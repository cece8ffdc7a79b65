-- uses: dated_calls
WITH written AS (
    SELECT *, if(length(call_time) = 8, call_day || ' ' || call_time || '+00', call_time) AS long_form,
        try_strptime(long_form, '%Y-%m-%d %H:%M:%S+00') AS parsed
    FROM dated_calls
)
SELECT business_date, card_no, call_day,
    CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S+00') = long_form AND long_form >= '0001'
        THEN parsed END AS called_at,
    (business_date - call_day)::INT AS days_late, status, dpd, collector, campaign_name, person_contacted,
    CASE WHEN starts_with(remark, '(') AND contains(remark, ')')
        THEN regexp_extract(remark, '^\(([^)]*)\)', 1) END AS remark_tag,
    CASE WHEN card_no IS NULL THEN 'no_loan' WHEN call_day IS NULL THEN 'bad_date'
        WHEN called_at IS NULL THEN 'bad_time' END AS defect
FROM written
