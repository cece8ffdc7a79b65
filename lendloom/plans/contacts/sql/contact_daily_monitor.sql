-- uses: flagged_contacts
SELECT activity_date, activity_type, upper(status) AS status, is_dpd, channel, category,
    dayname(activity_date) AS day_of_week, count(*) AS activities, count(DISTINCT collector) AS collectors,
    count(DISTINCT loan_reference) AS loans, count(*) FILTER (is_active) AS active_number,
    count(*) FILTER (was_answered) AS answered,
    count(*) FILTER (was_answered AND coalesce(person_contacted, 'RPC') = 'RPC') AS rpc,
    count(*) FILTER (was_answered AND person_contacted = 'TPC') AS tpc, count(*) FILTER (promised) AS ptp,
    strftime(min(activity_time), '%H:%M:%S') AS min_time, strftime(max(activity_time), '%H:%M:%S') AS max_time
FROM flagged_contacts
GROUP BY ALL
