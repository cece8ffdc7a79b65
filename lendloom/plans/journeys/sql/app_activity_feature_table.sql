WITH windows AS (
    SELECT last_day(month) AS feature_date, window_months, month - to_months(window_months - 1) AS opens
    FROM generate_series(DATE '2024-12-01', DATE '2025-10-01', INTERVAL 1 MONTH) AS months (month),
        unnest([1, 3, 6]) AS lengths (window_months)
), held AS (
    SELECT feature_date, customer_id, window_months, event_time, event_time::DATE AS day, event_name, session_id,
        device.make AS make, device.app_version AS version
    FROM app_events
    JOIN windows ON event_time::DATE BETWEEN opens AND feature_date
    WHERE customer_id IS NOT NULL AND session_id IS NOT NULL
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY feature_date, customer_id, window_months, day) AS of_day,
        make <> lag(make IGNORE NULLS) OVER (own ORDER BY event_time, make) AS new_make,
        version <> lag(version IGNORE NULLS) OVER (own ORDER BY event_time, version) AS new_version
    FROM held
    WINDOW own AS (PARTITION BY feature_date, customer_id, window_months)
), visits AS (
    SELECT feature_date, customer_id, window_months, count(*) AS sessions, avg(seconds) AS session_seconds_avg,
        max(seconds) AS session_seconds_max
    FROM (
        SELECT feature_date, customer_id, window_months, session_id,
            (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds
        FROM held
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT feature_date, customer_id, window_months, count(*) AS events, count(DISTINCT day) AS active_days,
    max(of_day) AS daily_max, count(DISTINCT day) FILTER (hour(event_time) < 5 OR hour(event_time) = 23) AS night_days,
    count(*) FILTER (contains(event_name, 'pocket')) / count(*) AS pocket_share, sessions, session_seconds_avg,
    session_seconds_max, count(*) FILTER (new_make) AS device_changes, count(*) FILTER (new_version) AS version_changes,
    any_value(make ORDER BY event_time DESC, make DESC) AS latest_make
FROM compared
JOIN visits USING (feature_date, customer_id, window_months)
GROUP BY ALL
