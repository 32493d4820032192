-- uses: named_events
WITH history AS (
    SELECT policy_key, date_created::DATE - DATE '2023-12-20' AS day_no FROM named_events WHERE day_no BETWEEN 0 AND 41
),
counts AS (
    SELECT g.policy_key, g.day_no, count(h.day_no) AS events
    FROM (SELECT policy_key, unnest(range(42)) AS day_no FROM (SELECT DISTINCT policy_key FROM history)) g
    LEFT JOIN history h ON h.policy_key IS NOT DISTINCT FROM g.policy_key AND h.day_no = g.day_no
    GROUP BY ALL
),
weekdays AS (
    SELECT policy_key, day_no % 7 AS weekday, avg(day_no) AS mean_day, avg(events) AS mean_events,
           sum(regr_sxy(events, day_no)) OVER policy / sum(regr_sxx(events, day_no)) OVER policy AS slope
    FROM counts
    GROUP BY policy_key, day_no % 7
    WINDOW policy AS (PARTITION BY policy_key)
),
forecast AS (
    SELECT *, mean_events + slope * (day_no - mean_day) AS events
    FROM (SELECT *, weekday + unnest([42, 49]) AS day_no FROM weekdays)
)
SELECT policy_key AS policy, DATE '2023-12-20' + day_no::INT AS day,
       CASE WHEN abs(events) <= 1e-9 THEN 0 ELSE events END AS forecast_events,
       CASE WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END AS daily_trend
FROM forecast
