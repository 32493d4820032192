-- uses: named_events
SELECT host_id, count(*) AS event_count, first(event_id ORDER BY event_time DESC, event_id DESC) AS last_event_id,
       max(event_time) AS last_event_time,
       max(event_time) FILTER (rtrim(kind, ' ') = 'agent database error') AS last_error,
       max(event_time) FILTER (rtrim(kind, ' ') = 'cache check complete') AS last_check,
       CASE WHEN last_error IS NULL THEN 'ok' WHEN last_check > last_error THEN 'recovered' ELSE 'failing' END AS health
FROM named_events
WHERE host_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY host_id
