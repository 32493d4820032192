-- uses: named_events
SELECT lower(rtrim(e.process_name, ' ')) AS process_name, count(*) AS estimated_events,
       (sum(count(*)) OVER ())::BIGINT AS total_events
FROM named_events e
WHERE subtype = 1003 AND rtrim(e.process_name, ' ') <> ''
GROUP BY 1
QUALIFY 100 * estimated_events >= total_events
