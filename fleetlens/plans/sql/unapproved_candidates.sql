-- uses: candidate_events
SELECT event_id, event_time, host_id, name AS file_name,
       CASE WHEN param1 ILIKE 'DiscoveredBy%'
            THEN substr(param1, 14, greatest(strpos(lower(param1), 'filecreated') - 16, 0)) ELSE '' END AS discovered_by
FROM candidate_events
WHERE event_time >= '2024-01-24' AND event_time < '2024-01-31'
