-- uses: error_neighbours
SELECT event_id, host_id, event_time, subtype_text AS subtype
FROM named_events
WHERE event_id IN (SELECT event_id FROM error_neighbours)
