-- uses: named_events
-- Every pair of a database error and a restart, cache check, block or error within a day of it.
SELECT e.event_id, failure.event_time AS error_time
FROM named_events e
JOIN named_events failure ON failure.host_id = e.host_id
    AND abs(epoch_us(e.event_time) - epoch_us(failure.event_time)) < 86400000000
WHERE rtrim(failure.kind, ' ') = 'agent database error'
  AND (regexp_full_match(e.kind, '(agent database error|agent restart|cache check start|cache check complete) *')
       OR starts_with(e.kind, 'execution block'))
