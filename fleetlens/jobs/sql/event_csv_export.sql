SELECT event_id, array_to_string([
    CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
         ELSE coalesce(field, '') END
    FOR field IN [
        event_id::VARCHAR, strftime(event_time, '%Y-%m-%d %H:%M:%S.%g'), strftime(event_time, '%Y-%m-%d 00:00:00.000'),
        (subtype = 1003)::INT::VARCHAR, username, param1, '0x' || hex(encode(param2)), concat('"', param3, '"')
    ]
], ',') AS record
FROM agent_events
