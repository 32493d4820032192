-- uses: named_events
SELECT lower(rtrim(e.process_name, ' ')) AS process_name,
       array_to_string(list_transform(segments, lambda segment, place:
           CASE WHEN place = 3 AND segments[1] = 'c:' AND segments[2] IN ('users', 'documents and settings') THEN '*'
                WHEN length(regexp_replace(segment, '[^0-9]', '', 'g')) >= 3 THEN '*' ELSE segment END
       ), '\') AS directory_pattern,
       count(DISTINCT host_id) AS host_count, count(*) AS event_count,
       count(DISTINCT nullif(antibody_id, 0)) AS file_count,
       count(DISTINCT nullif(antibody_id, 0)) FILTER (threat > 0) AS harmful_files
FROM (SELECT *, string_split(lower(path), '\') AS segments FROM named_events) e
LEFT JOIN antibodies USING (antibody_id)
WHERE subtype = 1003 AND event_time >= '2024-01-03' AND event_time < '2024-01-31'
  AND rtrim(path, ' ') <> '' AND rtrim(e.process_name, ' ') <> '' AND NOT starts_with(path, '\\')
GROUP BY 1, 2
HAVING host_count >= 3
