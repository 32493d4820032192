SELECT host_id, hostname,
       count(*) OVER (PARTITION BY lower(rtrim(hostname, ' '))) AS registrations,
       first_value(host_id) OVER namesakes AS current_host_id,
       row_number() OVER namesakes = 1 AS is_current,
       (SELECT count(*) FROM antibody_instances i WHERE i.host_id = h.host_id) AS instance_rows
FROM hostmain h
WHERE deleted = 0 AND rtrim(hostname, ' ') <> ''
WINDOW namesakes AS (PARTITION BY lower(rtrim(hostname, ' ')) ORDER BY last_poll_date DESC NULLS LAST, host_id DESC)
QUALIFY registrations > 1
