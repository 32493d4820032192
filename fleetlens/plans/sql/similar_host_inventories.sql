WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY host_id) AS files
    FROM (SELECT DISTINCT host_id, antibody_id FROM antibody_instances WHERE antibody_id <> 0)
)
SELECT a.host_id AS host_a, b.host_id AS host_b, count(*) AS shared_files,
       count(*) / (a.files + b.files - count(*)) AS similarity
FROM owned a
JOIN owned b ON a.antibody_id = b.antibody_id AND a.host_id < b.host_id
GROUP BY a.host_id, b.host_id, a.files, b.files
HAVING 5 * count(*) >= 3 * (a.files + b.files - count(*))
