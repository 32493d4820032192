WITH beginnings AS (
    SELECT pathname_id, left(path, size) AS directory
    FROM (SELECT pathname_id, lower(pathname_ci) AS path, unnest(generate_series(1, length(lower(pathname_ci)))) AS size
        FROM pathnames)
    WHERE substr(path, size + 1, 1) IN ('', '\', '/')
)
SELECT directory, len(regexp_extract_all(directory, '[^\\/]+'))::INT AS depth, count(*) AS instance_count,
       count(*) FILTER (local_state NOT IN (1, 4, 7, 8, 11, 12)) AS unapproved_count,
       count(DISTINCT host_id) FILTER (local_state NOT IN (1, 4, 7, 8, 11, 12)) AS unapproved_hosts
FROM antibody_instances
JOIN beginnings USING (pathname_id)
WHERE trim(directory, '\/') <> ''
GROUP BY directory
