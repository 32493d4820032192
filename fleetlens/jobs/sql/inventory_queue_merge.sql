WITH changes AS (
    SELECT * FROM holder_rows
    WHERE contains(source_table, 'temp_antibody_instances') AND row_date IS NOT NULL
      AND host_id IS NOT NULL AND antibody_id IS NOT NULL AND pathname_id IS NOT NULL AND filename_id IS NOT NULL
),
decisions AS (
    SELECT host_id, antibody_id, pathname_id, filename_id, first(is_put ORDER BY row_date DESC, is_put DESC) AS stays,
           min(row_date) FILTER (is_put) AS first_put
    FROM (
        SELECT host_id, antibody_id, pathname_id, filename_id, row_date, true AS is_put FROM changes
        UNION ALL
        SELECT host_id, antibody_id, other_pathname_id, other_filename_id, row_date, false FROM changes
    )
    GROUP BY ALL
),
places AS (
    SELECT host_id, antibody_id, pathname_id, filename_id, min(date_created) AS first_seen, true AS existed
    FROM antibody_instances
    WHERE host_id IS NOT NULL AND antibody_id IS NOT NULL AND pathname_id IS NOT NULL AND filename_id IS NOT NULL
    GROUP BY ALL
)
SELECT host_id, antibody_id, pathname_id, filename_id,
       CASE WHEN stays IS NULL THEN 'kept' WHEN existed THEN 'updated' ELSE 'inserted' END AS status,
       coalesce(first_seen, first_put) AS date_created
FROM places
FULL JOIN decisions USING (host_id, antibody_id, pathname_id, filename_id)
WHERE stays IS NOT FALSE
