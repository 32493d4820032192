WITH cells AS (
    SELECT line_no, unnest(range(5)) AS place,
           regexp_replace(coalesce(unnest(texts), 'NULL'), '[\r\n\t]', ' ', 'g') AS cell
    FROM (
        SELECT 1 AS line_no, ['antibody_id', 'file_hash', 'company', 'creation_date', 'trust_value'] AS texts
        UNION ALL
        SELECT 2, ['', '', '', '', '']
        UNION ALL
        SELECT 2 + row_number() OVER (ORDER BY antibody_id),
               [antibody_id::VARCHAR, file_hash, company, strftime(creation_date, '%Y-%m-%d %H:%M:%S.%g'),
                   trust_value::VARCHAR]
        FROM antibodies
    )
)
SELECT line_no, string_agg(cell || repeat(CASE line_no WHEN 2 THEN '-' ELSE ' ' END, gap), ' ' ORDER BY place) AS line
FROM (SELECT *, max(length(cell)) OVER (PARTITION BY place) - length(cell) AS gap FROM cells)
GROUP BY line_no
