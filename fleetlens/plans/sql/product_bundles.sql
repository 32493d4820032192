WITH baskets AS (
    SELECT *, count(DISTINCT host_id) OVER () AS hosts, count(*) OVER (PARTITION BY product) / hosts AS own_support
    FROM (
        SELECT DISTINCT host_id, lower(rtrim(product_name, ' ')) AS product
        FROM antibody_instances JOIN antibodies USING (antibody_id)
        WHERE host_id IS NOT NULL AND local_state NOT IN (1, 4, 7, 8, 11, 12) AND rtrim(product_name, ' ') <> ''
    )
),
pairs AS (
    SELECT a.host_id, a.hosts, a.product AS product_1, b.product AS product_2, NULL::VARCHAR AS product_3,
           a.own_support * b.own_support AS by_chance
    FROM baskets a JOIN baskets b ON b.host_id = a.host_id AND a.product < b.product
),
triples AS (
    SELECT p.* REPLACE (c.product AS product_3, by_chance * c.own_support AS by_chance)
    FROM pairs p JOIN baskets c ON c.host_id = p.host_id AND product_2 < c.product
)
SELECT product_1, product_2, product_3, count(*) AS host_count, count(*) / hosts AS support,
       count(*) / hosts / by_chance AS lift
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples)
GROUP BY product_1, product_2, product_3, hosts, by_chance
HAVING count(*) >= 3 AND 100 * count(*) >= hosts
