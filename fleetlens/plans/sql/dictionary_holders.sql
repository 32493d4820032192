-- uses: dictionary_entries, dictionary_uses
SELECT dictionary, holder, count(*) AS reference_count, count(DISTINCT held_id) AS held_entries,
       count(DISTINCT held_id) FILTER (holders = 1) AS sole_entries
FROM (
    SELECT u.dictionary, holder, e.entry_id AS held_id,
           count(DISTINCT holder) OVER (PARTITION BY u.dictionary, u.entry_id) AS holders
    FROM dictionary_uses u
    LEFT JOIN dictionary_entries e ON e.dictionary = u.dictionary AND e.entry_id = u.entry_id
)
GROUP BY ALL
