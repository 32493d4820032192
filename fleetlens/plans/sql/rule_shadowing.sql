-- uses: best_rule_match
WITH duels AS (
    SELECT m.master_rule_id, w.master_rule_id AS winner, count(DISTINCT m.event_id) AS events
    FROM rule_matches m
    JOIN best_rule_match w ON w.event_id = m.event_id
    GROUP BY ALL
)
SELECT master_rule_id, rule_name, coalesce(sum(events), 0)::BIGINT AS matched_events,
       coalesce(sum(events) FILTER (winner = master_rule_id), 0)::BIGINT AS won_events,
       CASE WHEN matched_events = 0 THEN 'idle' WHEN won_events = 0 THEN 'shadowed' ELSE 'deciding' END AS verdict,
       first(winner ORDER BY events DESC, winner) FILTER (winner <> master_rule_id) AS beaten_by
FROM (SELECT DISTINCT master_rule_id, rule_name FROM effective_rules)
LEFT JOIN duels USING (master_rule_id)
GROUP BY master_rule_id, rule_name
