-- uses: unapproved_candidates, rule_matches
WITH alone AS (
    SELECT m.master_rule_id, c.event_id, c.host_id
    FROM rule_matches m
    JOIN unapproved_candidates c ON c.event_id = m.event_id
    ANTI JOIN rule_matches other ON other.event_id = m.event_id AND other.master_rule_id <> m.master_rule_id
)
SELECT master_rule_id, rule_name,
       count(DISTINCT event_id) AS uncovered_events, count(DISTINCT host_id) AS affected_hosts
FROM effective_rules
LEFT JOIN alone USING (master_rule_id)
GROUP BY ALL
