-- uses: unapproved_candidates, rule_matches
SELECT c.event_id, m.* EXCLUDE (event_id, place)
FROM unapproved_candidates c
LEFT JOIN rule_matches m ON m.event_id = c.event_id AND place = 1
