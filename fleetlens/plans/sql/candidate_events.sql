-- uses: named_events
-- The new unapproved files that are worth a rule, at any time.
SELECT * FROM named_events
WHERE rtrim(kind, ' ') = 'new unapproved file to computer'
  AND NOT regexp_matches(name, '\.(jar|class|mui)$', 'i')
  AND NOT regexp_matches(param1, '^DiscoveredBy\[(IntegrityChe|ProcessStart|LoadedImageC|AnalysisType)', 'i')
