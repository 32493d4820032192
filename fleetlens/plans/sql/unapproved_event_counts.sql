-- uses: signed_files
SELECT e.host_id, count(*) AS unapproved_events
FROM agent_events e
JOIN pathnames p ON p.pathname_id = e.pathname_id AND NOT starts_with(p.pathname, '\\')
LEFT JOIN signed_files f ON f.antibody_id = e.antibody_id
WHERE e.subtype = 1003 AND e.event_time >= '2024-01-03'
  AND regexp_matches(e.param1, '^DiscoveredBy\[(Kernel:Creat|Kernel:MmapW|Kernel:Renam|Kernel:Write|MSICallback\])',
      'i')
  AND f.source_key IS DISTINCT FROM 'reputation' AND f.signer_key IS DISTINCT FROM 'approved'
  AND (f.first_execution_date IS NOT NULL OR EXISTS (
      SELECT 1 FROM antibody_instances i
      WHERE i.host_id = e.host_id AND i.antibody_id = e.antibody_id AND i.local_flags & 16384 <> 0))
GROUP BY e.host_id
