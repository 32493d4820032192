-- uses: signed_files, named_events
WITH undecided AS (SELECT antibody_id, publisher_id AS signer, threat
    FROM signed_files WHERE coalesce(state_key, '') NOT IN ('approved', 'banned')),
instances AS (
    SELECT signer, host_id
    FROM antibody_instances JOIN undecided USING (antibody_id) WHERE local_state NOT IN (1, 4, 7, 8, 11, 12)
),
blocks AS (
    SELECT signer FROM named_events JOIN undecided USING (antibody_id)
    WHERE starts_with(kind, 'execution block') AND event_time >= '2024-01-17' AND event_time < '2024-01-31'
),
impact AS (
    SELECT publisher_id, publisher_name,
           (SELECT count(*) FROM undecided WHERE signer = publisher_id) AS open_files,
           (SELECT count(*) FROM undecided WHERE signer = publisher_id AND threat > 0) AS harmful_files,
           (SELECT count(*) FROM instances WHERE signer = publisher_id) AS unapproved_instances,
           (SELECT count(DISTINCT host_id) FROM instances WHERE signer = publisher_id) AS host_count,
           (SELECT count(*) FROM blocks WHERE signer = publisher_id) AS block_count
    FROM publishers
    WHERE lower(rtrim(simple_state, ' ')) IS DISTINCT FROM 'approved'
)
SELECT *, (row_number() OVER (ORDER BY block_count DESC, unapproved_instances DESC, publisher_id))::INT AS impact_rank
FROM impact
