-- uses: signed_files
SELECT antibody_id, usage_counter AS file_prevalence, simple_state AS file_state, state_source AS file_state_reason,
       first_execution_date AS file_first_execution, coalesce(trust_value, -1) AS file_trust,
       coalesce(flag_text, (flags | gen_flags)::VARCHAR) AS file_flags, publisher_name AS publisher,
       CASE WHEN publisher_id = 0 THEN '' ELSE coalesce(signer_state, 'Unapproved') END AS publisher_state,
       coalesce(trust_level, '') AS publisher_trust, company, product_name AS product,
       CASE WHEN gen_flags & 524288 <> 0 THEN product_name END AS program_name, file_hash
FROM signed_files
