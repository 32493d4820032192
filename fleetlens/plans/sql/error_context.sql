-- uses: error_neighbours, event_details
SELECT e.event_id, event_time, event_time::DATE AS day, hostname AS computer_name, subtype_text AS subtype,
       coalesce(param1, '') AS param1, coalesce(param2, '') AS param2,
       d.* EXCLUDE (event_id) REPLACE (
           coalesce(file_prevalence, 0) AS file_prevalence,
           coalesce(file_first_execution, TIMESTAMP '1900-01-01') AS file_first_execution,
           coalesce(file_state, '') AS file_state, coalesce(file_state_reason, '') AS file_state_reason,
           coalesce(publisher, '') AS publisher, coalesce(company, '') AS company, coalesce(product, '') AS product,
           coalesce(program_name, '') AS program_name, coalesce(file_hash, '') AS file_hash,
           coalesce(root_hash, '') AS root_hash, coalesce(root_publisher, '') AS root_publisher,
           coalesce(root_company, '') AS root_company, coalesce(root_product, '') AS root_product
       ),
       coalesce(param3, '') AS command_line
FROM named_events e
JOIN event_details d ON d.event_id = e.event_id
WHERE e.event_id IN (SELECT event_id FROM error_neighbours WHERE error_time > '2024-01-24')
