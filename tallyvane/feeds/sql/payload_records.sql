-- One row per record of an ok response.
-- uses: decoded_responses
SELECT * EXCLUDE (body, records), unnest(records) AS record,
       CAST(generate_subscripts(records, 1) - 1 AS INT) AS record_pos
FROM decoded_responses
WHERE status = 'ok'
