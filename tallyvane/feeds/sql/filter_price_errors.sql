-- The ok price responses.
-- uses: decoded_responses
SELECT seq, company_id, start_date, end_date, CAST(len(records) AS INT) AS record_count
FROM decoded_responses
WHERE feed = 'price' AND status = 'ok'
