-- Every response of every feed with its status, its error message and its records.
WITH landed AS (
    SELECT 'catalog' AS feed, * FROM catalog_responses
    UNION ALL BY NAME SELECT 'profile' AS feed, * FROM profile_responses
    UNION ALL BY NAME SELECT 'statement' AS feed, * FROM statement_responses
    UNION ALL BY NAME SELECT 'price' AS feed, * FROM price_responses
), parsed AS (
    SELECT *, try_cast(body AS JSON) AS document,
           json_extract_string(document, '$.error') AS error_text,
           CASE feed
               WHEN 'catalog' THEN document
               WHEN 'statement' THEN json_extract(document, '$.values')
               WHEN 'price' THEN json_extract(document, '$.priceData')
               WHEN 'profile' THEN CASE
                   WHEN coalesce(document ->> 'simId', document ->> 'ticker', document ->> 'name')
                        IS NOT NULL
                   THEN json_array(document) END
           END AS record_array
    FROM landed
)
SELECT * EXCLUDE (document, record_array),
       json_extract(record_array, '$[*]') AS records,
       CASE
           WHEN body IS NULL THEN 'no_body'
           WHEN error_text IS NOT NULL THEN 'error'
           WHEN json_type(record_array) = 'ARRAY'
                AND list_has_all(['OBJECT'], json_type(record_array, '$[*]')) THEN 'ok'
           ELSE 'malformed'
       END AS status
FROM parsed
