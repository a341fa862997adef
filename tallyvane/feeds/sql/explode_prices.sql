-- Every landed price, typed, with the first reason to reject it.
-- uses: payload_records
SELECT seq, record_pos, company_id,
       try_cast(regexp_extract(sent[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS price_date,
       try_cast(regexp_extract(sent[2], '^-?\d+(\.\d+)?$') AS DOUBLE) AS close_adj,
       try_cast(regexp_extract(sent[3], '^-?\d+(\.\d+)?$') AS DOUBLE) AS split_coef,
       CASE
           WHEN price_date IS NULL AND sent[1] <> '' THEN 'unreadable_price_date'
           WHEN price_date IS NULL THEN 'missing_price_date'
           WHEN close_adj IS NULL AND sent[2] <> '' THEN 'unreadable_close_adj'
           WHEN split_coef IS NULL AND sent[3] <> '' THEN 'unreadable_split_coef'
       END AS reason
FROM (
    SELECT *, json_extract_string(record, ['date', 'closeAdj', 'splitCoef']) AS sent
    FROM payload_records WHERE feed = 'price'
)
