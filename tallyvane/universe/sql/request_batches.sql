-- The companies in id order, in batches of 25.
SELECT company_id, place // 25 AS batch_no, CAST(place % 25 AS INT) AS batch_slot
FROM (
    SELECT DISTINCT company_id, dense_rank() OVER (ORDER BY company_id) - 1 AS place FROM companies
)
