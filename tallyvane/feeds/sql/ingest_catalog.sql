-- Each company's first entry in the latest download that lists it.
-- uses: payload_records
SELECT id AS company_id, record ->> 'ticker' AS ticker, record ->> 'name' AS company_name,
       seq AS source_seq
FROM (
    SELECT *, try_cast(regexp_extract(record ->> 'simId', '^(-?\d+)(\.\d+)?$', 1) AS BIGINT) AS id
    FROM payload_records WHERE feed = 'catalog'
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, record_pos) = 1
