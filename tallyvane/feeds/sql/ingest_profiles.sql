-- One typed row per ok profile response.
-- uses: payload_records
SELECT seq, company_id, record ->> 'ticker' AS ticker, record ->> 'name' AS company_name,
       record ->> 'sectorName' AS sector_name,
       try_cast(regexp_extract(record ->> 'fyearEnd', '^(-?\d+)(\.\d+)?$', 1) AS INT) AS fyear_end,
       try_cast(regexp_extract(record ->> 'employees', '^(-?\d+)(\.\d+)?$', 1) AS BIGINT)
           AS employees,
       fetched_at
FROM payload_records
WHERE feed = 'profile'
