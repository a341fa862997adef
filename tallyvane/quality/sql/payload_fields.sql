-- How often each top-level key occurs in each feed's records.
-- uses: payload_records
SELECT feed, field.key AS field_name, count(*) AS records_with,
       count(*) FILTER (field.value <> '') AS records_filled,
       count(*) / any_value(records) AS share, min(seq) AS first_seq
FROM (
    SELECT feed, seq, records, unnest(map_entries(CAST(record AS MAP(TEXT, TEXT)))) AS field
    FROM (SELECT *, count(*) OVER (PARTITION BY feed) AS records FROM payload_records)
)
GROUP BY ALL
