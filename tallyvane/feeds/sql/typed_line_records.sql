-- Every landed line of a known statement type, typed, with the first reason to reject it.
-- uses: payload_records
WITH texts AS (
    SELECT *, json_extract_string(record, [
               'tid', 'itemUid', 'parentTid', 'displayLevel',
               'valueAssigned', 'valueCalculated', 'valueChosen']) AS sent
    FROM payload_records
    WHERE feed = 'statement' AND statement_type IN ('bs', 'pl', 'cf')
), numbers AS (
    SELECT *, [regexp_extract(x, '^(-?\d+)(\.\d+)?$', 1) FOR x IN sent] AS whole FROM texts
)
SELECT seq, record_pos, statement_type, company_id, fiscal_year, period_type, record,
       try_cast(whole[1] AS BIGINT) AS tid,
       record ->> 'standardisedName' AS standardised_name,
       try_cast(whole[2] AS BIGINT) AS item_uid,
       try_cast(whole[3] AS BIGINT) AS parent_tid,
       try_cast(whole[4] AS INT) AS display_level,
       record ->> 'checkPossible' AS check_possible,
       try_cast(whole[5] AS BIGINT) AS value_assigned,
       try_cast(whole[6] AS BIGINT) AS value_calculated,
       try_cast(whole[7] AS BIGINT) AS value_chosen,
       concat_ws('_', company_id, fiscal_year, period_type, tid) AS line_id,
       CASE
           WHEN tid IS NULL AND sent[1] <> '' THEN 'unreadable_tid'
           WHEN tid IS NULL THEN 'missing_tid'
           WHEN item_uid IS NULL AND sent[2] <> '' THEN 'unreadable_item_uid'
           WHEN parent_tid IS NULL AND sent[3] <> '' THEN 'unreadable_parent_tid'
           WHEN display_level IS NULL AND sent[4] <> '' THEN 'unreadable_display_level'
           WHEN value_assigned IS NULL AND sent[5] <> '' THEN 'unreadable_value_assigned'
           WHEN value_calculated IS NULL AND sent[6] <> '' THEN 'unreadable_value_calculated'
           WHEN value_chosen IS NULL AND sent[7] <> '' THEN 'unreadable_value_chosen'
       END AS reason
FROM numbers
