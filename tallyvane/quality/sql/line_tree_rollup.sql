-- Each line's root and depth, and the leaves at or below it, by walking down from the roots.
WITH RECURSIVE nodes AS (
    SELECT *, dense_rank() OVER (
               ORDER BY statement_type, company_id, fiscal_year, period_type) AS statement_no
    FROM statement_lines
), links AS (
    SELECT c.statement_no, c.tid, c.parent_tid
    FROM nodes c JOIN nodes p ON p.statement_no = c.statement_no AND p.tid = c.parent_tid
    WHERE c.tid <> p.tid
), walk (statement_no, tid, path) AS (
    SELECT statement_no, tid, [tid] FROM nodes ANTI JOIN links USING (statement_no, tid)
    UNION ALL
    SELECT l.statement_no, l.tid, list_append(w.path, l.tid)
    FROM walk w JOIN links l ON l.statement_no = w.statement_no AND l.parent_tid = w.tid
), totals AS (
    SELECT statement_no, tid, CAST(sum(value) AS BIGINT) AS leaf_total, count(*) AS leaf_count
    FROM (
        SELECT w.statement_no, unnest(path) AS tid, coalesce(value_chosen, 0) AS value
        FROM walk w
        JOIN nodes USING (statement_no, tid)
        ANTI JOIN links l ON l.statement_no = w.statement_no AND l.parent_tid = w.tid
    )
    GROUP BY ALL
)
SELECT statement_type, company_id, fiscal_year, period_type, tid, path[1] AS root_tid,
       CAST(len(path) - 1 AS INT) AS depth, leaf_total, leaf_count
FROM nodes
LEFT JOIN walk USING (statement_no, tid)
LEFT JOIN totals USING (statement_no, tid)
