-- The lines that differ from the sum of their direct children.
SELECT statement_type, company_id, fiscal_year, period_type, p.tid,
       coalesce(p.value_chosen, 0) AS reported,
       CAST(sum(coalesce(c.value_chosen, 0)) AS BIGINT) AS children_total,
       reported - children_total AS difference, count(*) AS child_count
FROM statement_lines p
JOIN statement_lines c USING (statement_type, company_id, fiscal_year, period_type)
WHERE c.parent_tid = p.tid AND c.tid <> p.tid
GROUP BY statement_type, company_id, fiscal_year, period_type, p.tid, p.value_chosen
HAVING difference <> 0
