-- Income lines summed over four successive quarters, and their gap to the annual report.
WITH income AS (
    SELECT company_id, tid, fiscal_year, period_type, coalesce(value_chosen, 0) AS value,
           CAST(list_position(['Q1', 'Q2', 'Q3', 'Q4'], period_type) AS INT) AS fiscal_quarter,
           fiscal_year * 4 + fiscal_quarter AS quarter_no
    FROM statement_lines
    WHERE statement_type = 'pl'
), sums AS (
    SELECT q.company_id, q.tid, q.fiscal_year, q.fiscal_quarter,
           CAST(sum(b.value) AS BIGINT) AS trailing_value
    FROM income q
    JOIN income b ON b.company_id = q.company_id AND b.tid = q.tid
     AND b.quarter_no BETWEEN q.quarter_no - 3 AND q.quarter_no
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT sums.*, CASE WHEN sums.fiscal_quarter = 4 THEN a.value - trailing_value END AS annual_gap
FROM sums
LEFT JOIN (SELECT * FROM income WHERE period_type = 'fy') a USING (company_id, tid, fiscal_year)
