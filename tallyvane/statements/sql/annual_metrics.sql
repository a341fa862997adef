-- Every metric for every company and fiscal year that has a matching line.
-- uses: latest_profiles
SELECT metric, company_id, p.ticker, fiscal_year,
       CAST(sum(CAST(coalesce(value_chosen, 0) AS HUGEINT) * weight) AS DOUBLE) AS amount,
       count(*) AS lines_used
FROM statement_lines
JOIN line_weights USING (statement_type, tid)
LEFT JOIN latest_profiles p USING (company_id)
WHERE period_type = 'fy'
GROUP BY ALL
