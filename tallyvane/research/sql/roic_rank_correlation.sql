-- Spearman's correlation between ROIC and each return; ties share their mean rank.
-- uses: roic_study_market
WITH pairs AS (
    SELECT fiscal_year, roic, unnest([1, 2, 3]) AS horizon,
           unnest([pct_change_fwd, pct_change_fwd2, pct_change_fwd3]) AS gain
    FROM roic_study_market
), ranks AS (
    SELECT fiscal_year, horizon,
           (rank() OVER by_roic + count(*) OVER by_roic) / 2 AS x,
           (rank() OVER by_gain + count(*) OVER by_gain) / 2 AS y
    FROM pairs
    WHERE isfinite(gain)
    WINDOW by_roic AS (PARTITION BY fiscal_year, horizon ORDER BY roic),
           by_gain AS (PARTITION BY fiscal_year, horizon ORDER BY gain)
)
SELECT fiscal_year, horizon, count(*) AS observations,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END
           AS rank_correlation
FROM ranks
GROUP BY ALL
