-- The study of the whole market; the query adds only the order.
-- uses: roic_study_market
SELECT * FROM roic_study_market
