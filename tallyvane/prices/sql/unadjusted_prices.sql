-- Each close times the product of all later splits.
-- uses: current_prices
SELECT p.company_id, p.price_date, p.close_adj, coalesce(product(s.split_coef), 1) AS split_factor,
       p.close_adj * split_factor AS close_unadjusted
FROM current_prices p
LEFT JOIN current_prices s
    ON s.company_id = p.company_id AND s.price_date > p.price_date
   AND isfinite(s.split_coef) AND s.split_coef > 0
GROUP BY p.company_id, p.price_date, p.close_adj
