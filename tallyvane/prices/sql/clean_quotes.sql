-- The quotes with NaN as null.
SELECT * REPLACE (
    if(isnan(close_adj), NULL, close_adj) AS close_adj,
    if(isnan(split_coef), NULL, split_coef) AS split_coef)
FROM price_quotes
