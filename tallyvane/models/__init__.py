"""Statistical models. Rows stay distributed; only aggregates and coefficients reach the driver."""
