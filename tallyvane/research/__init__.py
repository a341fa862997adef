"""Study of whether high return on invested capital (ROIC) predicts high share-price returns."""
