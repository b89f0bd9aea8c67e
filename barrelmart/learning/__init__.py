"""Models that impute missing values or cross-check the source data."""
