"""Data quality audits of the downloaded files and raw tables."""
