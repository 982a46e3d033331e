"""Read-only data quality audits of the exports and stored tables."""
