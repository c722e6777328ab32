"""Data quality audits of loads and stored tables: ingested rows, rejects and discrepancies."""
