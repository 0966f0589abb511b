"""Data quality audits of the logs."""
