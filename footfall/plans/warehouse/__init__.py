"""Event ingestion and maintenance of the derived tables."""
