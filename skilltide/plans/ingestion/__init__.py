"""Feed ingestion and raw zone queries."""
