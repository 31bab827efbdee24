SELECT * FROM gold WHERE ingest_week = (SELECT max(ingest_week) FROM gold)
