SELECT * FROM gold
WHERE ingest_week = (SELECT max(ingest_week) FROM gold WHERE ingest_week < (SELECT date_trunc('week', max(fetched_at)) FROM landed))
