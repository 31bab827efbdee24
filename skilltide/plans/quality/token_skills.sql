SELECT id, skill, ingest_week FROM token_mentions
