"""Structured Streaming jobs. Each processes the available data, stops, and resumes from its checkpoint.

Postings can arrive weeks late and must still be counted, so no stream uses a watermark. State is kept
in persisted tables that each micro-batch looks up by key, rather than in the executors' state store.
"""
