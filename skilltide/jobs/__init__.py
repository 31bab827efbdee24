"""Batch jobs that read and write lake tables. Each job is safe to rerun after an interruption."""
