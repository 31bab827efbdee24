"""Data quality checks for the feed, landed records and extraction results."""
