"""Queries that build and update the bronze, silver and gold layers."""
