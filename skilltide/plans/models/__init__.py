"""Machine learning models."""
