"""Weekly skill-demand trends from job postings, on Apache Spark."""

__version__ = "0.1.0"
