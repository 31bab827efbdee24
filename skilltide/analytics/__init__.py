"""Job market and data quality reports.

Each report is a function that takes DataFrames and returns a DataFrame. By convention, ``landed``
holds all landed records before deduplication, ``postings`` holds one row per posting (bronze), and
``tagged`` holds one row per posting with the silver columns that the report needs.
"""
