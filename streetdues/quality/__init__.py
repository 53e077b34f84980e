"""Data quality checks for source data and pipeline outputs."""
