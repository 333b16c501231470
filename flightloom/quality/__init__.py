"""Data quality reports. Each takes the location of the staging tables and of any subsequent batches."""
