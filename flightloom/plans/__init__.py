"""Warehouse ETL jobs: CSV to staging, staging to the star schema, incremental updates and exports."""
