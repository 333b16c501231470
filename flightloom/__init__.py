"""A flight data warehouse on PySpark: staging, data quality, star schema, OLAP and exports."""

__version__ = "0.1.0"
