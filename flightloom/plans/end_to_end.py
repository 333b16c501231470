"""End-to-end pipeline that runs all three jobs in order, from raw CSV files to the exported extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightloom.plans.exports import export_extract
from flightloom.plans.staging import load_staging
from flightloom.plans.warehouse import refresh_warehouse


def csv_to_extract(
    spark: SparkSession,
    input_location: str,
    staging_location: str,
    warehouse_location: str,
    output_location: str,
) -> DataFrame:
    """Stage the files, rebuild the warehouse and export the extract. Each job logs its row counts."""
    load_staging(spark, input_location, staging_location)
    refresh_warehouse(spark, staging_location, warehouse_location)
    return export_extract(spark, warehouse_location, output_location)
