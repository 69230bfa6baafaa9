"""Parquet tables of a chart data set."""

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table (`chart_rows`, `chart_lines`, `markets`, ...) lazily.

    Parquet scans are vectorised and prune columns and push filters, so later
    projections decide what is actually read."""
    return spark.read.parquet(table_path(tables_dir, name))
