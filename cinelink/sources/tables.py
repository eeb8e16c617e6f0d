"""Tables stored as Parquet under one folder, one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``. Column pruning and filters reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
