"""Read tables by their catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def brand_ids(spark: SparkSession, table: str) -> DataFrame:
    """The model brand ids of a brand table read by its qualified name (``db.table``)."""
    return spark.table(table).select("model_brand_id")
