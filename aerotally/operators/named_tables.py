"""Tables known by name in Spark's catalog, each replaced as a whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.sources.tables import new_workspace


def replace_named_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
    """Gives ``name`` exactly the rows, columns and types of ``df``, whatever it held before.

    The rows go to a fresh folder under the checkpoint root and the name is then pointed at it, so
    a table that is missing is created, and readers of the old folder can finish.
    """
    folder = new_workspace(df.sparkSession, f"named-{name}")
    df.write.mode("overwrite").format("parquet").partitionBy(*partition_by).option("path", folder).saveAsTable(name)


def describe_named_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """``table_name, column_name, column_type, rows, nulls`` of every column, as read by name.

    Each table is read once; one without rows has 0 in both counts.
    """
    parts = []
    for name in names:
        table = spark.table(name)
        counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in table.columns])
        types = F.create_map(*[F.lit(x) for f in table.schema for x in (f.name, f.dataType.simpleString())])
        parts.append(counts.unpivot(["_rows"], [f"`{c}`" for c in table.columns], "column_name", "nulls").select(
            F.lit(name).alias("table_name"), "column_name", types[F.col("column_name")].alias("column_type"),
            F.col("_rows").alias("rows"), "nulls"))
    return reduce(DataFrame.unionByName, parts)
