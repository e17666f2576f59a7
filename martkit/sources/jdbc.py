"""The model's tables in a relational database over JDBC.

Writes declare each string column's length bound (from the model) so the database
enforces it, and go parents first so foreign keys can be declared there. Reads split a
table over ranges of its integer id, one range per task, instead of one connection
reading everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.model import ModelSpec


def column_types(model: ModelSpec, table: str) -> str:
    """``createTableColumnTypes`` text: VARCHAR(n) for bounded strings."""
    spec = model.tables[table]
    return ", ".join(f"{c.name} VARCHAR({c.max_length})" for c in spec.columns
                     if c.data_type == "string" and c.max_length)


def write_model(tables: dict[str, DataFrame], model: ModelSpec, url: str,
                properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Replace the model's tables in the database, parents before children."""
    for t in model.load_order():
        writer = (tables[t].write.mode("overwrite")
                  .option("batchsize", str(batch_size))
                  .option("truncate", "false"))
        types = column_types(model, t)
        if types:
            writer = writer.option("createTableColumnTypes", types)
        writer.jdbc(url, t, properties=properties)


def read_table_by_id(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                     id_col: str = "id", partitions: int = 8) -> DataFrame:
    """A table read in ``partitions`` id ranges between its smallest and largest id."""
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi "
                                   f"FROM {table}) b", properties=properties)
              .select(F.col("lo").cast("long"), F.col("hi").cast("long")).collect()[0])
    if bounds[0] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=id_col, lowerBound=bounds[0],
                           upperBound=bounds[1] + 1, numPartitions=partitions,
                           properties=properties)


def read_model(spark: SparkSession, model: ModelSpec, url: str, properties: dict[str, str],
               partitions: int = 8) -> dict[str, DataFrame]:
    """Every model table read back in id ranges."""
    return {t: read_table_by_id(spark, url, t, properties,
                                model.tables[t].primary_key.name, partitions)
            for t in model.load_order()}
