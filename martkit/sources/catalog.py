"""Catalog tables: recreate a model's tables, write them, read them back, reflect them.

Tables are stored as Parquet at explicit locations under a root folder, so a fresh
session that registers them again sees the same files, and an overwrite replaces earlier
contents instead of failing on a leftover folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.plans.model import ModelSpec


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def recreate_table(spark: SparkSession, namespace: str, table: str, schema: StructType,
                   root: str, empty: bool = True) -> None:
    """Drop ``namespace.table`` if present and create it with ``schema`` at its location.

    With ``empty`` the table's files are replaced by an empty write, so earlier contents
    are gone; otherwise the caller's first write must overwrite.
    """
    ensure_namespace(spark, namespace)
    name = f"`{namespace}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet "
              f"LOCATION '{table_path(root, table)}'")
    if empty:
        spark.createDataFrame([], schema).write.insertInto(name, overwrite=True)


def schema_recreate(spark: SparkSession, model: ModelSpec, namespace: str, root: str,
                    empty: bool = True) -> None:
    """Drop and recreate exactly the model's tables with their declared types."""
    for t in model.load_order():
        recreate_table(spark, namespace, t, model.tables[t].schema, root, empty)


def write_table(df: DataFrame, namespace: str, table: str, overwrite: bool = False) -> None:
    """Write rows into an existing table, matching columns by position after a name check."""
    target = df.sparkSession.table(f"`{namespace}`.`{table}`")
    if [c.lower() for c in target.columns] != [c.lower() for c in df.columns]:
        raise ValueError(f"{namespace}.{table}: columns {df.columns} do not match "
                         f"{target.columns}")
    df.write.insertInto(f"`{namespace}`.`{table}`", overwrite=overwrite)


def overwrite_table(df: DataFrame, namespace: str, table: str, root: str) -> None:
    """Store ``df`` as ``namespace.table``, replacing any table of that name."""
    ensure_namespace(df.sparkSession, namespace)
    (df.write.mode("overwrite").format("parquet").option("path", table_path(root, table))
     .saveAsTable(f"`{namespace}`.`{table}`"))


def read_stored(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """The whole stored table, read from its files.

    Refreshed first: another session, such as a stream's, may have added files.
    """
    spark.catalog.refreshTable(f"`{namespace}`.`{table}`")
    return spark.table(f"`{namespace}`.`{table}`")


def catalog_reflect(spark: SparkSession, namespace: str) -> DataFrame:
    """(table_name, column_name, position, data_type) of every table in ``namespace``.

    Reads only catalog metadata, whose size is the number of columns, not of rows.
    """
    rows = []
    for t in spark.catalog.listTables(namespace):
        if t.isTemporary:
            continue
        for pos, c in enumerate(spark.table(f"`{namespace}`.`{t.name}`").schema, start=1):
            rows.append((t.name, c.name, pos, c.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string")


def stored_row_counts(spark: SparkSession, namespace: str, tables: list[str]) -> DataFrame:
    """(table_name, n_rows) of the given stored tables, counted from storage."""
    parts = [read_stored(spark, namespace, t).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "n_rows")
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
