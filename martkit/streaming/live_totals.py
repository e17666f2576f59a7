"""Sales totals per market and month that follow a stream of changes.

Beside the current order lines, the totals are kept as a small table. Each delivery takes from
them what its changes replace or delete and adds the new values, so its cost follows its size.
Sums are decimals: taking a value away again leaves no rounding error, and the totals don't depend
on how the feed is divided into deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.missing import any_missing
from martkit.functions.scalars import parse_date, to_whole_int
from martkit.operators.changes import (changed_rows, initial_target, latest_changes,
                                       merge_into_target, write_target)
from martkit.plans.clean import missing_predicate_sql
from martkit.plans.feed import MERGED_EXTRACT_SQL
from martkit.session import path_exists, store_rows

_MONEY = "decimal(38,10)"
_KEYS = ["Market", "month"]
_SUMS = ["sales", "profit", "quantity", "n_lines"]


def line_totals(lines: DataFrame, sign: int = 1) -> DataFrame:
    """Totals of the complete ones among raw order lines, or with ``sign`` -1 what they take away."""
    complete = lines.where(~any_missing(lines))
    return (complete.groupBy("Market", F.trunc(parse_date("Order_Date"), "month").alias("month"))
            .agg((F.sum(F.col("Sales").cast(_MONEY)) * sign).cast(_MONEY).alias("sales"),
                 (F.sum(F.col("Profit").cast(_MONEY)) * sign).cast(_MONEY).alias("profit"),
                 (F.sum(to_whole_int("Quantity")) * sign).cast("bigint").alias("quantity"),
                 (F.count(F.lit(1)) * sign).alias("n_lines")))


def _added_up(totals: DataFrame) -> DataFrame:
    return (totals.groupBy(*_KEYS)
            .agg(*[F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in _SUMS])
            .where("n_lines <> 0"))


def start_totals(lines: DataFrame, folder: str) -> None:
    """Store raw order lines and their totals, ready for changes."""
    write_target(initial_target(lines, "Row_ID"), f"{folder}/lines", dynamic=False)
    line_totals(lines).write.mode("overwrite").parquet(f"{folder}/totals/delivery=-1")


def apply_delivery(spark: SparkSession, folder: str, changes: DataFrame, delivery: int,
                   value_cols: list[str]) -> None:
    """Bring totals and lines up to date with delivery number ``delivery`` (0, 1, ...).

    The totals come first. If a delivery is repeated because it stopped between the two steps, its
    totals are there already, and only the lines are brought up to date.
    """
    how = ("Row_ID", "Change_Seq", "Change_Type", value_cols)
    newest = store_rows(latest_changes(changes, *how))
    path = f"{folder}/totals/delivery={delivery}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        removed, added = changed_rows(spark, f"{folder}/lines", newest, *how)
        before = spark.read.parquet(f"{folder}/totals/delivery={delivery - 1}")
        _added_up(before.unionByName(line_totals(removed, -1)).unionByName(line_totals(added))
                  ).write.mode("overwrite").parquet(path)
    merge_into_target(spark, f"{folder}/lines", newest, *how, one_per_key=True)


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(Market, month, sales, profit, quantity, n_lines) after the last delivery."""
    stored = spark.read.parquet(f"{folder}/totals")
    last = stored.agg(F.max("delivery")).first()[0]
    return stored.where(F.col("delivery") == last).select(
        *_KEYS, F.col("sales").cast("double"), F.col("profit").cast("double"), "quantity",
        "n_lines")


# Totals of the complete lines after the whole feed (DuckDB dialect).
LIVE_TOTALS_SQL = f"""
SELECT Market, CAST(date_trunc('month', CAST(Order_Date AS TIMESTAMP)) AS DATE) AS month,
       sum(Sales) AS sales, sum(Profit) AS profit,
       CAST(sum(CAST(trunc(Quantity) AS BIGINT)) AS BIGINT) AS quantity, count(*) AS n_lines
FROM ({MERGED_EXTRACT_SQL}) lines
WHERE NOT {missing_predicate_sql('lines')}
GROUP BY 1, 2"""
