"""A star schema for reporting: one fact table and four dimensions without further lookups.

Members are whole combinations of values, so a customer with lines in two markets is two members
and every line keeps its own market, segment and sub-category. The normalised model, where the
first line of a customer decides, is another set of tables and stays as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.joins import join_dimension
from martkit.operators.ordering import first_seen, ids_by_key
from martkit.plans import sales
from martkit.plans.clean import CLEANED_ROWS_SQL
from martkit.session import dataset_dir
from martkit.sources.catalog import recreate_table, table_path
from martkit.sources.snapshots import publish

NAMESPACE = "sales_star"
MEMBERS = {
    "customer": ("Customer_Name", "Market", "Segment"),
    "product": ("Product_Name", "Category", "Sub_Category"),
    "location": ("Region", "City", "Country", "State"),
}
FACT_VALUES = ("Ship_Mode", "Order_Priority", "Sales", "Quantity", "Discount", "Profit",
               "Shipping_Cost")


def date_id(day: Column | str) -> Column:
    """A day as the number yyyymmdd."""
    return F.date_format(day, "yyyyMMdd").cast("int")


def calendar(rows: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest order or ship date."""
    ends = rows.agg(F.min(F.least("Order_Date", "Ship_Date")).alias("first"),
                    F.max(F.greatest("Order_Date", "Ship_Date")).alias("last"))
    days = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.select(date_id("day").alias("id"), "day", F.year("day").alias("year"),
                       F.quarter("day").alias("quarter"), F.month("day").alias("month"),
                       F.weekday("day").alias("weekday"))


def write_star(spark: SparkSession, rows: DataFrame, root: str) -> str:
    """Write the five tables for ``rows`` to a new folder of ``root`` and switch to them.

    Members are numbered 1..n by the smallest Row_ID that holds them. Earlier loads stay readable.
    """
    version = f"{root.rstrip('/')}/load-{uuid.uuid4().hex}"
    calendar(rows).write.parquet(table_path(version, "date"))
    facts = rows
    for table, values in MEMBERS.items():
        path = table_path(version, table)
        members = first_seen(rows, list(values))
        ids_by_key(members, "first_row_id").select("id", *values).write.parquet(path)
        facts = join_dimension(facts, spark.read.parquet(path), [(v, v) for v in values],
                               {f"{table}_id": "id"}, keys_from=rows)
    facts.select("Row_ID", "Order_ID", date_id("Order_Date").alias("order_date_id"),
                 date_id("Ship_Date").alias("ship_date_id"), *[f"{t}_id" for t in MEMBERS],
                 *FACT_VALUES).write.parquet(table_path(version, "order_line"))
    tables = ("date", *MEMBERS, "order_line")
    for t in tables:
        schema = spark.read.parquet(table_path(version, t)).schema
        recreate_table(spark, NAMESPACE, t, schema, version, empty=False)
    publish(spark, root, {t: {0: table_path(version, t)} for t in tables})
    return version


def wide_lines(spark: SparkSession, version: str) -> DataFrame:
    """The facts of a load with the values of all their dimensions."""
    stored = {t: spark.read.parquet(table_path(version, t))
              for t in ("date", *MEMBERS, "order_line")}
    facts = stored["order_line"]
    rows = facts
    for name in ("Order_Date", "Ship_Date"):
        rows = join_dimension(rows, stored["date"], [(f"{name.lower()}_id", "id")], {name: "day"},
                              keys_from=facts)
    for table, values in MEMBERS.items():
        rows = join_dimension(rows, stored[table], [(f"{table}_id", "id")], {v: v for v in values},
                              keys_from=facts)
    return rows


def load_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all complete lines, held out or not; each with its ids and what they lead back to."""
    version = write_star(spark, sales.cleaned(spark, source_dir),
                         dataset_dir(spark, source_dir, "star"))
    return wide_lines(spark, version).select(
        "Row_ID", "Order_ID", "order_date_id", "ship_date_id", *[f"{t}_id" for t in MEMBERS],
        "Market", "Segment", "Sub_Category")


# ---- reference SQL (DuckDB dialect) --------------------------------------------------

def _members_sql(table: str) -> str:
    values = ", ".join(MEMBERS[table])
    return (f"{table}s AS (SELECT {values}, row_number() OVER (ORDER BY min(Row_ID)) AS {table}_id "
            f"FROM cleaned_rows GROUP BY {values})")


# Every complete line with the ids of its day and members.
STAR_LINES_SQL = f"""WITH {CLEANED_ROWS_SQL},
{', '.join(_members_sql(t) for t in MEMBERS)}
SELECT Row_ID, Order_ID, CAST(strftime(Order_Date, '%Y%m%d') AS INTEGER) AS order_date_id,
       CAST(strftime(Ship_Date, '%Y%m%d') AS INTEGER) AS ship_date_id,
       customer_id, product_id, location_id, Market, Segment, Sub_Category
FROM cleaned_rows
{' '.join(f"JOIN {t}s USING ({', '.join(MEMBERS[t])})" for t in MEMBERS)}"""
