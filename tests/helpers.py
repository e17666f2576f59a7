"""Building small source folders from rows written in a test."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

LINE_SCHEMA = (
    "Row_ID bigint, Order_ID string, Order_Date string, Ship_Date string, Ship_Mode string, "
    "Customer_Name string, Segment string, City string, State string, Country string, "
    "Region string, Market string, Category string, Sub_Category string, "
    "Product_Name string, Sales double, Quantity double, Discount double, Profit double, "
    "Shipping_Cost double, Order_Priority string, Order_Note string")
FEED_SCHEMA = ("Change_Seq bigint, Batch_ID bigint, Arrived_At timestamp_ntz, "
               "Change_Type string, " + LINE_SCHEMA)
ALIASES = [("USA", "United States"), ("UK", "United Kingdom"), ("U.S.", "United States"),
           ("U.K.", "United Kingdom")]


def line(row_id, customer, product, *, order="O-1", order_date="2020-01-02",
         ship_date="2020-01-05", ship_mode="Air", segment="Retail", city="Austin",
         state="Texas", country="USA", region="Central", market="US", category="Tools",
         sub_category="Forge", sales=100.0, quantity=2.0, discount=0.0, profit=10.5,
         shipping=4.0, priority="High", note="ok"):
    return (row_id, order, order_date, ship_date, ship_mode, customer, segment, city, state,
            country, region, market, category, sub_category, product, sales, quantity,
            discount, profit, shipping, priority, note)


def make_source(spark: SparkSession, model_dir: str, lines, feed=None) -> str:
    """A fresh source folder with the given lines, the alias rules and the model."""
    folder = tempfile.mkdtemp(prefix="martkit-src-")
    spark.createDataFrame(lines, LINE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "order_lines.parquet"))
    spark.createDataFrame(ALIASES, "Alias string, Canonical string").coalesce(1).write.parquet(
        os.path.join(folder, "country_aliases.parquet"))
    spark.read.parquet(os.path.join(model_dir, "model_columns.parquet")).coalesce(1).write.parquet(
        os.path.join(folder, "model_columns.parquet"))
    spark.createDataFrame(feed or [], FEED_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "order_line_feed.parquet"))
    return folder
