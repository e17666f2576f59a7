"""Customer identity: which name spellings belong to one customer.

Spellings are linked when they fold to the same text (outer white space removed,
Unicode lower-case) or when they appear on lines of the same order. Groups are the
connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import trim_fold
from martkit.operators.components import shared_key_components
from martkit.plans import sales


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw customer name with its group's smallest name and the group's size."""
    raw = sales.raw_lines(spark, source_dir).where(F.col("Customer_Name").isNotNull())
    by_fold = raw.select(F.col("Customer_Name").alias("node"),
                         F.concat(F.lit("f:"), trim_fold("Customer_Name")).alias("key"))
    by_order = raw.select(F.col("Customer_Name").alias("node"),
                          F.concat(F.lit("o:"), F.col("Order_ID")).alias("key"))
    pairs = by_fold.unionByName(by_order).distinct()
    comps = shared_key_components(pairs)
    return comps.select(F.col("node").alias("Customer_Name"), F.col("label").alias("group_name"),
                        F.col("size").cast("bigint").alias("group_size"))
