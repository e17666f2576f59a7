"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.joins import join_dimension
from martkit.operators.ordering import dense_ids
from martkit.plans import sales
from martkit.plans.clean import CLEANED_ROWS_SQL
from martkit.session import cut_lineage


def bought_together(rows: DataFrame, order: str = "Order_ID",
                    product: str = "Product_Name") -> DataFrame:
    """Every pair of products that share an order, with how much more often than by chance.

    Products are numbered in the order of their names, so that pairs are formed, shuffled and
    counted as two numbers; names come back once per pair. Pairs are counted before the shuffle,
    and an order with very many products is divided by adaptive execution.
    """
    lines = cut_lineage(rows.select(F.col(order).alias("_order"), F.col(product).alias("_name"))
                        .distinct())
    n_orders = lines.select("_order").distinct().count()
    products = dense_ids(lines.groupBy("_name").agg(F.count(F.lit(1)).alias("_n")), ["_name"])
    numbered = cut_lineage(join_dimension(lines, products, [("_name", "_name")], {"_p": "id"},
                                          how="inner").select("_order", "_p"))
    others = numbered.select(F.col("_order").alias("_order_b"), F.col("_p").alias("_b"))
    pairs = (numbered.withColumnRenamed("_p", "_a")
             .join(others, (F.col("_order") == F.col("_order_b")) & (F.col("_a") < F.col("_b")))
             .groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("n_orders")))
    for side in ("a", "b"):
        pairs = join_dimension(pairs, products, [(f"_{side}", "id")],
                               {f"product_{side}": "_name", f"n_orders_{side}": "_n"}, how="inner",
                               keys_from=numbered)
    return pairs.select(
        "product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b",
        (F.col("n_orders").cast("double") * n_orders
         / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))).alias("lift"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same order, over all complete lines of the extract."""
    return bought_together(sales.cleaned(spark, source_dir))


# ---- reference SQL (DuckDB dialect) --------------------------------------------------

# Pairs of products of one order, and the lift over what chance would give.
PRODUCT_PAIRS_SQL = f"""WITH {CLEANED_ROWS_SQL},
in_orders AS (SELECT DISTINCT Order_ID, Product_Name FROM cleaned_rows),
sold AS (SELECT Product_Name, count(*) AS n FROM in_orders GROUP BY Product_Name),
pairs AS (
  SELECT a.Product_Name AS product_a, b.Product_Name AS product_b, count(*) AS n_orders
  FROM in_orders a JOIN in_orders b
    ON a.Order_ID = b.Order_ID AND a.Product_Name < b.Product_Name
  GROUP BY ALL)
SELECT product_a, product_b, n_orders, sa.n AS n_orders_a, sb.n AS n_orders_b,
       n_orders * (SELECT count(DISTINCT Order_ID) FROM in_orders)::DOUBLE / (sa.n::DOUBLE * sb.n)
         AS lift
FROM pairs JOIN sold sa ON sa.Product_Name = product_a
           JOIN sold sb ON sb.Product_Name = product_b"""
