"""Reports on what cleaning and normalisation do to the data.

They show where the model's choices lose or bend information: first-row-wins keys,
customers and products with conflicting attributes, lines shipped before they were
ordered, how the split divides markets, and which lines cleaning drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.missing import missing_flags
from martkit.functions.text import fold_case_accents
from martkit.operators.joins import join_dimension
from martkit.operators.ordering import dense_ids, first_seen
from martkit.plans import sales
from martkit.plans.clean import CLEANED_ROWS_SQL as _CLEANED
from martkit.plans.clean import sql_tokens
from martkit.session import cut_lineage, dataset_dir


def _first_values(main: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    return first_seen(main, [key], carry=attrs).drop("first_row_id")


def first_row_wins_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main-part lines whose market, segment or sub-category the model cannot return."""
    main = sales.main_part(spark, source_dir)
    cust = _first_values(main, "Customer_Name", ["Market", "Segment"])
    prod = _first_values(main, "Product_Name", ["Sub_Category"])
    lines = main.select("Customer_Name", "Product_Name", "Market", "Segment", "Sub_Category")
    lines = join_dimension(lines, cust, [("Customer_Name", "Customer_Name")],
                           {"_m": "Market", "_s": "Segment"})
    lines = join_dimension(lines, prod, [("Product_Name", "Product_Name")], {"_sc": "Sub_Category"})
    flagged = cut_lineage(lines.select(
        "Customer_Name", "Product_Name",
        (~F.col("Market").eqNullSafe(F.col("_m"))).alias("lm"),
        (~F.col("Segment").eqNullSafe(F.col("_s"))).alias("ls"),
        (~F.col("Sub_Category").eqNullSafe(F.col("_sc"))).alias("lc")))
    per_cust = (flagged.groupBy("Customer_Name")
                .agg(F.max("lm").alias("km"), F.max("ls").alias("ks"),
                     F.max(F.col("lm") | F.col("ls")).alias("kms")))
    per_prod = flagged.groupBy("Product_Name").agg(F.max("lc").alias("kc"))
    # Three one-row totals, each an aggregate over the whole input.
    ln = flagged.agg(F.count_if("lm").alias("m"), F.count_if("ls").alias("s"),
                     F.count_if("lc").alias("c"),
                     F.count_if(F.col("lm") | F.col("ls") | F.col("lc")).alias("a")).collect()[0]
    kc = per_cust.agg(F.count_if("km").alias("km"), F.count_if("ks").alias("ks"),
                      F.count_if("kms").alias("kms")).collect()[0]
    kp = per_prod.agg(F.count_if("kc").alias("kc")).collect()[0]
    rows = [("Market", ln["m"], kc["km"]), ("Segment", ln["s"], kc["ks"]),
            ("Sub_Category", ln["c"], kp["kc"]), ("any", ln["a"], kc["kms"] + kp["kc"])]
    return spark.createDataFrame(rows, "column_name string, n_lines bigint, n_keys bigint")


def customer_market_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers buying in more than one market or segment."""
    main = sales.main_part(spark, source_dir)
    per = main.groupBy("Customer_Name").agg(
        F.count_distinct("Market").alias("n_markets"),
        F.count_distinct("Segment").alias("n_segments"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by("Market", "Row_ID").alias("first_market"))
    return per.where((F.col("n_markets") > 1) | (F.col("n_segments") > 1)).select(
        "Customer_Name", "n_markets", "n_segments", "n_lines", "first_market")


def product_subcategory_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose lines carry more than one category or sub-category."""
    main = sales.main_part(spark, source_dir)
    per = main.groupBy("Product_Name").agg(
        F.count_distinct("Sub_Category").alias("n_sub_categories"),
        F.count_distinct("Category").alias("n_categories"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by("Sub_Category", "Row_ID").alias("first_sub_category"))
    return per.where((F.col("n_sub_categories") > 1) | (F.col("n_categories") > 1)).select(
        "Product_Name", "n_sub_categories", "n_categories", "n_lines", "first_sub_category")


def ship_before_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned lines shipped before their order date."""
    rows = sales.cleaned(spark, source_dir)
    early = F.datediff("Order_Date", "Ship_Date")
    return (rows.where(F.col("Ship_Date") < F.col("Order_Date"))
            .select("Row_ID", "Order_Date", "Ship_Date", early.cast("int").alias("days_early"),
                    "in_holdout"))


def split_balance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per market, cleaned lines in the main part and the holdout."""
    rows = sales.cleaned(spark, source_dir)
    per = rows.groupBy("Market").agg(F.count_if(~F.col("in_holdout")).alias("n_main"),
                                     F.count_if("in_holdout").alias("n_holdout"))
    return per.select("Market", F.col("n_main").cast("bigint"),
                      F.col("n_holdout").cast("bigint"),
                      (F.col("n_holdout") / (F.col("n_main") + F.col("n_holdout")))
                      .alias("holdout_share"))


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines that cleaning drops, with the columns that made them incomplete.

    The quarantined lines, with all raw values, are also written to their own table.
    """
    raw = sales.raw_lines(spark, source_dir)
    flags = missing_flags(raw)
    names = F.array_compact(F.array(*[F.when(p, F.lit(c)) for c, p in flags]))
    bad = raw.withColumn("missing_columns", names).where(F.size("missing_columns") > 0)
    path = dataset_dir(spark, source_dir, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("Row_ID", "missing_columns",
                         F.size("missing_columns").cast("int").alias("n_missing"))


def sort_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main-part rows numbered 0..n-1 by order date, customer, product, sales, Row_ID."""
    main = sales.main_part(spark, source_dir).select(
        "Order_Date", "Customer_Name", "Product_Name", "Sales", "Row_ID")
    numbered = dense_ids(main, ["Order_Date", "Customer_Name", "Product_Name", "Sales",
                                "Row_ID"], id_col="position", start=0)
    return numbered.select("position", "Row_ID")


def build_customer_dim_folded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension keyed by names folded for case and accents (white space kept).

    Names are first reduced to one row per raw spelling; only those distinct spellings
    go through the folding function.
    """
    main = sales.main_part(spark, source_dir)
    built = sales._built(spark, source_dir, ["market", "segment"])
    per_name = first_seen(main, ["Customer_Name"], carry=["Market", "Segment"])
    folded = per_name.withColumn("_fold", fold_case_accents("Customer_Name"))
    groups = folded.groupBy("_fold").agg(
        F.min_by(F.struct("Customer_Name", "Market", "Segment"), "first_row_id").alias("_f"),
        F.min("first_row_id").alias("first_row_id"),
        F.count(F.lit(1)).alias("n_spellings"))
    rows = groups.select(F.col("_f.Customer_Name").alias("customer_name"),
                         F.col("_f.Market").alias("Market"), F.col("_f.Segment").alias("Segment"),
                         "first_row_id", "n_spellings")
    rows = join_dimension(rows, built["market"], [("Market", "market_value")], {"market_id": "id"})
    rows = join_dimension(rows, built["segment"], [("Segment", "segment_type")],
                          {"segment_id": "id"})
    numbered = dense_ids(rows, ["first_row_id"], id_col="id")
    return numbered.select("id", "customer_name", F.col("market_id").cast("bigint"),
                           F.col("segment_id").cast("bigint"), "n_spellings")


def holdout_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension, how many holdout lines carry a natural key the main part lacks.

    Those are the members an incremental load of the holdout would add: a measure of how
    well a model loaded from the main part covers unseen lines.
    """
    model = sales.model_spec(spark, source_dir)
    rows = sales.cleaned(spark, source_dir)
    main, hold = rows.where(~F.col("in_holdout")), rows.where("in_holdout")
    out = []
    for t in model.dimension_tables():
        keys = [c.source_column for c in model.tables[t].key_columns]
        seen = main.select(*keys).distinct()
        unseen = hold.select(*keys).join(seen, keys, "left_anti")
        out.append(unseen.agg(F.count(F.lit(1)).alias("n_lines"),
                              F.count_distinct(F.struct(*keys)).alias("n_keys"))
                   .select(F.lit(t).alias("table_name"), "n_lines", "n_keys"))
    n_hold = hold.count()
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result.select("table_name", F.lit(n_hold).cast("bigint").alias("n_holdout_lines"),
                         F.col("n_lines").cast("bigint").alias("n_unseen_lines"),
                         F.col("n_keys").cast("bigint").alias("n_unseen_keys"))


# ---- reference SQL (DuckDB dialect) --------------------------------------------------

# Customers with more than one market or segment in the main part.
CUSTOMER_CONFLICTS_SQL = f"""WITH {_CLEANED}
SELECT Customer_Name, CAST(count(DISTINCT Market) AS BIGINT) AS n_markets,
       CAST(count(DISTINCT Segment) AS BIGINT) AS n_segments,
       CAST(count(*) AS BIGINT) AS n_lines, arg_min(Market, Row_ID) AS first_market
FROM main_rows GROUP BY Customer_Name
HAVING count(DISTINCT Market) > 1 OR count(DISTINCT Segment) > 1"""

# Products with more than one category or sub-category in the main part.
PRODUCT_CONFLICTS_SQL = f"""WITH {_CLEANED}
SELECT Product_Name, CAST(count(DISTINCT Sub_Category) AS BIGINT) AS n_sub_categories,
       CAST(count(DISTINCT Category) AS BIGINT) AS n_categories,
       CAST(count(*) AS BIGINT) AS n_lines, arg_min(Sub_Category, Row_ID) AS first_sub_category
FROM main_rows GROUP BY Product_Name
HAVING count(DISTINCT Sub_Category) > 1 OR count(DISTINCT Category) > 1"""

# Cleaned lines shipped before their order date.
SHIPPED_EARLY_SQL = f"""WITH {_CLEANED}
SELECT Row_ID, Order_Date, Ship_Date, CAST(Order_Date - Ship_Date AS INTEGER) AS days_early,
       in_holdout
FROM split_rows WHERE Ship_Date < Order_Date"""

# Main and holdout lines per market.
SPLIT_BALANCE_SQL = f"""WITH {_CLEANED}
SELECT Market, CAST(count_if(NOT in_holdout) AS BIGINT) AS n_main,
       CAST(count_if(in_holdout) AS BIGINT) AS n_holdout,
       count_if(in_holdout) / count(*) AS holdout_share
FROM split_rows GROUP BY Market"""

# Main-part lines numbered by date, customer, product, sales and Row_ID.
SORTED_POSITIONS_SQL = f"""WITH {_CLEANED}
SELECT CAST(row_number() OVER (ORDER BY Order_Date, Customer_Name, Product_Name, Sales, Row_ID)
            - 1 AS BIGINT) AS position, Row_ID
FROM main_rows"""

# Lines and keys whose market, segment or sub-category first-row-wins overrides.
FIRST_ROW_LOSSES_SQL = f"""WITH {_CLEANED},
cust AS (SELECT Customer_Name, arg_min(Market, Row_ID) AS m, arg_min(Segment, Row_ID) AS s
         FROM main_rows GROUP BY 1),
prod AS (SELECT Product_Name, arg_min(Sub_Category, Row_ID) AS sc FROM main_rows GROUP BY 1),
flags AS (SELECT r.Customer_Name, r.Product_Name, r.Market IS DISTINCT FROM c.m AS lm,
                 r.Segment IS DISTINCT FROM c.s AS ls, r.Sub_Category IS DISTINCT FROM p.sc AS lc
          FROM main_rows r JOIN cust c USING (Customer_Name) JOIN prod p USING (Product_Name)),
kc AS (SELECT bool_or(lm) AS km, bool_or(ls) AS ks, bool_or(lm OR ls) AS kms
       FROM flags GROUP BY Customer_Name),
kp AS (SELECT bool_or(lc) AS kc FROM flags GROUP BY Product_Name)
SELECT 'Market' AS column_name, (SELECT count_if(lm) FROM flags) AS n_lines,
       (SELECT count_if(km) FROM kc) AS n_keys
UNION ALL SELECT 'Segment', (SELECT count_if(ls) FROM flags), (SELECT count_if(ks) FROM kc)
UNION ALL SELECT 'Sub_Category', (SELECT count_if(lc) FROM flags), (SELECT count_if(kc) FROM kp)
UNION ALL SELECT 'any', (SELECT count_if(lm OR ls OR lc) FROM flags),
       (SELECT count_if(kms) FROM kc) + (SELECT count_if(kc) FROM kp)"""

# Raw lines that cleaning drops, with their missing columns.
QUARANTINED_ROWS_SQL = f"""
SELECT Row_ID, missing_columns, CAST(len(missing_columns) AS INTEGER) AS n_missing
FROM (SELECT Row_ID, list_filter([{", ".join(
    f"CASE WHEN {p} THEN '{c}' END" for c, p in [
        ("Row_ID", "Row_ID IS NULL")] + [
        (c, f"{c} IS NULL OR " + (f"isnan({c})" if c in (
            "Sales", "Quantity", "Discount", "Profit", "Shipping_Cost")
            else f"{c} IN {sql_tokens()}")) for c in (
            "Order_ID", "Order_Date", "Ship_Date", "Ship_Mode", "Customer_Name", "Segment",
            "City", "State", "Country", "Region", "Market", "Category", "Sub_Category",
            "Product_Name", "Sales", "Quantity", "Discount", "Profit", "Shipping_Cost",
            "Order_Priority", "Order_Note")])}], lambda x: x IS NOT NULL) AS missing_columns
      FROM order_lines)
WHERE len(missing_columns) > 0"""

# Holdout lines and keys per dimension whose natural key the main part lacks.
HOLDOUT_COVERAGE_SQL = f"""WITH {_CLEANED},
hold AS (SELECT * FROM split_rows WHERE in_holdout),
unseen AS (
  SELECT 'category' AS table_name, Category AS k1, NULL AS k2, NULL AS k3, NULL AS k4 FROM hold
    WHERE Category NOT IN (SELECT Category FROM main_rows)
  UNION ALL SELECT 'subcategory', Sub_Category, NULL, NULL, NULL FROM hold
    WHERE Sub_Category NOT IN (SELECT Sub_Category FROM main_rows)
  UNION ALL SELECT 'market', Market, NULL, NULL, NULL FROM hold
    WHERE Market NOT IN (SELECT Market FROM main_rows)
  UNION ALL SELECT 'segment', Segment, NULL, NULL, NULL FROM hold
    WHERE Segment NOT IN (SELECT Segment FROM main_rows)
  UNION ALL SELECT 'customer', Customer_Name, NULL, NULL, NULL FROM hold
    WHERE Customer_Name NOT IN (SELECT Customer_Name FROM main_rows)
  UNION ALL SELECT 'product', Product_Name, NULL, NULL, NULL FROM hold
    WHERE Product_Name NOT IN (SELECT Product_Name FROM main_rows)
  UNION ALL SELECT 'location', Region, City, Country, State FROM hold h
    WHERE NOT EXISTS (SELECT 1 FROM main_rows m WHERE m.Region = h.Region
                      AND m.City = h.City AND m.Country = h.Country AND m.State = h.State)),
tables AS (SELECT * FROM (VALUES ('category'), ('subcategory'), ('market'), ('segment'),
                                 ('customer'), ('product'), ('location')) t(table_name))
SELECT t.table_name, (SELECT CAST(count(*) AS BIGINT) FROM hold) AS n_holdout_lines,
       CAST(count(u.table_name) AS BIGINT) AS n_unseen_lines,
       CAST(count(DISTINCT (u.k1, u.k2, u.k3, u.k4)) FILTER (WHERE u.table_name IS NOT NULL)
            AS BIGINT) AS n_unseen_keys
FROM tables t LEFT JOIN unseen u ON u.table_name = t.table_name
GROUP BY t.table_name"""
