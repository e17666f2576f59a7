"""Jobs over the retail order-line extract, each a function of (spark, source folder).

The source folder holds the input tables as Parquet: ``order_lines`` (the raw wide
extract, which may also be delimited text, ``order_lines.csv``), ``order_line_feed`` (changes delivered later), ``country_aliases`` and
``model_columns`` (the target model). Every job reads whole tables. Jobs that need the
cleaned main part or the stored model run the cleaning or the load first; within one
application those steps run once per unchanged source folder and are reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from martkit.operators.reconcile import differing_by_content
from martkit.plans.clean import (CLEANED_ROWS_SQL, SplitResult, clean_by_rules, read_main,
                                 read_parts, write_split, write_text_parts)
from martkit.plans.load import (load_model, rebuild_from_store, reconcile_with_store,
                                verify_load as verify_stored)
from martkit.plans.model import ModelSpec, model_from_frame
from martkit.plans.normalize import build_lookup_dimensions, build_model, is_lookup
from martkit.session import dataset_dir, path_exists, path_stamp, qualified, read_table
from martkit.sources.catalog import schema_recreate
from martkit.sources.csv_io import read_csv
from martkit.sources.snapshots import latest_snapshot, publish

NAMESPACE = "sales_model"
RAW = "order_lines"
FEED = "order_line_feed"
ALIASES = "country_aliases"
MODEL = "model_columns"
EXTRACT_COLUMNS = (
    "Row_ID bigint, Order_ID string, Order_Date string, Ship_Date string, Ship_Mode string, "
    "Customer_Name string, Segment string, City string, State string, Country string, "
    "Region string, Market string, Category string, Sub_Category string, Product_Name string, "
    "Sales double, Quantity double, Discount double, Profit double, Shipping_Cost double, "
    "Order_Priority string, Order_Note string")

_split_cache: dict[tuple, SplitResult] = {}
# The stored namespace holds one load at a time: remember which source it holds.
_load_cache: dict[tuple, dict[str, int]] = {}
# The load that a job has appended to since, and the folder where it records what it added.
_append_cache: dict[tuple, str] = {}


def clear_cache() -> None:
    """Forget reused cleaning and load results, so the next job recomputes them."""
    _split_cache.clear()
    _load_cache.clear()
    _append_cache.clear()


def _fingerprint(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> tuple:
    stamp = []
    for n in names:
        found = path_stamp(spark, _stored_at(spark, source_dir, n))
        if found is None:
            return (None,)
        stamp.append((n, *found))
    return (spark.sparkContext.applicationId, qualified(spark, source_dir), tuple(stamp))


def source_stamp(spark: SparkSession, source_dir: str) -> str:
    """Text that changes when a table from which the model is loaded is replaced."""
    return repr(_fingerprint(spark, source_dir, (RAW, ALIASES, MODEL))[1:])


def _stored_at(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where a table is: Parquet or, if there is none, delimited text."""
    path = f"{source_dir.rstrip('/')}/{name}"
    text_only = not path_exists(spark, f"{path}.parquet") and path_exists(spark, f"{path}.csv")
    return f"{path}.csv" if text_only else f"{path}.parquet"


def raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract with its column types, from Parquet or from delimited text."""
    path = _stored_at(spark, source_dir, RAW)
    if path.endswith(".csv"):
        return read_csv(spark, path, schema=StructType.fromDDL(EXTRACT_COLUMNS))
    return spark.read.parquet(path)


def model_spec(spark: SparkSession, source_dir: str) -> ModelSpec:
    return model_from_frame(read_table(spark, source_dir, MODEL))


def prepare_split(spark: SparkSession, source_dir: str) -> SplitResult:
    """Clean and split the extract and store its typed rows (reused)."""
    key = _fingerprint(spark, source_dir, (RAW, ALIASES))
    if key[0] is not None and key in _split_cache:
        return _split_cache[key]
    res = write_split(spark, raw_lines(spark, source_dir),
                      read_table(spark, source_dir, ALIASES),
                      dataset_dir(spark, source_dir, "split"))
    if key[0] is not None:
        _split_cache[key] = res
    return res


def cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """All cleaned rows with ``in_holdout``."""
    res = prepare_split(spark, source_dir)
    return read_parts(spark, res, raw_lines(spark, source_dir).columns)


def main_part(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows that are not held out."""
    res = prepare_split(spark, source_dir)
    return read_main(spark, res, raw_lines(spark, source_dir).columns)


def model_root(spark: SparkSession, source_dir: str) -> str:
    """The folder that holds all loads of a source, and says which one is published."""
    return dataset_dir(spark, source_dir, "model")


def prepare_load(spark: SparkSession, source_dir: str) -> dict[str, int]:
    """Load the main part into the stored model as a full refresh (reused)."""
    key = _fingerprint(spark, source_dir, (RAW, ALIASES, MODEL))
    if key[0] is not None and key in _load_cache:
        return _load_cache[key]
    _load_cache.clear()
    _append_cache.clear()
    counts = load_model(spark, main_part(spark, source_dir), model_spec(spark, source_dir),
                        NAMESPACE, model_root(spark, source_dir), note=repr(key[1:]))
    if key[0] is not None:
        _load_cache[key] = counts
    return counts


def prepare_append(spark: SparkSession, source_dir: str, job: str) -> str:
    """The folder in which ``job`` records what it appends to the stored load.

    The first call loads the main part and gives a new folder. Later calls give the same one, also
    in another application, so that the job goes on from what is stored, until a full refresh or
    another job replaces the load.
    """
    key = (job, *_fingerprint(spark, source_dir, (RAW, ALIASES, MODEL)))
    if key in _append_cache:
        return _append_cache[key]
    root, model = model_root(spark, source_dir), model_spec(spark, source_dir)
    note = repr((job, *key[2:]))
    stored = latest_snapshot(spark, root)
    if stored and stored.note == note:
        version = stored.folders[model.fact_tables()[0]][0].rsplit("/", 1)[0]
        schema_recreate(spark, model, NAMESPACE, version, empty=False)
        _append_cache.clear()
    else:
        prepare_load(spark, source_dir)
        stored = latest_snapshot(spark, root)
        publish(spark, root, stored.folders, note)
        version = stored.folders[model.fact_tables()[0]][0].rsplit("/", 1)[0]
    # From here on the stored model may hold more than the load, whether or not the job ends.
    _load_cache.clear()
    _append_cache[key] = f"{version}-{job}"
    return _append_cache[key]


# ---- cleaning and split -------------------------------------------------------------

def clean_and_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows of the extract with the exact, repeatable 20% holdout flag.

    The main part and the holdout are written as delimited text, too.
    """
    rows = cleaned(spark, source_dir)
    write_text_parts(spark, prepare_split(spark, source_dir), rows.drop("in_holdout").columns)
    return rows


def clean_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows with only the columns that the model stores, by the model's own rules."""
    rules = read_table(spark, source_dir, MODEL).where(
        F.col("Source_Column").isNotNull() & F.col("Ref_Table").isNull())
    return clean_by_rules(raw_lines(spark, source_dir), rules,
                          read_table(spark, source_dir, ALIASES))


def profile_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and data columns of the raw extract, the cleaned rows and each split part."""
    res = prepare_split(spark, source_dir)
    rows = [("raw", res.raw_rows, res.n_cols), ("clean", res.clean_rows, res.n_cols),
            ("main", res.main_rows, res.n_cols), ("holdout", res.holdout_rows, res.n_cols)]
    return spark.createDataFrame(rows, "stage string, n_rows bigint, n_cols int")


# ---- model building -----------------------------------------------------------------

def _built(spark: SparkSession, source_dir: str, only: list[str] | None = None
           ) -> dict[str, DataFrame]:
    """Model tables built from the main part (``only`` those and their parents)."""
    return build_model(main_part(spark, source_dir), model_spec(spark, source_dir), only=only)


def build_lookup_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two-column dimensions stacked as (table_name, id, value)."""
    model = model_spec(spark, source_dir)
    tables = [t for t in model.dimension_tables() if is_lookup(model.tables[t])]
    built = build_lookup_dimensions(main_part(spark, source_dir), model, tables)
    frames = [built[t].select(F.lit(t).alias("table_name"), F.col("id"),
                              F.col(model.tables[t].key_columns[0].name).alias("value"))
              for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, ["customer"])["customer"]


def build_location_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, ["location"])["location"]


def build_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, ["product"])["product"]


def build_order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir)["orders"]


# ---- load, rebuild, verify ----------------------------------------------------------

def load_snowflake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the model as a full refresh; (table_name, n_rows) per stored table."""
    counts = prepare_load(spark, source_dir)
    return spark.createDataFrame(sorted(counts.items()), "table_name string, n_rows bigint")


def rebuild_wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 19-column wide table rebuilt from the stored model, with the fact id."""
    prepare_load(spark, source_dir)
    wide = rebuild_from_store(spark, model_spec(spark, source_dir), NAMESPACE)
    order = ["id", "Category", "City", "Country", "Customer_Name", "Market", "Order_Date",
             "Ship_Date", "Order_Priority", "Product_Name", "Region", "Segment", "Ship_Mode",
             "State", "Sub_Category", "Discount", "Profit", "Quantity", "Sales",
             "Shipping_Cost"]
    return wide.select(*order)


def verify_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names, shape and cell-by-cell findings for the stored model."""
    prepare_load(spark, source_dir)
    return verify_stored(spark, main_part(spark, source_dir), model_spec(spark, source_dir),
                         NAMESPACE)


def refresh_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and split, load the main part, verify the load: one full refresh run."""
    clear_cache()
    clean_and_split(spark, source_dir)
    return verify_load(spark, source_dir)


def reconcile_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the main part and of the rebuilt wide table."""
    prepare_load(spark, source_dir)
    model = model_spec(spark, source_dir)
    left = main_part(spark, source_dir).select(*model.source_columns())
    right = rebuild_from_store(spark, model, NAMESPACE).drop("id")
    lr, rr = left.count(), right.count()
    lc, rc = len(left.columns), len(right.columns)
    return spark.createDataFrame(
        [(lr, rr, lc, rc, lr == rr and lc == rc)],
        "left_rows bigint, right_rows bigint, left_cols int, right_cols int, equal boolean")


def reconcile_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cell where the main part and the rebuilt wide table differ."""
    prepare_load(spark, source_dir)
    return reconcile_with_store(spark, main_part(spark, source_dir),
                                model_spec(spark, source_dir), NAMESPACE)


# How lines of equal date, customer and product are ranked before they are compared.
CONTENT_ORDER = ["Sales", "Quantity", "Discount", "Profit", "Shipping_Cost", "Ship_Date",
                 "Order_Priority", "Ship_Mode", "Category", "Region", "Country", "State", "City",
                 "Segment", "Market", "Sub_Category"]


def reconcile_by_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cell where the main part and the rebuilt wide table differ, with lines paired by
    date, customer, product and sales instead of an id."""
    prepare_load(spark, source_dir)
    return differing_by_content(
        main_part(spark, source_dir),
        rebuild_from_store(spark, model_spec(spark, source_dir), NAMESPACE),
        ["Order_Date", "Customer_Name", "Product_Name"], CONTENT_ORDER)


def sales_by_market_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit, quantity and lines per market and order month of the rebuilt table."""
    wide = rebuild_wide_table(spark, source_dir)
    return (wide.groupBy("Market", F.trunc("Order_Date", "month").alias("month"))
            .agg(F.sum("Sales").alias("sales"), F.sum("Profit").alias("profit"),
                 F.sum("Quantity").cast("bigint").alias("quantity"),
                 F.count(F.lit(1)).alias("n_lines")))


def top_products_by_profit(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most profitable products of each category of the rebuilt table."""
    wide = rebuild_wide_table(spark, source_dir)
    per = (wide.groupBy("Category", "Product_Name")
           .agg(F.sum("Profit").alias("profit"), F.count(F.lit(1)).alias("n_lines")))
    w = Window.partitionBy("Category").orderBy(F.col("profit").desc(), F.col("Product_Name"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("Category", F.col("rank").cast("int"), "Product_Name", "profit", "n_lines"))


# ---- reference SQL (DuckDB dialect) --------------------------------------------------

# The cleaned and split extract and the model's tables, as named queries to build on.
MODEL_TABLES_SQL = CLEANED_ROWS_SQL + """,
lookup_values AS (
  SELECT 'category' AS table_name, Category AS value, Row_ID FROM main_rows
  UNION ALL SELECT 'subcategory', Sub_Category, Row_ID FROM main_rows
  UNION ALL SELECT 'market', Market, Row_ID FROM main_rows
  UNION ALL SELECT 'segment', Segment, Row_ID FROM main_rows),
lookup_dims AS (
  SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY first_row)
                          AS BIGINT) AS id, value
  FROM (SELECT table_name, value, min(Row_ID) AS first_row FROM lookup_values
        GROUP BY table_name, value)),
customer_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY c.first_row) AS BIGINT) AS id,
         c.Customer_Name AS customer_name, m.id AS market_id, s.id AS segment_id
  FROM (SELECT Customer_Name, min(Row_ID) AS first_row, arg_min(Market, Row_ID) AS Market,
               arg_min(Segment, Row_ID) AS Segment
        FROM main_rows GROUP BY Customer_Name) c
  LEFT JOIN lookup_dims m ON m.table_name = 'market' AND m.value = c.Market
  LEFT JOIN lookup_dims s ON s.table_name = 'segment' AND s.value = c.Segment),
location_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS id,
         Region AS region_name, City AS city, Country AS country, State AS state
  FROM (SELECT Region, City, Country, State, min(Row_ID) AS first_row FROM main_rows
        GROUP BY Region, City, Country, State)),
product_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY p.first_row) AS BIGINT) AS id,
         p.Product_Name AS product_name, c.id AS category_id, s.id AS subCategory_id
  FROM (SELECT Product_Name, min(Row_ID) AS first_row, arg_min(Category, Row_ID) AS Category,
               arg_min(Sub_Category, Row_ID) AS Sub_Category
        FROM main_rows GROUP BY Product_Name) p
  LEFT JOIN lookup_dims c ON c.table_name = 'category' AND c.value = p.Category
  LEFT JOIN lookup_dims s ON s.table_name = 'subcategory' AND s.value = p.Sub_Category),
order_facts AS (
  SELECT CAST(row_number() OVER (ORDER BY r.Row_ID) AS BIGINT) AS id, r.Row_ID,
         r.Order_Date AS order_date, r.Ship_Date AS ship_date,
         r.Order_Priority AS order_priority, r.Ship_Mode AS ship_mode,
         r.Discount AS discount, r.Profit AS profit, r.Quantity AS quantity,
         r.Sales AS sales, r.Shipping_Cost AS shipping_cost,
         c.id AS category_id, cu.id AS customer_id, p.id AS product_id, l.id AS location_id
  FROM main_rows r
  LEFT JOIN lookup_dims c ON c.table_name = 'category' AND c.value = r.Category
  LEFT JOIN customer_dim cu ON cu.customer_name = r.Customer_Name
  LEFT JOIN product_dim p ON p.product_name = r.Product_Name
  LEFT JOIN location_dim l ON l.region_name = r.Region AND l.city = r.City
       AND l.country = r.Country AND l.state = r.State),
wide_rebuilt AS (
  SELECT f.id, c.value AS Category, l.city AS City, l.country AS Country,
         cu.customer_name AS Customer_Name, m.value AS Market, f.order_date AS Order_Date,
         f.ship_date AS Ship_Date, f.order_priority AS Order_Priority,
         p.product_name AS Product_Name, l.region_name AS Region, s.value AS Segment,
         f.ship_mode AS Ship_Mode, l.state AS State, sc.value AS Sub_Category,
         f.discount AS Discount, f.profit AS Profit, f.quantity AS Quantity,
         f.sales AS Sales, f.shipping_cost AS Shipping_Cost
  FROM order_facts f
  JOIN lookup_dims c ON c.table_name = 'category' AND c.id = f.category_id
  JOIN customer_dim cu ON cu.id = f.customer_id
  JOIN product_dim p ON p.id = f.product_id
  JOIN location_dim l ON l.id = f.location_id
  JOIN lookup_dims m ON m.table_name = 'market' AND m.id = cu.market_id
  JOIN lookup_dims s ON s.table_name = 'segment' AND s.id = cu.segment_id
  JOIN lookup_dims sc ON sc.table_name = 'subcategory' AND sc.id = p.subCategory_id)"""

# Lookup dimensions numbered by first appearance in the main part.
LOOKUP_DIMS_SQL = f"WITH {MODEL_TABLES_SQL}\nSELECT table_name, id, value FROM lookup_dims"
# Customers with the market and segment ids of their first line.
CUSTOMER_DIM_SQL = f"WITH {MODEL_TABLES_SQL}\nSELECT * FROM customer_dim"
# Distinct location tuples numbered by first appearance.
LOCATION_DIM_SQL = f"WITH {MODEL_TABLES_SQL}\nSELECT * FROM location_dim"
# Products (cut names) with the category and sub-category ids of their first line.
PRODUCT_DIM_SQL = f"WITH {MODEL_TABLES_SQL}\nSELECT * FROM product_dim"
# One fact per main-part line with its four foreign keys.
ORDER_FACTS_SQL = f"WITH {MODEL_TABLES_SQL}\nSELECT * EXCLUDE (Row_ID) FROM order_facts"
# The wide table rebuilt through the seven inner joins.
WIDE_REBUILT_SQL = f"WITH {MODEL_TABLES_SQL}\nSELECT * FROM wide_rebuilt"
# Sales, profit, quantity and lines per market and order month of the rebuilt table.
SALES_BY_MARKET_MONTH_SQL = f"""WITH {MODEL_TABLES_SQL}
SELECT Market, CAST(date_trunc('month', Order_Date) AS DATE) AS month, sum(Sales) AS sales,
       sum(Profit) AS profit, CAST(sum(Quantity) AS BIGINT) AS quantity,
       CAST(count(*) AS BIGINT) AS n_lines
FROM wide_rebuilt GROUP BY 1, 2"""
# The ten most profitable products per category of the rebuilt table.
TOP_PRODUCTS_BY_PROFIT_SQL = f"""WITH {MODEL_TABLES_SQL},
per_product AS (SELECT Category, Product_Name, sum(Profit) AS profit,
                       CAST(count(*) AS BIGINT) AS n_lines
                FROM wide_rebuilt GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY Category
                  ORDER BY profit DESC, Product_Name) AS INTEGER) AS rank FROM per_product)
SELECT Category, rank, Product_Name, profit, n_lines FROM ranked WHERE rank <= 10"""
# Row and data-column counts of the raw extract, the cleaned rows and each part.
PROFILE_SHAPE_SQL = f"""WITH {CLEANED_ROWS_SQL}
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_rows, 22 AS n_cols FROM order_lines
UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT), 22 FROM split_rows
UNION ALL SELECT 'main', CAST(count_if(NOT in_holdout) AS BIGINT), 22 FROM split_rows
UNION ALL SELECT 'holdout', CAST(count_if(in_holdout) AS BIGINT), 22 FROM split_rows"""
# Load counts per stored table.
LOAD_COUNTS_SQL = f"""WITH {MODEL_TABLES_SQL}
SELECT 'category' AS table_name, CAST(count(*) AS BIGINT) AS n_rows
  FROM lookup_dims WHERE table_name = 'category'
UNION ALL SELECT 'subcategory', count(*) FROM lookup_dims WHERE table_name = 'subcategory'
UNION ALL SELECT 'market', count(*) FROM lookup_dims WHERE table_name = 'market'
UNION ALL SELECT 'segment', count(*) FROM lookup_dims WHERE table_name = 'segment'
UNION ALL SELECT 'customer', count(*) FROM customer_dim
UNION ALL SELECT 'location', count(*) FROM location_dim
UNION ALL SELECT 'product', count(*) FROM product_dim
UNION ALL SELECT 'orders', count(*) FROM order_facts"""
