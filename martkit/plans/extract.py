"""Jobs over the raw order-line extract: profiles, conversions, samples and checks.

Every job reads the whole ``order_lines`` table of a source folder. None needs the
cleaned data except where stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.scalars import (char_length, parse_timestamp, timestamp_to_date,
                                       to_double, to_whole_int, truncate_text)
from martkit.functions.scalars import standardize_values as replace_aliases
from martkit.functions.text import trim_fold
from martkit.operators import profile as prof
from martkit.operators.ordering import dense_ids, exact_sample_flag, first_seen
from martkit.operators.reconcile import compare_names
from martkit.operators.validate import find_duplicates
from martkit.plans.clean import (HOLDOUT_FRACTION, NAME_LENGTH, RAW_NUMBER_COLUMNS,
                                 RAW_TEXT_COLUMNS, SPLIT_SEED, sql_tokens)
from martkit.plans.sales import ALIASES, FEED, MODEL, model_spec, raw_lines
from martkit.session import read_table

MEASURES = ["Sales", "Quantity", "Discount", "Profit", "Shipping_Cost"]


# ---- profiles ------------------------------------------------------------------------

def profile_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values (NULL, NaN, reader tokens) per column of the raw extract."""
    return prof.missing_counts(raw_lines(spark, source_dir))


def profile_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct non-missing values per column of the raw extract."""
    return prof.distinct_counts(raw_lines(spark, source_dir))


def profile_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency and rank of every value of every column of the raw extract."""
    return prof.value_counts(raw_lines(spark, source_dir))


def profile_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the raw extract in order with their stored types."""
    return prof.schema_rows(raw_lines(spark, source_dir))


def profile_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, type, row count, missing count and exact distinct count per column.

    Distinct counts exclude missing values, so missing tokens are nulled first.
    """
    raw = raw_lines(spark, source_dir)
    types = {f.name: f.dataType for f in raw.schema.fields}
    from martkit.functions.missing import is_missing

    nulled = raw.select(*[F.when(is_missing(c, types[c]), F.lit(None).cast(types[c]))
                          .otherwise(F.col(c)).alias(c) for c in raw.columns])
    n_rows = raw.count()
    missing = prof.missing_counts(raw)
    distinct = prof.distinct_counts(nulled)
    schema = prof.schema_rows(raw)
    return (schema.join(missing, "column_name").join(distinct, "column_name")
            .select("position", "column_name", "data_type",
                    F.lit(n_rows).cast("bigint").alias("n_rows"), "n_missing", "n_distinct"))


def missing_token_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text column, how many values a delimited-file reader would read as missing."""
    return prof.token_counts(raw_lines(spark, source_dir))


def approx_profile_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values per column estimated in one pass (exact for small columns)."""
    return prof.approx_distinct_counts(raw_lines(spark, source_dir))


def approx_top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The frequent values (about 1% of a column's rows or more) of each text column."""
    raw = raw_lines(spark, source_dir)
    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    return prof.heavy_hitters(raw, text_cols)


def approx_measure_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """p01, p25, p50, p75, p99 of each measure of the cleaned rows."""
    from martkit.plans.sales import cleaned

    return prof.approx_quantiles(cleaned(spark, source_dir), MEASURES,
                                 [0.01, 0.25, 0.5, 0.75, 0.99])


def head_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines in file order (smallest Row_ID), planned as a top-n."""
    return raw_lines(spark, source_dir).orderBy("Row_ID").limit(n)


# ---- conversions ---------------------------------------------------------------------

def standardize_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw Country with its standardised value and row count."""
    raw = raw_lines(spark, source_dir).where(F.col("Country").isNotNull())
    per = raw.groupBy("Country").agg(F.count(F.lit(1)).alias("n_rows"))
    out = standardize_values_frame(per, read_table(spark, source_dir, ALIASES))
    return out.select("Country", "standardized", "n_rows")


def standardize_values_frame(per_value: DataFrame, aliases: DataFrame) -> DataFrame:
    with_std = per_value.withColumn("standardized", F.col("Country"))
    return replace_aliases(with_std, "standardized", aliases)


def truncate_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names cut to 255 characters, with their original length."""
    raw = raw_lines(spark, source_dir)
    return raw.select("Row_ID", truncate_text("Product_Name", NAME_LENGTH).alias("Product_Name_255"),
                      char_length("Product_Name").cast("int").alias("n_chars"))


def parse_timestamp_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and ship date texts parsed to zone-less timestamps; bad text fails."""
    raw = raw_lines(spark, source_dir)
    return raw.select("Row_ID", parse_timestamp("Order_Date").alias("order_ts"),
                      parse_timestamp("Ship_Date").alias("ship_ts"))


def timestamp_to_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed order and ship timestamps reduced to calendar dates."""
    ts = parse_timestamp_job(spark, source_dir)
    return ts.select("Row_ID", timestamp_to_date("order_ts").alias("order_date"),
                     timestamp_to_date("ship_ts").alias("ship_date"))


def cast_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures in stored types: quantity truncated to int, others doubles, NaN to NULL."""
    raw = raw_lines(spark, source_dir)
    return raw.select("Row_ID", to_whole_int("Quantity").alias("quantity"),
                      to_double("Discount").alias("discount"), to_double("Profit").alias("profit"),
                      to_double("Sales").alias("sales"),
                      to_double("Shipping_Cost").alias("shipping_cost"))


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row_ID plus each model source column renamed to its target column name."""
    raw = raw_lines(spark, source_dir)
    model = model_spec(spark, source_dir)
    # Target columns fed straight from a source column, in the wide table's reading order.
    order = ["category", "subcategory", "market", "segment", "customer", "location",
             "product", "orders"]
    cols, seen = [], set()
    for t in order + sorted(set(model.tables) - set(order)):
        if t not in model.tables:
            continue
        for c in model.tables[t].columns:
            if c.source_column and not c.ref_table and not c.primary_key and c.name not in seen:
                cols.append(F.col(c.source_column).alias(c.name))
                seen.add(c.name)
    return raw.select("Row_ID", *cols)


def drop_missing(spark: SparkSession, source_dir: str,
                 subset: tuple[str, ...] = ("Customer_Name", "Product_Name")) -> DataFrame:
    """Raw lines with a value (possibly a token text) in every ``subset`` column."""
    return raw_lines(spark, source_dir).dropna(how="any", subset=list(subset))


def filter_equals(spark: SparkSession, source_dir: str,
                  customer: str = "Brenmoor Holdings", market: str = "US") -> DataFrame:
    """Lines whose customer and market equal the given values exactly."""
    raw = raw_lines(spark, source_dir)
    return raw.where((F.col("Customer_Name") == customer) & (F.col("Market") == market))


# ---- first-seen order and ids --------------------------------------------------------

def first_row_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer name: first Row_ID, that row's market and segment, and its row count."""
    raw = raw_lines(spark, source_dir).where(F.col("Customer_Name").isNotNull())
    out = first_seen(raw, ["Customer_Name"], carry=["Market", "Segment"], count_col="n_rows")
    return out.select("Customer_Name", "first_row_id", "Market", "Segment", "n_rows")


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct location tuples (NULL parts kept) in first-seen order."""
    keys = ["Region", "City", "Country", "State"]
    firsts = first_seen(raw_lines(spark, source_dir), keys, count_col="n_rows")
    numbered = dense_ids(firsts, ["first_row_id"], id_col="seen_order")
    return numbered.select(*keys, "first_row_id", "seen_order", "n_rows")


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """A dense id 1..n for every order number, in order of first appearance."""
    firsts = first_seen(raw_lines(spark, source_dir), ["Order_ID"], count_col="n_lines")
    numbered = dense_ids(firsts, ["first_row_id"], id_col="id")
    return numbered.select("id", "Order_ID", "first_row_id", "n_lines")


# ---- samples -------------------------------------------------------------------------

def _sampled(spark: SparkSession, source_dir: str) -> DataFrame:
    flagged, _, _ = exact_sample_flag(raw_lines(spark, source_dir), "Row_ID", HOLDOUT_FRACTION,
                                      SPLIT_SEED, flag_col="_sampled")
    return flagged


def sample_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly round(0.2 n) raw rows, chosen by MD5 of '1:<Row_ID>' (repeatable)."""
    return _sampled(spark, source_dir).where("_sampled").select("Row_ID")


def sample_complement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw rows the exact sample did not take; with it, a partition by Row_ID."""
    raw = raw_lines(spark, source_dir)
    return _sampled(spark, source_dir).where(~F.col("_sampled")).select(*raw.columns)


# ---- data-quality checks on the raw extract ------------------------------------------

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values (NULL or NaN) that would break the model's NOT NULL attributes."""
    raw = raw_lines(spark, source_dir)
    model = model_spec(spark, source_dir)
    targets = [(c.table, c.name, c.source_column) for c in model.columns
               if not c.nullable and c.source_column]
    types = {f.name: f.dataType for f in raw.schema.fields}
    from martkit.functions.missing import is_null_or_nan

    agg = raw.agg(*[F.count_if(is_null_or_nan(src, types[src])).cast("bigint").alias(f"_v{i}")
                    for i, (_, _, src) in enumerate(targets)])
    parts = ", ".join(f"'{t}', '{c}', _v{i}" for i, (t, c, _) in enumerate(targets))
    return agg.selectExpr(f"stack({len(targets)}, {parts}) AS (table_name, column_name, n_violations)")


def check_max_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values longer (in code points) than the model's bounded columns allow."""
    raw = raw_lines(spark, source_dir)
    model = model_spec(spark, source_dir)
    targets = [(c.table, c.name, c.source_column, c.max_length) for c in model.columns
               if c.max_length and c.source_column]
    aggs = []
    for i, (_, _, src, n) in enumerate(targets):
        length = F.char_length(F.col(src))
        aggs += [F.count_if(length > F.lit(n)).cast("bigint").alias(f"_v{i}"),
                 F.max(length).cast("int").alias(f"_m{i}")]
    agg = raw.agg(*aggs)
    parts = ", ".join(f"'{t}', '{c}', _v{i}, _m{i}" for i, (t, c, _, _) in enumerate(targets))
    return agg.selectExpr(
        f"stack({len(targets)}, {parts}) AS (table_name, column_name, n_violations, max_seen)")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """(Order_ID, Product_Name) values held by more than one line."""
    dups = find_duplicates(raw_lines(spark, source_dir), ["Order_ID", "Product_Name"], "Row_ID")
    return dups.select("Order_ID", "Product_Name", "n", "first_row_id")


def check_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model source columns against the extract's columns: ok, missing or extra."""
    raw = raw_lines(spark, source_dir)
    model = read_table(spark, source_dir, MODEL)
    expected = model.where(F.col("Source_Column").isNotNull()).select(
        F.col("Source_Column").alias("column_name"))
    actual = spark.createDataFrame([(c,) for c in raw.columns], "column_name string")
    return compare_names(expected, actual, ["column_name"])


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed updates and deletes whose order line exists neither in the extract nor as an insert."""
    feed = read_table(spark, source_dir, FEED)
    child = (feed.where(F.col("Change_Type").isin("update", "delete"))
             .dropDuplicates(["Change_Seq"]).select("Change_Seq", "Row_ID", "Change_Type"))
    parents = (raw_lines(spark, source_dir).select("Row_ID")
               .unionByName(feed.where(F.col("Change_Type") == "insert").select("Row_ID")))
    return (child.where(F.col("Row_ID").isNotNull())
            .join(parents, "Row_ID", "left_anti").select("Change_Seq", "Row_ID", "Change_Type"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of raw lines equal in every column but Row_ID (NULL = NULL, NaN = NaN)."""
    raw = raw_lines(spark, source_dir)
    others = [c for c in raw.columns if c != "Row_ID"]
    groups = (raw.groupBy(*others)
              .agg(F.min("Row_ID").alias("first_row_id"), F.count(F.lit(1)).alias("n_rows"),
                   F.sort_array(F.collect_list("Row_ID")).alias("row_ids"))
              .where(F.col("n_rows") > 1))
    return groups.select("first_row_id", "n_rows", "row_ids")


def truncation_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """255-character prefixes shared by two or more distinct raw product names."""
    raw = raw_lines(spark, source_dir).where(F.col("Product_Name").isNotNull())
    per_name = raw.groupBy("Product_Name").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy(truncate_text("Product_Name", NAME_LENGTH).alias("name_255"))
            .agg(F.count(F.lit(1)).alias("n_names"), F.sum("n").cast("bigint").alias("n_rows"))
            .where(F.col("n_names") >= 2))


def name_variant_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names that differ only in case or outer white space."""
    raw = raw_lines(spark, source_dir).where(F.col("Customer_Name").isNotNull())
    per_name = raw.groupBy("Customer_Name").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy(trim_fold("Customer_Name").alias("folded"))
            .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n").cast("bigint").alias("n_rows"),
                 F.sort_array(F.collect_list("Customer_Name")).alias("spellings"))
            .where(F.col("n_spellings") >= 2))


# ---- reference SQL (DuckDB dialect) --------------------------------------------------

_ALL_COLUMNS = ("Row_ID",) + RAW_TEXT_COLUMNS[:14] + RAW_NUMBER_COLUMNS + RAW_TEXT_COLUMNS[14:]


def _missing_sql(c: str) -> str:
    if c in RAW_NUMBER_COLUMNS:
        return f"({c} IS NULL OR isnan({c}))"
    if c == "Row_ID":
        return "(Row_ID IS NULL)"
    return f"({c} IS NULL OR {c} IN {sql_tokens()})"


# Missing values (NULL, NaN, reader tokens) per raw column.
MISSING_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({_missing_sql(c)}) AS BIGINT) AS n_missing "
    f"FROM order_lines" for c in _ALL_COLUMNS)

# Reader tokens per text column, where they occur.
TOKEN_COUNTS_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS token, CAST(count(*) AS BIGINT) AS n "
    f"FROM order_lines WHERE {c} IN {sql_tokens()} GROUP BY {c}"
    for c in RAW_TEXT_COLUMNS) + ")"

# Distinct non-NULL, non-NaN values per raw column.
DISTINCT_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) FILTER (WHERE NOT isnan({c})) "
    f"AS BIGINT) AS n_distinct FROM order_lines" if c in RAW_NUMBER_COLUMNS else
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct "
    f"FROM order_lines" for c in _ALL_COLUMNS)

# First row, its market and segment, and row count per customer name.
FIRST_ROW_PER_CUSTOMER_SQL = """
SELECT Customer_Name, min(Row_ID) AS first_row_id, arg_min_null(Market, Row_ID) AS Market,
       arg_min_null(Segment, Row_ID) AS Segment, CAST(count(*) AS BIGINT) AS n_rows
FROM order_lines WHERE Customer_Name IS NOT NULL GROUP BY Customer_Name"""

# Distinct raw location tuples in first-seen order.
LOCATION_TUPLES_SQL = """
SELECT Region, City, Country, State, first_row_id,
       CAST(row_number() OVER (ORDER BY first_row_id) AS BIGINT) AS seen_order, n_rows
FROM (SELECT Region, City, Country, State, min(Row_ID) AS first_row_id,
             CAST(count(*) AS BIGINT) AS n_rows
      FROM order_lines GROUP BY Region, City, Country, State)"""

# Dense ids for order numbers in first-seen order.
ORDER_NUMBER_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_row_id) AS BIGINT) AS id, Order_ID,
       first_row_id, n_lines
FROM (SELECT Order_ID, min(Row_ID) AS first_row_id, CAST(count(*) AS BIGINT) AS n_lines
      FROM order_lines GROUP BY Order_ID)"""

_SAMPLE_CTE = """sampled AS (
  SELECT Row_ID FROM (
    SELECT Row_ID, row_number() OVER (ORDER BY md5('1:' || CAST(Row_ID AS VARCHAR)), Row_ID)
             AS rn, count(*) OVER () AS n FROM order_lines)
  WHERE rn <= round_even(0.2 * n, 0))"""
# The exact 20% sample of raw rows.
EXACT_SAMPLE_SQL = f"WITH {_SAMPLE_CTE}\nSELECT Row_ID FROM sampled"
# Raw rows outside the exact sample.
SAMPLE_COMPLEMENT_SQL = (f"WITH {_SAMPLE_CTE}\nSELECT * FROM order_lines "
                         "WHERE Row_ID NOT IN (SELECT Row_ID FROM sampled)")

# Prefixes of 255 characters shared by several distinct product names.
TRUNCATION_COLLISIONS_SQL = """
SELECT substring(Product_Name, 1, 255) AS name_255, CAST(count(*) AS BIGINT) AS n_names,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM (SELECT Product_Name, count(*) AS n FROM order_lines WHERE Product_Name IS NOT NULL
      GROUP BY Product_Name)
GROUP BY 1 HAVING count(*) >= 2"""

# (Order_ID, Product_Name) values held by more than one line.
DUPLICATE_LINE_KEYS_SQL = """
SELECT Order_ID, Product_Name, CAST(count(*) AS BIGINT) AS n, min(Row_ID) AS first_row_id
FROM order_lines GROUP BY Order_ID, Product_Name HAVING count(*) > 1"""

# Raw NULL or NaN values under the model's NOT NULL source columns.
NOT_NULL_VIOLATIONS_SQL = """
SELECT m.Table_Name AS table_name, m.Column_Name AS column_name,
       CAST(count_if(CASE m.Source_Column """ + " ".join(
    f"WHEN '{c}' THEN {c} IS NULL" + (f" OR isnan({c})" if c in RAW_NUMBER_COLUMNS else "")
    for c in _ALL_COLUMNS[1:]) + """ END) AS BIGINT) AS n_violations
FROM (SELECT DISTINCT Table_Name, Column_Name, Source_Column FROM model_columns
      WHERE NOT Nullable AND Source_Column IS NOT NULL) m, order_lines
GROUP BY 1, 2"""

# Raw values longer than the model's length bounds.
LENGTH_VIOLATIONS_SQL = """
SELECT m.Table_Name AS table_name, m.Column_Name AS column_name,
       CAST(count_if(length(v) > m.Max_Length) AS BIGINT) AS n_violations,
       CAST(max(length(v)) AS INTEGER) AS max_seen
FROM (SELECT DISTINCT Table_Name, Column_Name, Source_Column, Max_Length FROM model_columns
      WHERE Max_Length IS NOT NULL AND Source_Column IS NOT NULL) m,
     LATERAL (SELECT CASE m.Source_Column """ + " ".join(
    f"WHEN '{c}' THEN {c}" for c in RAW_TEXT_COLUMNS) + """ END AS v FROM order_lines)
GROUP BY 1, 2"""

# Model source columns against the extract's columns.
SOURCE_COLUMNS_CHECK_SQL = """
WITH expected AS (SELECT DISTINCT Source_Column AS column_name FROM model_columns
                  WHERE Source_Column IS NOT NULL),
actual AS (SELECT column_name FROM (DESCRIBE order_lines))
SELECT COALESCE(e.column_name, a.column_name) AS column_name,
       CASE WHEN e.column_name IS NOT NULL AND a.column_name IS NOT NULL THEN 'ok'
            WHEN e.column_name IS NOT NULL THEN 'missing' ELSE 'extra' END AS status
FROM expected e FULL OUTER JOIN actual a ON e.column_name = a.column_name"""

# Feed updates and deletes whose order line exists nowhere.
ORPHAN_CHANGES_SQL = """
SELECT DISTINCT Change_Seq, Row_ID, Change_Type FROM order_line_feed
WHERE Change_Type IN ('update', 'delete') AND Row_ID IS NOT NULL
  AND Row_ID NOT IN (SELECT Row_ID FROM order_lines WHERE Row_ID IS NOT NULL)
  AND Row_ID NOT IN (SELECT Row_ID FROM order_line_feed
                     WHERE Change_Type = 'insert' AND Row_ID IS NOT NULL)"""

# The first five lines in Row_ID order.
HEAD_ROWS_SQL = "SELECT * FROM order_lines ORDER BY Row_ID LIMIT 5"
# The hot customer's lines in the US market.
HOT_CUSTOMER_US_SQL = ("SELECT * FROM order_lines "
                       "WHERE Customer_Name = 'Brenmoor Holdings' AND Market = 'US'")
# Lines with both a customer and a product name.
NAMED_LINES_SQL = ("SELECT * FROM order_lines "
                   "WHERE Customer_Name IS NOT NULL AND Product_Name IS NOT NULL")
# Measures in stored types.
STORED_MEASURES_SQL = """
SELECT Row_ID,
  CASE WHEN Quantity IS NULL OR isnan(Quantity) THEN NULL
       ELSE CAST(trunc(Quantity) AS INTEGER) END AS quantity,
  CASE WHEN isnan(Discount) THEN NULL ELSE Discount END AS discount,
  CASE WHEN isnan(Profit) THEN NULL ELSE Profit END AS profit,
  CASE WHEN isnan(Sales) THEN NULL ELSE Sales END AS sales,
  CASE WHEN isnan(Shipping_Cost) THEN NULL ELSE Shipping_Cost END AS shipping_cost
FROM order_lines"""
# Product names cut to 255 characters, with their length.
CUT_NAMES_SQL = """
SELECT Row_ID, substring(Product_Name, 1, 255) AS Product_Name_255,
       CAST(length(Product_Name) AS INTEGER) AS n_chars FROM order_lines"""
# Order and ship dates of the raw text.
RAW_DATES_SQL = """
SELECT Row_ID, CAST(CAST(Order_Date AS TIMESTAMP) AS DATE) AS order_date,
       CAST(CAST(Ship_Date AS TIMESTAMP) AS DATE) AS ship_date FROM order_lines"""
# Each raw country with its standardised value.
COUNTRY_STANDARDS_SQL = """
SELECT l.Country, COALESCE(a.Canonical, l.Country) AS standardized,
       CAST(count(*) AS BIGINT) AS n_rows
FROM order_lines l LEFT JOIN country_aliases a ON l.Country = a.Alias
WHERE l.Country IS NOT NULL GROUP BY 1, 2"""
# Groups of raw lines equal in everything but Row_ID.
REPEATED_LINES_SQL = """
SELECT min(Row_ID) AS first_row_id, CAST(count(*) AS BIGINT) AS n_rows,
       list_sort(list(Row_ID)) AS row_ids
FROM order_lines
GROUP BY ALL_COLUMNS_BUT_ROW_ID HAVING count(*) > 1""".replace(
    "ALL_COLUMNS_BUT_ROW_ID", ", ".join(_ALL_COLUMNS[1:]))
