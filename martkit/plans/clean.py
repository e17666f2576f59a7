"""Cleaning and the exact 80/20 split of the raw order-line extract.

Cleaning drops every row with a missing value in any column (repeated rows stay),
replaces country aliases, cuts product names to 255 characters, parses both dates and
truncates quantities. The split holds out exactly round(0.2 n) rows chosen by the MD5 of
'<seed>:<Row_ID>', so it is repeatable and independent of partitioning.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martkit.functions.missing import MISSING_TOKENS, any_missing
from martkit.functions.scalars import (parse_date, standardize_values, to_whole_int,
                                       truncate_text)
from martkit.operators.ordering import (exact_sample_flag, find_sample_cut, sample_flag,
                                        with_sample_hash)
from martkit.session import path_exists
from martkit.sources.csv_io import write_csv

log = logging.getLogger(__name__)

NAME_LENGTH = 255
HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 1


def clean_rows(raw: DataFrame, aliases: DataFrame, name_length: int = NAME_LENGTH,
               tokens=MISSING_TOKENS, keep: list[str] = ()) -> DataFrame:
    """Complete rows of ``raw`` with standardised, typed values, in the raw column order.

    ``keep`` columns ride along unchanged and are not checked for missing values.
    """
    data_cols = [c for c in raw.columns if c not in keep]
    complete = raw.where(~any_missing(raw, columns=data_cols, tokens=tokens))
    out = standardize_values(complete, "Country", aliases)
    return out.select(*[
        truncate_text("Product_Name", name_length).alias(c) if c == "Product_Name"
        else parse_date(c).alias(c) if c in ("Order_Date", "Ship_Date")
        else to_whole_int(c).alias(c) if c == "Quantity"
        else F.col(c)
        for c in raw.columns])


def clean_by_rules(raw: DataFrame, rules: DataFrame, aliases: DataFrame, key: str = "Row_ID",
                   alias_col: str = "Country") -> DataFrame:
    """Complete rows of ``raw`` with the columns and types that ``rules`` asks for.

    ``rules`` has a row (Source_Column, Data_Type, Max_Length) for each column to keep. Other
    columns but ``key`` go first, so a value missing there costs no row. A column that two
    rules name gets the shorter length. Row counts before and after cleaning are logged.
    """
    rule = {r["Source_Column"]: (r["Data_Type"], r["Max_Length"]) for r in
            rules.groupBy("Source_Column").agg(F.min("Data_Type").alias("Data_Type"),
                                               F.min("Max_Length").alias("Max_Length")).collect()}
    if absent := sorted(set(rule) - set(raw.columns)):
        raise ValueError(f"rules for columns that the table lacks: {absent}")
    kept = raw.select(*[c for c in raw.columns if c == key or c in rule])
    missing = any_missing(kept)
    n_raw, n_clean = kept.agg(F.count(F.lit(1)), F.count_if(~missing)).first()
    log.info("rows: %d raw, %d clean", n_raw, n_clean)
    out = kept.where(~missing)
    if alias_col in rule:
        out = standardize_values(out, alias_col, aliases)

    def converted(c: str):
        kind, length = rule.get(c, (None, None))
        if kind == "string" and length is not None:
            return truncate_text(c, length)
        if kind == "date":
            return parse_date(c)
        return to_whole_int(c) if kind == "int" else F.col(c)

    return out.select(*[converted(c).alias(c) for c in kept.columns])


def clean_and_split(raw: DataFrame, aliases: DataFrame, fraction: float = HOLDOUT_FRACTION,
                    seed: int = SPLIT_SEED, key: str = "Row_ID") -> tuple[DataFrame, int, int]:
    """Cleaned rows with ``in_holdout``; returns (frame, cleaned count, holdout count)."""
    cleaned = clean_rows(raw, aliases)
    return exact_sample_flag(cleaned, key, fraction, seed, flag_col="in_holdout")


@dataclass(frozen=True)
class SplitResult:
    """Where the split was written, where it cuts, and how many rows each stage held."""

    parts_path: str
    main_csv: str
    holdout_csv: str
    raw_rows: int
    clean_rows: int
    main_rows: int
    holdout_rows: int
    n_cols: int
    cut: object
    seed: int = SPLIT_SEED


def write_split(spark: SparkSession, raw: DataFrame, aliases: DataFrame, out_dir: str,
                fraction: float = HOLDOUT_FRACTION, seed: int = SPLIT_SEED,
                key: str = "Row_ID") -> SplitResult:
    """Run the cleaning and split job and store its rows in a new folder of ``out_dir``.

    The raw extract is read once: its rows are counted on the way, and ``parts`` holds the typed
    complete rows as Parquet. The holdout is the first round(0.2 n) rows in the order of their hash,
    which is computed from the stored keys when it is needed: stored, it would take as much space as
    all other columns. Earlier results stay as they are.
    """
    run_dir = f"{out_dir}/run-{uuid.uuid4().hex}"
    parts_path = f"{run_dir}/parts"
    seen = Observation()
    counted = raw.observe(seen, F.count(F.lit(1)).alias("n"))
    clean_rows(counted, aliases).write.parquet(parts_path)
    hashed = with_sample_hash(spark.read.parquet(parts_path).select(key), key, seed)
    n_clean, n_holdout, cut = find_sample_cut(hashed, key, fraction)
    res = SplitResult(parts_path, f"{run_dir}/main", f"{run_dir}/holdout", seen.get["n"],
                      n_clean, n_clean - n_holdout, n_holdout, len(raw.columns), cut, seed)
    log.info("rows: %d raw, %d clean, %d main, %d holdout", res.raw_rows, res.clean_rows,
             res.main_rows, res.holdout_rows)
    return res


def write_text_parts(spark: SparkSession, res: SplitResult, columns: list[str]) -> None:
    """Write the main part and the holdout as delimited text with a header, if not yet there.

    The files are compressed (gzip), which Spark and pandas undo when they read them.
    """
    parts = read_parts(spark, res, columns)
    for path, rows in ((res.main_csv, ~F.col("in_holdout")), (res.holdout_csv, F.col("in_holdout"))):
        if not path_exists(spark, f"{path}/_SUCCESS"):
            write_csv(parts.where(rows).drop("in_holdout"), path, compression="gzip")


def read_parts(spark: SparkSession, res: SplitResult, columns: list[str],
               key: str = "Row_ID") -> DataFrame:
    """The stored cleaned rows, columns in ``columns`` order plus ``in_holdout``."""
    stored = with_sample_hash(spark.read.parquet(res.parts_path), key, res.seed)
    return stored.select(*columns, sample_flag(res.cut, key).alias("in_holdout"))


def read_main(spark: SparkSession, res: SplitResult, columns: list[str]) -> DataFrame:
    """The stored main part."""
    return read_parts(spark, res, columns).where(~F.col("in_holdout")).drop("in_holdout")


# ---- reference SQL (DuckDB dialect) --------------------------------------------------
# The cleaning and split stated as plain SQL over the tables registered under their own
# names; tests compare the jobs with it.

RAW_TEXT_COLUMNS = ("Order_ID", "Order_Date", "Ship_Date", "Ship_Mode", "Customer_Name",
                    "Segment", "City", "State", "Country", "Region", "Market", "Category",
                    "Sub_Category", "Product_Name", "Order_Priority", "Order_Note")
RAW_NUMBER_COLUMNS = ("Sales", "Quantity", "Discount", "Profit", "Shipping_Cost")


def sql_tokens() -> str:
    return "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"


def missing_predicate_sql(alias: str = "") -> str:
    """SQL true when any column of a raw order line is missing."""
    p = f"{alias}." if alias else ""
    parts = [f"{p}Row_ID IS NULL"]
    parts += [f"({p}{c} IS NULL OR {p}{c} IN {sql_tokens()})" for c in RAW_TEXT_COLUMNS]
    parts += [f"({p}{c} IS NULL OR isnan({p}{c}))" for c in RAW_NUMBER_COLUMNS]
    return "(" + " OR ".join(parts) + ")"


CLEANED_ROWS_SQL = f"""
cleaned_rows AS (
  SELECT l.Row_ID, l.Order_ID,
    CAST(CAST(l.Order_Date AS TIMESTAMP) AS DATE) AS Order_Date,
    CAST(CAST(l.Ship_Date AS TIMESTAMP) AS DATE) AS Ship_Date,
    l.Ship_Mode, l.Customer_Name, l.Segment, l.City, l.State,
    COALESCE(a.Canonical, l.Country) AS Country,
    l.Region, l.Market, l.Category, l.Sub_Category,
    substring(l.Product_Name, 1, 255) AS Product_Name,
    l.Sales, CAST(trunc(l.Quantity) AS INTEGER) AS Quantity, l.Discount, l.Profit,
    l.Shipping_Cost, l.Order_Priority, l.Order_Note
  FROM order_lines l LEFT JOIN country_aliases a ON l.Country = a.Alias
  WHERE NOT {missing_predicate_sql('l')}
),
split_rows AS (
  SELECT *, row_number() OVER (ORDER BY md5('1:' || CAST(Row_ID AS VARCHAR)), Row_ID)
              <= round_even(0.2 * count(*) OVER (), 0) AS in_holdout
  FROM cleaned_rows
),
main_rows AS (SELECT * EXCLUDE (in_holdout) FROM split_rows WHERE NOT in_holdout)"""

# The cleaned extract with its exact, seeded 20% holdout flag.
CLEANED_SPLIT_SQL = f"WITH {CLEANED_ROWS_SQL}\nSELECT * FROM split_rows"
