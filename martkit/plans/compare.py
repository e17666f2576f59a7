"""What changed between two exports, and values that other lines of an extract can fill in."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.missing import any_missing, is_missing
from martkit.operators.key_filter import split_by_keys
from martkit.operators.range_digests import (RANGE_WIDTH, differing_ranges, range_digests,
                                             row_hashes, rows_in_ranges)
from martkit.plans import sales
from martkit.plans.clean import RAW_NUMBER_COLUMNS, RAW_TEXT_COLUMNS, sql_tokens
from martkit.plans.feed import MERGED_EXTRACT_SQL, feed_merge_extract
from martkit.session import cut_lineage, dataset_dir, store_rows

log = logging.getLogger(__name__)

ORDER_COLUMNS = ("Order_Date", "Ship_Date", "Ship_Mode", "Customer_Name", "Segment", "City", "State",
                 "Country", "Region", "Market", "Order_Priority")
PRODUCT_COLUMNS = ("Category", "Sub_Category")


def differing_keys(earlier: DataFrame, later: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The keys of rows that one side lacks or that have other values there."""
    old, new = (df.select(key, F.struct(*row_hashes(key, values)).alias(side))
                for df, side in ((earlier, "_old"), (later, "_new")))
    return (old.join(new, key, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(key))


def changes_between(earlier: DataFrame, later: DataFrame, key: str = "Row_ID") -> DataFrame:
    """(key, Change_Type, changed_columns, the later values) of every row that is not the same.

    Values are the same if both are NULL, both NaN, or equal. A deleted row has no values. First
    only keys and hashes of the rows are joined, and then the rows of keys that differ.
    """
    values = [c for c in earlier.columns if c != key]
    keys = store_rows(differing_keys(earlier, later, key, values))
    earlier, later = (split_by_keys(df, keys, key)[0] for df in (earlier, later))
    old = earlier.select(F.col(key), F.struct(*values).alias("_old"))
    new = later.select(F.col(key), F.struct(*values).alias("_new"))
    changed = F.filter(F.array(*[
        F.when(~F.col(f"_old.`{c}`").eqNullSafe(F.col(f"_new.`{c}`")), F.lit(c)) for c in values]),
        lambda c: c.isNotNull())
    kind = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
            .otherwise("update"))
    return (old.join(new, key, "full_outer").withColumn("Change_Type", kind)
            .withColumn("changed_columns", F.when(F.col("Change_Type") == "update", changed))
            .where("Change_Type <> 'update' OR size(changed_columns) > 0")
            .select(key, "Change_Type", "changed_columns", "_new.*"))


def derive_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The changes that lead from the extract to its state after the feed, from the two alone.

    They are stored with all new values and a Change_Seq, as the incremental loads read them.
    """
    path = f"{dataset_dir(spark, source_dir, 'derived_changes')}/run-{uuid.uuid4().hex}"
    found = changes_between(sales.raw_lines(spark, source_dir),
                            feed_merge_extract(spark, source_dir))
    found.withColumn("Change_Seq", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path).select("Row_ID", "Change_Type", "changed_columns")


def changes_by_range(earlier: DataFrame, later: DataFrame, key: str = "Row_ID",
                     width: int = RANGE_WIDTH) -> DataFrame:
    """What ``changes_between`` returns, but rows are joined only in key ranges that differ."""
    columns = [c for c in earlier.columns if c != key]
    digests = [range_digests(df, key, columns, width) for df in (earlier, later)]
    ranges = cut_lineage(differing_ranges(*digests))
    return changes_between(*[rows_in_ranges(df, key, ranges, width) for df in (earlier, later)],
                           key)


def reconcile_ranges(spark: SparkSession, source_dir: str, width: int = RANGE_WIDTH) -> DataFrame:
    """Where the extract and its state after the feed differ: lines inserted, updated and deleted
    in each range of ``width`` row numbers, without the ranges that are the same."""
    found = changes_by_range(sales.raw_lines(spark, source_dir),
                             feed_merge_extract(spark, source_dir), width=width)
    first = (F.floor(F.col("Row_ID") / width) * width).cast("bigint")
    return found.groupBy(first.alias("first_row_id")).agg(*[
        F.count_if(F.col("Change_Type") == kind).alias(f"n_{kind}s")
        for kind in ("insert", "update", "delete")])


def most_frequent(rows: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """(key, column_name, value): each column's most frequent value among the lines of a key that
    hold one; none where several are equally frequent."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(
        ~is_missing(c, types[c]), F.col(c)).alias("value")) for c in columns])
    counts = (rows.where(~is_missing(key, types[key])).select(key, F.explode(pairs).alias("p"))
              .where("p.value IS NOT NULL").groupBy(key, "p.column_name", "p.value").count())
    best = counts.groupBy(key, "column_name").agg(
        F.max("count").alias("most"), F.max_by("value", "count").alias("value"))
    ties = (counts.join(best.select(key, "column_name", "most"), [key, "column_name"])
            .where("count = most").groupBy(key, "column_name").count().where("count > 1"))
    return best.join(ties, [key, "column_name"], "left_anti").select(key, "column_name", "value")


def filled_values(rows: DataFrame) -> DataFrame:
    """(Row_ID, column_name, filled_value) of every missing value that lines of the same order or
    product may show; NULL if they don't."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    found = None
    for key, columns in (("Order_ID", ORDER_COLUMNS), ("Product_Name", PRODUCT_COLUMNS)):
        gaps = F.filter(F.array(*[F.when(is_missing(c, types[c]), F.lit(c)) for c in columns]),
                        lambda c: c.isNotNull())
        missing = cut_lineage(rows.select("Row_ID", key, F.explode(gaps).alias("column_name")))
        # Only lines of keys with a missing value are counted.
        near = rows.join(missing.select(key).distinct(), key, "left_semi")
        part = (missing.join(most_frequent(near, key, columns), [key, "column_name"], "left")
                .select("Row_ID", "column_name", F.col("value").alias("filled_value")))
        found = part if found is None else found.unionByName(part)
    return found


def fill_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values with what fills them. The whole extract is stored with the filled values."""
    rows = sales.raw_lines(spark, source_dir)
    found = cut_lineage(filled_values(rows))
    by_row = found.where("filled_value IS NOT NULL").groupBy("Row_ID").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "filled_value"))).alias("_f"))
    fillable = ORDER_COLUMNS + PRODUCT_COLUMNS
    filled = rows.join(by_row, "Row_ID", "left").select(*[
        F.coalesce(F.try_element_at("_f", F.lit(c)), F.col(c)).alias(c) if c in fillable
        else F.col(c) for c in rows.columns])
    path = f"{dataset_dir(spark, source_dir, 'filled_extract')}/run-{uuid.uuid4().hex}"
    filled.write.parquet(path)
    before, after = (df.where(~any_missing(df)).count() for df in (rows, spark.read.parquet(path)))
    log.info("complete lines: %d before, %d after filling", before, after)
    return found


# ---- reference SQL (DuckDB dialect) --------------------------------------------------

_VALUES = RAW_TEXT_COLUMNS + RAW_NUMBER_COLUMNS
# Rows that differ between the extract and its state after the feed.
DERIVED_CHANGES_SQL = f"""
WITH later AS ({MERGED_EXTRACT_SQL})
SELECT COALESCE(o.Row_ID, n.Row_ID) AS Row_ID,
       CASE WHEN o.Row_ID IS NULL THEN 'insert' WHEN n.Row_ID IS NULL THEN 'delete'
            ELSE 'update' END AS Change_Type,
       CASE WHEN o.Row_ID IS NOT NULL AND n.Row_ID IS NOT NULL THEN list_filter(
         [{', '.join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in (
             *RAW_TEXT_COLUMNS[:14], *RAW_NUMBER_COLUMNS, *RAW_TEXT_COLUMNS[14:]))}],
         lambda x: x IS NOT NULL) END AS changed_columns
FROM order_lines o FULL JOIN later n ON o.Row_ID = n.Row_ID
WHERE o.Row_ID IS NULL OR n.Row_ID IS NULL
   OR {' OR '.join(f'o.{c} IS DISTINCT FROM n.{c}' for c in _VALUES)}"""


# The number of these rows in each range of 10,000 row numbers.
CHANGED_RANGES_SQL = f"""
SELECT Row_ID // 10000 * 10000 AS first_row_id,
       count(*) FILTER (Change_Type = 'insert') AS n_inserts,
       count(*) FILTER (Change_Type = 'update') AS n_updates,
       count(*) FILTER (Change_Type = 'delete') AS n_deletes
FROM ({DERIVED_CHANGES_SQL}) GROUP BY ALL"""


def _filled_sql(key: str, column: str) -> str:
    gone = f"({{0}} IS NULL OR {{0}} IN {sql_tokens()})"
    return f"""
SELECT m.Row_ID, '{column}' AS column_name,
       (SELECT CASE WHEN count(*) = 1 THEN min(v) END
        FROM (SELECT o.{column} AS v, rank() OVER (ORDER BY count(*) DESC) AS place
              FROM order_lines o WHERE o.{key} = m.{key} AND NOT {gone.format('o.' + column)}
              GROUP BY o.{column}) WHERE place = 1) AS filled_value
FROM (SELECT Row_ID, CASE WHEN NOT {gone.format(key)} THEN {key} END AS {key}
      FROM order_lines WHERE {gone.format(column)}) m"""


# Every missing value with the only most frequent one among lines of its order or product.
FILLED_VALUES_SQL = " UNION ALL ".join(
    [_filled_sql("Order_ID", c) for c in ORDER_COLUMNS]
    + [_filled_sql("Product_Name", c) for c in PRODUCT_COLUMNS])
