"""Batch jobs over the change feed: merge into the extract, lookups, incremental loads.

Feed rows with the same Change_Seq are one change delivered more than once; every job
counts such a change once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.scalars import parse_date
from martkit.operators.changes import (initial_target, live_rows, merge_into_target,
                                       merged_once, read_target, write_target)
from martkit.operators.joins import NARROW_MAX_ROWS, join_dimension
from martkit.operators.ordering import dense_ids, first_seen
from martkit.plans import sales
from martkit.plans.clean import clean_rows
from martkit.plans.model import ModelSpec
from martkit.plans.normalize import _ref_key
from martkit.session import cut_lineage, dataset_dir, path_exists, read_table
from martkit.sources.catalog import read_stored, write_table

CHANGE_COLS = ["Change_Seq", "Batch_ID", "Arrived_At", "Change_Type", "Row_ID"]


def feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, sales.FEED)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per Change_Seq (redelivered copies are identical)."""
    return changes.dropDuplicates(["Change_Seq"])


def line_columns(spark: SparkSession, source_dir: str) -> list[str]:
    """The 21 order-line value columns, Order_ID to Order_Note."""
    return [c for c in sales.raw_lines(spark, source_dir).columns if c != "Row_ID"]


# ---- merge into the extract ----------------------------------------------------------

def merge_feed(spark: SparkSession, base: DataFrame, changes: DataFrame, target_path: str,
               value_cols: list[str], reset: bool = True) -> DataFrame:
    """Upsert ``changes`` into a target holding ``base``; returns the live rows.

    With ``reset`` the target is first rewritten from ``base``; otherwise the changes are
    applied to what the target already holds, which is how a stream applies batches.
    """
    if reset:
        write_target(initial_target(base, "Row_ID"), target_path, dynamic=False)
    merge_into_target(spark, target_path, changes, "Row_ID", "Change_Seq", "Change_Type",
                      value_cols)
    return live_rows(read_target(spark, target_path)).select(*base.columns)


def feed_merge_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current state of every order line after the whole feed is applied."""
    base = sales.raw_lines(spark, source_dir)
    out_dir = f"{dataset_dir(spark, source_dir, 'merged_extract')}/run-{uuid.uuid4().hex}"
    merged_once(base, feed(spark, source_dir), "Row_ID", "Change_Seq", "Change_Type",
                line_columns(spark, source_dir)).write.parquet(f"{out_dir}/table")
    # Record which changes were applied.
    (distinct_changes(feed(spark, source_dir)).select("Change_Seq", "Row_ID", "Change_Type")
     .write.mode("overwrite").parquet(f"{out_dir}/applied_changes"))
    return spark.read.schema(base.schema).parquet(f"{out_dir}/table")


def feed_late_lines(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Delivered new lines ordered more than ``days`` days before they arrived."""
    inserts = distinct_changes(feed(spark, source_dir).where(F.col("Change_Type") == "insert"))
    dated = inserts.select("Change_Seq", "Row_ID", parse_date("Order_Date").alias("order_date"),
                           "Arrived_At")
    late = F.datediff(F.to_date("Arrived_At"), F.col("order_date"))
    return (dated.where(F.col("order_date").isNotNull() & (late > days))
            .select("Change_Seq", "Row_ID", "order_date", "Arrived_At",
                    late.cast("int").alias("days_late")))


# ---- lookups against the built dimensions --------------------------------------------

def _upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    changes = feed(spark, source_dir).where(F.col("Change_Type").isin("insert", "update"))
    return distinct_changes(changes)


def lookup_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids of delivered changes, by exact name; unknown or NULL names get NULL."""
    customers = sales.build_customer_dim(spark, source_dir)
    out = join_dimension(_upserts(spark, source_dir).select("Change_Seq", "Customer_Name"),
                         customers, [("Customer_Name", "customer_name")],
                         {"customer_id": "id"})
    return out.select("Change_Seq", "Customer_Name", "customer_id")


def lookup_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location ids of delivered changes by the four parts, compared one by one."""
    locations = sales.build_location_dim(spark, source_dir)
    keys = [("Region", "region_name"), ("City", "city"), ("Country", "country"),
            ("State", "state")]
    changes = _upserts(spark, source_dir).select("Change_Seq", *[k for k, _ in keys])
    out = join_dimension(changes, locations, keys, {"location_id": "id"})
    return out.select("Change_Seq", "location_id")


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension plus names first seen in the feed, existing rows untouched."""
    built = sales._built(spark, source_dir, ["customer"])
    existing = built["customer"]
    cands = _upserts(spark, source_dir).where(F.col("Customer_Name").isNotNull())
    new = add_absent_members(existing, cands, ["Customer_Name"], ["customer_name"],
                             "Change_Seq",
                             {"market_id": (built["market"], "Market", "market_value"),
                              "segment_id": (built["segment"], "Segment", "segment_type")})
    return existing.unionByName(new.select(*existing.columns))


def add_absent_members(existing: DataFrame, candidates: DataFrame, key_src: list[str],
                       key_cols: list[str], order_col: str,
                       parents: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """New dimension rows for candidate keys absent from ``existing`` (exact match).

    Ids continue after the existing maximum in order of each key's first ``order_col``;
    parent ids come from that first candidate row (NULL when the parent lacks the value).
    """
    carry = sorted({src for _, src, _ in parents.values()} - set(key_src))
    firsts = first_seen(candidates, key_src, order_col=order_col, carry=carry or None)
    keys = existing.select(*[F.col(k).alias(f"_e{i}") for i, k in enumerate(key_cols)])
    cond = None
    for i, src in enumerate(key_src):
        c = F.col(src) == F.col(f"_e{i}")
        cond = c if cond is None else cond & c
    absent = firsts.join(keys, cond, "left_anti")
    for out, (dim, src, dim_key) in parents.items():
        absent = join_dimension(absent, dim, [(src, dim_key)], {out: "id"})
    max_id = existing.agg(F.max("id")).collect()[0][0] or 0
    numbered = dense_ids(absent, ["first_row_id"], id_col="id", start=max_id + 1)
    return numbered.select("id", *[F.col(s).alias(k) for s, k in zip(key_src, key_cols)],
                           *parents.keys())


# ---- incremental load ----------------------------------------------------------------

def cleaned_inserts(spark: SparkSession, source_dir: str, changes: DataFrame) -> DataFrame:
    """Distinct insert changes cleaned like the extract: incomplete ones dropped."""
    cols = sales.raw_lines(spark, source_dir).columns
    inserts = distinct_changes(changes.where(F.col("Change_Type") == "insert"))
    lines = inserts.select("Change_Seq", *cols)
    aliases = read_table(spark, source_dir, sales.ALIASES)
    return clean_rows(lines, aliases, keep=["Change_Seq"])


def extend_dimensions(model: ModelSpec, stored: dict[str, DataFrame], rows: DataFrame,
                      store: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Add the natural keys of ``rows`` that the dimensions lack, parents first.

    ``store(table, members)`` writes new members and returns the whole dimension.
    """
    dims: dict[str, DataFrame] = {}
    for t in model.dimension_tables():
        spec = model.tables[t]
        key_src = [c.source_column for c in spec.key_columns]
        parents = {}
        for fk in spec.foreign_keys:
            (src, dim_key), = _ref_key(model, fk)
            parents[fk.name] = (dims[fk.ref_table], src, dim_key)
        new = add_absent_members(stored[t], rows.dropna(subset=key_src), key_src,
                                 [c.name for c in spec.key_columns], "Change_Seq", parents)
        dims[t] = store(t, cut_lineage(new.select(*stored[t].columns)))
    return dims


def with_foreign_keys(rows: DataFrame, model: ModelSpec, dims: dict[str, DataFrame]) -> DataFrame:
    """``rows`` plus the fact table's foreign keys, resolved in ``dims``."""
    for fk in model.tables[model.fact_tables()[0]].foreign_keys:
        rows = join_dimension(rows, dims[fk.ref_table], _ref_key(model, fk),
                              {fk.name: model.tables[fk.ref_table].primary_key.name},
                              max_broadcast_rows=NARROW_MAX_ROWS)
    return rows


def fact_values(model: ModelSpec, id_col: str) -> list[Column]:
    """The fact table's columns from wide rows with foreign keys and ``id_col``."""
    return [(F.col(id_col) if c.primary_key else F.col(c.name) if c.ref_table
             else F.col(c.source_column)).cast(c.spark_type).alias(c.name)
            for c in model.tables[model.fact_tables()[0]].columns]


# Change numbers in one folder of the log of loaded changes.
LOG_RANGE = 1_000_000


def _log_range(change: str) -> Column:
    return F.floor(F.col(change) / LOG_RANGE).cast("bigint")


def append_increment(spark: SparkSession, model: ModelSpec, namespace: str,
                     new_lines: DataFrame, log_path: str) -> None:
    """Append new lines to a stored model: absent dimension members, then facts.

    ``new_lines`` are cleaned wide rows with Change_Seq. The log at ``log_path`` records
    every planned fact (its id, change_seq and all fact columns) before the fact table is
    written, and the fact table then receives the logged facts it lacks. Changes already in
    the log are skipped, so a rerun, or a retry after a failure at any point, appends
    nothing twice. The log is divided by ranges of change numbers, and the new lines are
    compared only with those of their own ranges.
    """
    fact = model.fact_tables()[0]
    fspec = model.tables[fact]
    logged = _read_log(spark, log_path)
    fresh = new_lines
    if logged is not None:
        ranges = [r[0] for r in new_lines.select(_log_range("Change_Seq")).distinct().collect()]
        near = logged.where(F.col("_seq_range").isin(ranges))
        fresh = new_lines.join(near.select(F.col("change_seq").alias("Change_Seq")),
                               "Change_Seq", "left_anti")
    fresh = cut_lineage(fresh)

    def store(table: str, members: DataFrame) -> DataFrame:
        write_table(members, namespace, table)
        return read_stored(spark, namespace, table)

    stored = {t: read_stored(spark, namespace, t) for t in model.dimension_tables()}
    dims = extend_dimensions(model, stored, fresh, store)
    staged = with_foreign_keys(fresh, model, dims)
    stored_max = read_stored(spark, namespace, fact).agg(F.max("id")).collect()[0][0] or 0
    logged_max = (logged.agg(F.max("id")).collect()[0][0] if logged is not None else None) or 0
    numbered = dense_ids(staged, ["Change_Seq"], id_col="_id",
                         start=max(stored_max, logged_max) + 1)
    planned = numbered.select(*fact_values(model, "_id"), F.col("Change_Seq").alias("change_seq"))
    (planned.withColumn("_seq_range", _log_range("change_seq"))
     .write.mode("append").partitionBy("_seq_range").parquet(log_path))
    log = spark.read.parquet(log_path)
    pending = log.where(F.col("id") > F.lit(stored_max)).select(*[c.name for c in fspec.columns])
    write_table(cut_lineage(pending), namespace, fact)


def _read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    return spark.read.parquet(log_path) if path_exists(spark, log_path) else None


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facts of the feed's new lines, appended to the loaded main part.

    A second run finds them in the log of loaded changes: it appends nothing and returns
    the same rows.
    """
    log_path = sales.prepare_append(spark, source_dir, "incremental") + "/loaded_changes"
    model = sales.model_spec(spark, source_dir)
    new_lines = cut_lineage(cleaned_inserts(spark, source_dir, feed(spark, source_dir)))
    append_increment(spark, model, sales.NAMESPACE, new_lines, log_path)
    delivered = new_lines.select(F.col("Change_Seq").alias("change_seq"))
    return loaded_facts(spark, model, log_path).join(delivered, "change_seq", "left_semi").select(
        "id", "change_seq", *_fact_keys(model))


def _fact_keys(model: ModelSpec) -> list[str]:
    return [fk.name for fk in model.tables[model.fact_tables()[0]].foreign_keys]


def loaded_facts(spark: SparkSession, model: ModelSpec, log_path: str) -> DataFrame:
    """(id, change_seq, foreign keys) of every fact in a log of loaded changes."""
    return spark.read.parquet(log_path).select(
        "id", "change_seq", *[F.col(k).cast("bigint") for k in _fact_keys(model)])


# ---- reference SQL (DuckDB dialect) --------------------------------------------------

# Delivered new lines ordered more than 30 days before arrival.
FEED_LATE_LINES_SQL = """
SELECT Change_Seq, Row_ID, order_date, Arrived_At,
       CAST(CAST(Arrived_At AS DATE) - order_date AS INTEGER) AS days_late
FROM (SELECT DISTINCT ON (Change_Seq) Change_Seq, Row_ID,
             CAST(CAST(Order_Date AS TIMESTAMP) AS DATE) AS order_date, Arrived_At
      FROM order_line_feed WHERE Change_Type = 'insert')
WHERE order_date IS NOT NULL AND CAST(Arrived_At AS DATE) - order_date > 30"""

# The extract after the whole feed: the newest change per line wins, deletes remove.
MERGED_EXTRACT_SQL = """
WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Row_ID ORDER BY Change_Seq DESC)
                          AS rn FROM order_line_feed WHERE Row_ID IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM order_lines WHERE Row_ID NOT IN (SELECT Row_ID FROM newest)
UNION ALL
SELECT * EXCLUDE (Change_Seq, Batch_ID, Arrived_At, Change_Type, rn)
FROM newest WHERE Change_Type <> 'delete'"""

# Every distinct change of the feed, once.
DISTINCT_CHANGES_SQL = "SELECT DISTINCT ON (Change_Seq) * FROM order_line_feed"
