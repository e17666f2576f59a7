"""Keep a stored model in step with a change feed: inserts, updates and deletes.

Facts are stored in parts, each a range of ids. Beside the model lies a table of row numbers: for
each line its fact's id and the last change applied to it. A run finds the changes that are newer
than what that table says, rewrites only the parts that hold their facts, and publishes the result
as one snapshot. Applying a feed again, or an old change that arrives late, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.operators.changes import latest_changes
from martkit.operators.key_filter import split_by_keys, without_keys
from martkit.operators.ordering import dense_ids, ids_by_key
from martkit.plans import sales
from martkit.plans.clean import clean_rows, missing_predicate_sql
from martkit.plans.feed import (extend_dimensions, fact_values, feed, line_columns,
                                with_foreign_keys)
from martkit.plans.load import id_part, table_folders, write_load
from martkit.plans.model import ModelSpec
from martkit.session import cut_lineage, dataset_dir, files_kept_open, path_exists, read_table
from martkit.sources.snapshots import Snapshot, latest_snapshot, publish, read_snapshot_table

# Ids, and row numbers, in one part.
IDS_PER_PART = 10_000_000
ROW_IDS = "row_ids"
_ROW_IDS_SCHEMA = "Row_ID bigint, id bigint, change_seq bigint"


def _write_parts(rows: DataFrame, path: str, parts: list[int]) -> dict[int, str]:
    """Write ``rows`` by their ``_part``, one of ``parts``; returns the folder of each with rows."""
    with files_kept_open(rows.sparkSession):
        rows.write.partitionBy("_part").parquet(path)
    return {p: f"{path}/_part={p}" for p in parts
            if path_exists(rows.sparkSession, f"{path}/_part={p}")}


def _parts(rows: DataFrame, ids_per_part: int, id_col: str) -> list[int]:
    found = rows.select(id_part(ids_per_part, id_col).alias("_part")).distinct().collect()
    return [r[0] for r in found]


def start_sync(spark: SparkSession, main: DataFrame, model: ModelSpec, root: str, note: str = "",
               ids_per_part: int = IDS_PER_PART) -> Snapshot:
    """Load ``main`` as a full refresh, ready for changes."""
    version = write_load(spark, main, model, root, ids_per_part)
    fact = model.fact_tables()[0]
    folders = table_folders(model, version)
    parts = _parts(spark.read.parquet(f"{version}/{fact}"), ids_per_part, "id")
    folders[fact] = {p: f"{version}/{fact}/_part={p}" for p in parts}
    numbers = ids_by_key(main.select("Row_ID"), "Row_ID").select(
        "Row_ID", "id", F.lit(None).cast("bigint").alias("change_seq"),
        id_part(ids_per_part, "Row_ID").alias("_part"))
    folders[ROW_IDS] = _write_parts(numbers, f"{version}-{ROW_IDS}",
                                    _parts(main, ids_per_part, "Row_ID"))
    return publish(spark, root, folders, note)


def _largest_id(spark: SparkSession, snapshot: Snapshot, table: str, schema: StructType) -> int:
    for part in sorted(snapshot.folders.get(table, {}), reverse=True):
        largest = read_snapshot_table(spark, snapshot, table, schema, [part]).agg(
            F.max("id")).first()[0]
        if largest is not None:
            return largest
    return 0


def apply_changes(spark: SparkSession, root: str, model: ModelSpec, changes: DataFrame,
                  complete: DataFrame, ids_per_part: int = IDS_PER_PART) -> Snapshot:
    """Bring the facts of the published snapshot up to date and publish the result.

    ``changes`` has one row (Row_ID, Change_Seq) for each line changed, ``complete`` the new values
    of those that the model should hold: cleaned wide rows with Change_Seq. Other lines lose their
    fact. A fact keeps its id; new ones follow the largest id in the order of Change_Seq.
    """
    snapshot = latest_snapshot(spark, root)
    fact = model.fact_tables()[0]
    schema = model.tables[fact].schema
    changes = cut_lineage(changes.select("Row_ID", "Change_Seq"))
    touched = _parts(changes, ids_per_part, "Row_ID")
    known = read_snapshot_table(spark, snapshot, ROW_IDS, _ROW_IDS_SCHEMA, touched)
    newer = cut_lineage(_newer_changes(changes, known))
    if newer.isEmpty():
        return snapshot
    version = f"{root.rstrip('/')}/sync-{uuid.uuid4().hex}"
    folders = {t: dict(parts) for t, parts in snapshot.folders.items()}
    rows = cut_lineage(complete.join(newer.select("Row_ID", F.col("id").alias("_id")), "Row_ID"))

    def store(table: str, members: DataFrame) -> DataFrame:
        if not members.isEmpty():
            path = f"{version}/{table}"
            members.write.parquet(path)
            folders[table][max(folders[table], default=-1) + 1] = path
        return read_snapshot_table(spark, Snapshot(0, "", folders), table,
                                   model.tables[table].schema)

    stored = {t: read_snapshot_table(spark, snapshot, t, model.tables[t].schema)
              for t in model.dimension_tables()}
    dims = extend_dimensions(model, stored, rows, store)
    first = _largest_id(spark, snapshot, fact, schema) + 1
    new = dense_ids(rows.where("_id IS NULL").drop("_id"), ["Change_Seq"], id_col="_id",
                    start=first)
    rows = rows.where("_id IS NOT NULL").unionByName(new)
    facts = cut_lineage(with_foreign_keys(rows, model, dims).select(
        *fact_values(model, "_id"), "Row_ID"))
    # The parts that lose, change or gain a fact are written anew.
    changed = cut_lineage(newer.where("id IS NOT NULL").select("id")
                          .union(facts.select("id")).distinct())
    touched_facts = _parts(changed, ids_per_part, "id")
    others = without_keys(read_snapshot_table(spark, snapshot, fact, schema, touched_facts),
                          changed, "id")
    written = _write_parts(
        others.unionByName(facts.drop("Row_ID")).withColumn("_part", id_part(ids_per_part)),
        f"{version}/{fact}", touched_facts)
    folders[fact] = {p: f for p, f in folders[fact].items() if p not in touched_facts} | written
    numbers = newer.select("Row_ID", "Change_Seq").join(
        facts.select("Row_ID", "id"), "Row_ID", "left").select(
        "Row_ID", "id", F.col("Change_Seq").alias("change_seq"))
    numbers = without_keys(known, newer, "Row_ID").unionByName(numbers)
    written = _write_parts(numbers.withColumn("_part", id_part(ids_per_part, "Row_ID")),
                           f"{version}/{ROW_IDS}", touched)
    folders[ROW_IDS] = {p: f for p, f in folders[ROW_IDS].items() if p not in touched} | written
    return publish(spark, root, folders, snapshot.note)


def _newer_changes(changes: DataFrame, known: DataFrame) -> DataFrame:
    """Changes not applied yet, with the id of the fact they concern, if there is one."""
    near = split_by_keys(known, changes, "Row_ID")[0]
    applied = near.select("Row_ID", "id", F.col("change_seq").alias("_applied"))
    return (changes.join(applied, "Row_ID", "left")
            .where(F.col("_applied").isNull() | (F.col("_applied") < F.col("Change_Seq")))
            .select("Row_ID", "Change_Seq", "id"))


def synced_facts(spark: SparkSession, model: ModelSpec, snapshot: Snapshot) -> DataFrame:
    """Every fact of a snapshot with its line's Row_ID."""
    fact = model.fact_tables()[0]
    numbers = read_snapshot_table(spark, snapshot, ROW_IDS, _ROW_IDS_SCHEMA)
    facts = read_snapshot_table(spark, snapshot, fact, model.tables[fact].schema)
    return facts.join(numbers.where("id IS NOT NULL").select("Row_ID", "id"), "id").select(
        "Row_ID", *facts.columns)


def sync_model(spark: SparkSession, source_dir: str,
               ids_per_part: int = IDS_PER_PART) -> DataFrame:
    """The stored model's facts after the change feed: one row per fact with its Row_ID.

    The first run loads the main part of the extract. Lines that were held out stay out.
    """
    model = sales.model_spec(spark, source_dir)
    root = dataset_dir(spark, source_dir, "synced_model")
    note = sales.source_stamp(spark, source_dir)
    snapshot = latest_snapshot(spark, root)
    if snapshot is None or snapshot.note != note:
        start_sync(spark, sales.main_part(spark, source_dir), model, root, note, ids_per_part)
    newest = latest_changes(feed(spark, source_dir), "Row_ID", "Change_Seq", "Change_Type",
                            line_columns(spark, source_dir))
    held_out = sales.cleaned(spark, source_dir).where("in_holdout").select("Row_ID")
    newest = cut_lineage(newest.join(held_out, "Row_ID", "left_anti"))
    complete = clean_rows(newest.where("Change_Type <> 'delete'").drop("Change_Type"),
                          read_table(spark, source_dir, sales.ALIASES), keep=["Change_Seq"])
    snapshot = apply_changes(spark, root, model, newest, complete, ids_per_part)
    return synced_facts(spark, model, snapshot)


# ---- reference SQL (DuckDB dialect) --------------------------------------------------

def _new_members(table: str, keys: dict[str, str]) -> str:
    """SQL of a dimension with the keys that only applied changes hold, in their order."""
    own, wide = ", ".join(keys), ", ".join(keys.values())
    same = " AND ".join(f"d.{k} = a.{w}" for k, w in keys.items())
    return f"""
  SELECT id, {own} FROM {table}
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY first_seq), {wide}
  FROM (SELECT {wide}, min(Change_Seq) AS first_seq FROM applied a
        WHERE NOT EXISTS (SELECT 1 FROM {table} d WHERE {same}) GROUP BY {wide})"""


# Facts after each line's newest change: lines held out stay out, deleted or incomplete ones go.
SYNCED_FACTS_SQL = f"""WITH {sales.MODEL_TABLES_SQL},
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Row_ID ORDER BY Change_Seq DESC) AS rn
                 FROM order_line_feed WHERE Row_ID IS NOT NULL)
  WHERE rn = 1 AND Row_ID NOT IN (SELECT Row_ID FROM split_rows WHERE in_holdout)),
applied AS (
  SELECT n.* REPLACE (COALESCE(a.Canonical, n.Country) AS Country,
                      substring(n.Product_Name, 1, 255) AS Product_Name)
  FROM newest n LEFT JOIN country_aliases a ON n.Country = a.Alias
  WHERE n.Change_Type <> 'delete' AND NOT {missing_predicate_sql('n')}),
categories AS (SELECT id, value FROM lookup_dims WHERE table_name = 'category'),
all_categories AS ({_new_members('categories', {'value': 'Category'})}),
all_customers AS ({_new_members('customer_dim', {'customer_name': 'Customer_Name'})}),
all_products AS ({_new_members('product_dim', {'product_name': 'Product_Name'})}),
all_locations AS ({_new_members('location_dim', {'region_name': 'Region', 'city': 'City',
                                                 'country': 'Country', 'state': 'State'})}),
numbered AS (
  SELECT a.*, COALESCE(f.id, (SELECT max(id) FROM order_facts)
                             + row_number() OVER (PARTITION BY f.id IS NULL ORDER BY a.Change_Seq)
                      ) AS id
  FROM applied a LEFT JOIN order_facts f ON f.Row_ID = a.Row_ID)
SELECT Row_ID, id, order_date, ship_date, order_priority, ship_mode, discount, profit, quantity,
       sales, shipping_cost, category_id, customer_id, product_id, location_id
FROM order_facts WHERE Row_ID NOT IN (SELECT Row_ID FROM newest)
UNION ALL
SELECT n.Row_ID, n.id, CAST(CAST(n.Order_Date AS TIMESTAMP) AS DATE),
       CAST(CAST(n.Ship_Date AS TIMESTAMP) AS DATE), n.Order_Priority, n.Ship_Mode, n.Discount,
       n.Profit, CAST(trunc(n.Quantity) AS INTEGER), n.Sales, n.Shipping_Cost, c.id, cu.id, p.id,
       l.id
FROM numbered n
JOIN all_categories c ON c.value = n.Category
JOIN all_customers cu ON cu.customer_name = n.Customer_Name
JOIN all_products p ON p.product_name = n.Product_Name
JOIN all_locations l ON l.region_name = n.Region AND l.city = n.City AND l.country = n.Country
     AND l.state = n.State"""
