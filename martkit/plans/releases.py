"""Publishing loads of the model, going back to earlier ones, and a history of all loads."""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans import feed, sales
from martkit.plans.clean import read_main, write_split
from martkit.plans.load import table_folders, write_load
from martkit.plans.model import ModelSpec
from martkit.session import dataset_dir, path_exists, read_table, work_dir
from martkit.sources.catalog import ensure_namespace, stored_row_counts
from martkit.sources.snapshots import latest_snapshot, publish, read_snapshot_table

AUDIT_NAMESPACE = "sales_model_audit"
HISTORY = "load_history"


# ---- published loads -----------------------------------------------------------------

def published_counts(spark: SparkSession, root: str, model: ModelSpec) -> DataFrame:
    """(note, table_name, n_rows) of the tables that readers of ``root`` see now."""
    seen = latest_snapshot(spark, root)
    counts = [read_snapshot_table(spark, seen, t, model.tables[t].schema)
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(seen.note).alias("note"), F.lit(t).alias("table_name"), "n_rows")
              for t in sorted(model.tables)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """What readers see while a second load replaces the first, and after going back to it.

    Load 1 holds the extract, load 2 the extract after the change feed. One row per moment and
    table: after load 1 is published, after load 2 is written, after it is published, and after
    load 1 is published again.
    """
    model = sales.model_spec(spark, source_dir)
    root = dataset_dir(spark, source_dir, "published_loads")
    seen: list[DataFrame] = []

    def look() -> None:
        rows = published_counts(spark, root, model).collect()
        seen.append(spark.createDataFrame(
            [(len(seen) + 1, int(r["note"]), r["table_name"], r["n_rows"]) for r in rows],
            "moment int, load_no int, table_name string, n_rows bigint"))

    first = table_folders(model, write_load(spark, sales.main_part(spark, source_dir), model, root))
    publish(spark, root, first, note="1")
    look()
    merged = feed.feed_merge_extract(spark, source_dir)
    split = write_split(spark, merged, read_table(spark, source_dir, sales.ALIASES),
                        f"{root}/split")
    second = table_folders(model, write_load(spark, read_main(spark, split, merged.columns), model,
                                             root))
    look()
    publish(spark, root, second, note="2")
    look()
    publish(spark, root, first, note="1")
    look()
    return seen[0].union(seen[1]).union(seen[2]).union(seen[3])


# ---- history of loads ----------------------------------------------------------------

def content_fingerprint(tables: dict[str, DataFrame]) -> str:
    """Text that stands for the rows of ``tables``, whatever their order or files.

    Two 64-bit hashes of each row are summed up, so each task sends one row. NULLs are hashed by
    their place, and repeated rows count.
    """
    parts = []
    for name, df in sorted(tables.items()):
        columns: list[Column] = [F.col(f"`{c}`") for c in sorted(df.columns)]
        nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
        sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)"))
                for seed in (1, 2)]
        parts.append((name, *map(str, df.agg(F.count(F.lit(1)), *sums).first())))
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def record_run(spark: SparkSession, kind: str, source: dict[str, DataFrame],
               tables: list[str], run: Callable[[], object]) -> int:
    """Run a load of the stored model and add a row about it to the history; returns its number.

    ``kind`` is `full` or `append`: an append counts only the rows that it added.
    """
    def counts() -> dict[str, int]:
        rows = stored_row_counts(spark, sales.NAMESPACE, tables).collect()
        return {r["table_name"]: r["n_rows"] for r in rows}

    before = counts() if kind == "append" else dict.fromkeys(tables, 0)
    run()
    after = counts()
    path = f"{work_dir(spark)}/{HISTORY}"
    columns = ", ".join(f"{t}_added bigint" for t in tables)
    schema = f"run_no bigint, kind string, loaded_at timestamp, source_fingerprint string, {columns}"
    last = None
    if path_exists(spark, f"{path}/_SUCCESS"):
        last = spark.read.schema(schema).parquet(path).agg(
            F.max("run_no"), F.max("loaded_at")).first()
    number, now = 1, datetime.datetime.now()
    if last and last[0]:
        number, now = last[0] + 1, max(now, last[1])
    row = (number, kind, now, content_fingerprint(source),
           *[after[t] - before[t] for t in tables])
    spark.createDataFrame([row], schema).write.mode("append").parquet(path)
    ensure_namespace(spark, AUDIT_NAMESPACE)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {AUDIT_NAMESPACE}.{HISTORY} ({schema}) USING parquet "
              f"LOCATION '{path}'")
    spark.catalog.refreshTable(f"{AUDIT_NAMESPACE}.{HISTORY}")
    return number


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full load, an append, the same append again and another full load, as history rows."""
    tables = ["category", "subcategory", "market", "segment", "customer", "location", "product",
              "orders"]
    rules = {n: read_table(spark, source_dir, n) for n in (sales.ALIASES, sales.MODEL)}
    extract = {sales.RAW: sales.raw_lines(spark, source_dir), **rules}
    changes = {sales.FEED: feed.feed(spark, source_dir), **rules}

    def full() -> None:
        sales.clear_cache()
        sales.load_snowflake(spark, source_dir)

    def append() -> None:
        feed.incremental_load(spark, source_dir)

    first = record_run(spark, "full", extract, tables, full)
    for kind, source, run in (("append", changes, append), ("append", changes, append),
                              ("full", extract, full)):
        record_run(spark, kind, source, tables, run)
    history = spark.table(f"{AUDIT_NAMESPACE}.{HISTORY}")
    return (history.where(F.col("run_no").between(first, first + 3))
            .withColumn("run_no", (F.col("run_no") - first + 1).cast("int")))
