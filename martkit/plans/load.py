"""Load a main part into the stored model, and verify a stored load.

The load writes every table to a new folder, checks all declared constraints on the written
rows, and only then points the catalog's tables to that folder. A failed write or check
replaces nothing, and frames that still read an earlier load stay valid. Verification reads the stored tables back from the
catalog and compares names, shapes and every cell with the main part.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.ordering import ids_by_key
from martkit.operators.reconcile import count_differences, differing_cells, rebuild_wide
from martkit.operators.validate import validate_tables
from martkit.plans.model import ModelSpec
from martkit.plans.normalize import build_model
from martkit.session import files_kept_open
from martkit.sources.catalog import (catalog_reflect, read_stored, schema_recreate,
                                     stored_row_counts, table_path)
from martkit.sources.snapshots import publish

log = logging.getLogger(__name__)


class ConstraintViolation(RuntimeError):
    """Built tables break declared constraints; nothing was replaced."""

    def __init__(self, findings):
        self.findings = findings
        super().__init__("constraint checks failed: " + "; ".join(
            f"{c} {t}.{col}: {n}" for c, t, col, n in findings))


class VerificationFailed(RuntimeError):
    """A stored load does not match the model's names or the source's shape."""


def id_part(ids_per_part: int, id_col: str = "id"):
    """The number of the part that holds an id: parts are ranges of ids."""
    return F.floor((F.col(id_col) - 1) / ids_per_part).cast("bigint")


def write_load(spark: SparkSession, main: DataFrame, model: ModelSpec, root: str,
               ids_per_part: int | None = None) -> str:
    """Normalise ``main`` and write its tables to a new folder of ``root``; returns the folder.

    All declared constraints are checked on the written rows. Nothing that readers see changes.
    With ``ids_per_part`` facts are divided into folders ``_part=0``, ``_part=1`` ... by their id.
    """
    version = f"{root.rstrip('/')}/load-{uuid.uuid4().hex}"
    built = build_model(main, model)

    def store(t: str) -> None:
        if ids_per_part and model.tables[t].is_fact:
            key = model.tables[t].primary_key.name
            (built[t].withColumn("_part", id_part(ids_per_part, key))
             .write.partitionBy("_part").parquet(table_path(version, t)))
        else:
            built[t].write.parquet(table_path(version, t))

    with files_kept_open(spark), ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(store, built))
    tables = {t: spark.read.parquet(table_path(version, t)) for t in built}
    bad = [f for f in validate_tables(tables, model) if f[3] > 0]
    if bad:
        raise ConstraintViolation(bad)
    return version


def table_folders(model: ModelSpec, version: str) -> dict[str, dict[int, str]]:
    """Where the tables of a written load are, in the form that snapshots list."""
    return {t: {0: table_path(version, t)} for t in model.tables}


def load_model(spark: SparkSession, main: DataFrame, model: ModelSpec, namespace: str,
               root: str, note: str = "") -> dict[str, int]:
    """Normalise ``main`` and store it as a full refresh; returns rows per stored table.

    Each load has its own folder in ``root``; older ones stay until their owner deletes them. It
    is published as a snapshot of ``root``, with ``note``, and the catalog's tables point to it.
    """
    version = write_load(spark, main, model, root)
    schema_recreate(spark, model, namespace, version, empty=False)
    publish(spark, root, table_folders(model, version), note)
    counts = {r["table_name"]: int(r["n_rows"]) for r in
              stored_row_counts(spark, namespace, model.load_order()).collect()}
    for t in model.load_order():
        log.info("stored %s.%s: %d rows", namespace, t, counts[t])
    return counts


def stored_tables(spark: SparkSession, model: ModelSpec, namespace: str) -> dict[str, DataFrame]:
    return {t: read_stored(spark, namespace, t) for t in model.tables}


def rebuild_from_store(spark: SparkSession, model: ModelSpec, namespace: str) -> DataFrame:
    """The wide table rebuilt from the stored model (``id`` plus the wide columns)."""
    fact = model.fact_tables()[0]
    return rebuild_wide(stored_tables(spark, model, namespace), model, fact)


def stored_fact_values(spark: SparkSession, model: ModelSpec, namespace: str) -> DataFrame:
    """Those columns of the rebuilt wide table that the fact table itself holds, with ``id``."""
    spec = model.tables[model.fact_tables()[0]]
    return read_stored(spark, namespace, spec.name).select(
        F.col(spec.primary_key.name).alias("id"),
        *[F.col(c.name).alias(c.source_column) for c in spec.attributes])


def ranked_main(main: DataFrame, order_col: str = "Row_ID") -> DataFrame:
    """``main`` with ``_rank`` 1..n by ``order_col``: the fact id each row should get."""
    return ids_by_key(main, order_col, "_rank", keys_from=main)


def reconcile_with_store(spark: SparkSession, main: DataFrame, model: ModelSpec,
                         namespace: str, order_col: str = "Row_ID") -> DataFrame:
    """Every differing cell between ``main`` and the rebuilt wide table."""
    wide_cols = model.source_columns()
    right = rebuild_from_store(spark, model, namespace)
    left = ranked_main(main.select(order_col, *wide_cols), order_col)
    return differing_cells(left, right, "_rank", "id", wide_cols, order_col,
                           right_part=stored_fact_values(spark, model, namespace))


def schema_findings(spark: SparkSession, model: ModelSpec, namespace: str) -> list[tuple]:
    """(table, findings): expected columns absent plus stored columns not expected."""
    stored = {}
    for r in catalog_reflect(spark, namespace).collect():
        stored.setdefault(r["table_name"], set()).add(r["column_name"])
    out = []
    for t in sorted(model.tables):
        expected = {c.name for c in model.tables[t].columns}
        actual = stored.get(t, set())
        out.append((t, len(expected - actual) + len(actual - expected)))
    return out


def verify_load(spark: SparkSession, main: DataFrame, model: ModelSpec, namespace: str,
                order_col: str = "Row_ID", fail: bool = True) -> DataFrame:
    """(check, subject, n_findings) for names, shape and values of a stored load."""
    rows = [("schema", t, n) for t, n in schema_findings(spark, model, namespace)]
    wide_cols = model.source_columns()
    right = rebuild_from_store(spark, model, namespace)
    left = ranked_main(main.select(order_col, *wide_cols), order_col)
    l_rows, r_rows, alone, per_col = count_differences(
        left, right, "_rank", "id", wide_cols,
        right_part=stored_fact_values(spark, model, namespace))
    shape = abs(l_rows - r_rows) + abs(len(wide_cols) - (len(right.columns) - 1))
    rows.append(("shape", "rebuild", shape))
    if fail and any(n for _, _, n in rows):
        raise VerificationFailed(f"stored load does not match: {[r for r in rows if r[2]]}")
    rows += [("values", c, per_col[c]) for c in wide_cols]
    if alone:
        rows.append(("values", "*", alone))
    return spark.createDataFrame(rows, "check string, subject string, n_findings bigint")
