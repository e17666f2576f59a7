"""Constraint checks as DataFrame jobs that return findings.

Spark's file tables enforce neither primary, unique and foreign keys nor NOT NULL and
length bounds, so the load runs these checks before it replaces anything. Each check is
one aggregation (or one anti-join) over the whole table, not one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.missing import missing_sql
from martkit.operators.joins import NARROW_MAX_ROWS


def find_duplicates(df: DataFrame, keys: list[str], order_col: str | None = None) -> DataFrame:
    """Key values held by more than one row: keys, ``n`` and (optionally) first order value.

    NULL key parts group together. Partial aggregation runs before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if order_col:
        aggs.append(F.min(order_col).alias("first_row_id"))
    return df.groupBy(*keys).agg(*aggs).where(F.col("n") > 1)


def _table_findings(df: DataFrame, spec, name: str) -> DataFrame:
    """One aggregation over a table: NOT NULL, length and uniqueness findings."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, labels = [], []
    for c in spec.columns:
        if not c.nullable:
            aggs.append(f"count_if({missing_sql(c.name, types[c.name], ())})")
            labels.append(("not_null", c.name))
        if c.max_length:
            aggs.append(f"count_if(char_length(`{c.name}`) > {int(c.max_length)})")
            labels.append(("max_length", c.name))
    groups: dict[str, list[str]] = {}
    for c in spec.columns:
        if c.unique_group:
            groups.setdefault(c.unique_group, []).append(c.name)
    for keys in [[spec.primary_key.name]] + list(groups.values()):
        # Rows beyond the first of each key value; key columns are NOT NULL.
        aggs.append(f"count(1) - count(DISTINCT {', '.join(f'`{k}`' for k in keys)})")
        labels.append(("unique", ",".join(keys)))
    agg = df.agg(*[F.expr(f"CAST({a} AS BIGINT) AS _f{i}") for i, a in enumerate(aggs)])
    stacked = ", ".join(f"'{chk}', '{col}', _f{i}" for i, (chk, col) in enumerate(labels))
    return agg.selectExpr(
        f"stack({len(labels)}, {stacked}) AS (check, column_name, n_findings)",
        f"'{name}' AS table_name")


def _orphan_findings(df: DataFrame, spec, name: str, tables: dict[str, DataFrame],
                     model, sizes: dict[str, int] | None = None) -> DataFrame | None:
    """Non-NULL foreign keys without a parent row, one count per foreign key."""
    if not spec.foreign_keys:
        return None
    probe = df.selectExpr(*[f"`{fk.name}`" for fk in spec.foreign_keys])
    flags = []
    for i, fk in enumerate(spec.foreign_keys):
        parent = model.tables[fk.ref_table]
        keys = tables[fk.ref_table].selectExpr(f"`{parent.primary_key.name}` AS _pk{i}",
                                               f"true AS _hit{i}").distinct()
        n = sizes.get(fk.ref_table) if sizes is not None else None
        if n is None:
            n = keys.count()
            if sizes is not None:
                sizes[fk.ref_table] = n
        if n <= NARROW_MAX_ROWS:
            keys = F.broadcast(keys)
        probe = probe.join(keys, F.expr(f"`{fk.name}` = _pk{i}"), "left")
        flags.append(F.expr(f"CAST(count_if(`{fk.name}` IS NOT NULL AND _hit{i} IS NULL) "
                            f"AS BIGINT)").alias(f"_o{i}"))
    agg = probe.agg(*flags)
    stacked = ", ".join(f"'foreign_key', '{fk.name}', _o{i}"
                        for i, fk in enumerate(spec.foreign_keys))
    return agg.selectExpr(
        f"stack({len(spec.foreign_keys)}, {stacked}) AS (check, column_name, n_findings)",
        f"'{name}' AS table_name")


def validate_tables(tables: dict[str, DataFrame], model,
                    sizes: dict[str, int] | None = None) -> list[tuple[str, str, str, int]]:
    """Run every declared constraint of ``model`` over the built ``tables``.

    Returns (check, table, column, n_findings) per constraint. All checks of all tables
    form one union, collected once; its size is fixed by the model, not the data.
    """
    frames = []
    # Parent sizes decide broadcasting; each parent is counted once across all checks.
    sizes = dict(sizes or {})
    for t in model.load_order():
        spec = model.tables[t]
        frames.append(_table_findings(tables[t], spec, t))
        orphans = _orphan_findings(tables[t], spec, t, tables, model, sizes)
        if orphans is not None:
            frames.append(orphans)
    rows = union_all(frames).collect()
    return [(r["check"], r["table_name"], r["column_name"], int(r["n_findings"])) for r in rows]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
