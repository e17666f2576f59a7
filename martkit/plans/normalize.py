"""Normalise a wide table into dimension and fact tables described by a ``ModelSpec``.

Dimension rows are one per distinct natural key; a key's first row (smallest order
column) sets its other attributes and its position in the id sequence, and later
conflicting rows are ignored. Fact rows are one per input row, numbered in order, with
foreign keys resolved exactly; a key missing from its dimension gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import NARROW_MAX_ROWS, join_dimension
from martkit.operators.ordering import dense_ids, first_seen, ids_by_key
from martkit.plans.model import ModelSpec, TableSpec

ORDER_COL = "Row_ID"


def _ref_key(model: ModelSpec, fk) -> list[tuple[str, str]]:
    """(wide column, referenced table column) pairs that resolve foreign key ``fk``."""
    parent = model.tables[fk.ref_table]
    if fk.source_column:
        keys = parent.key_columns
        if len(keys) != 1:
            raise ValueError(f"{fk.table}.{fk.name}: one source column for a composite key")
        return [(fk.source_column, keys[0].name)]
    return [(k.source_column, k.name) for k in parent.key_columns]


def build_dimension(wide: DataFrame, model: ModelSpec, table: str,
                    parents: dict[str, DataFrame], order_col: str = ORDER_COL,
                    with_first_row: bool = False) -> DataFrame:
    """One row per distinct natural key of ``table``, ids 1..n by first appearance.

    Rows with a NULL key part are skipped (key attributes are NOT NULL). Foreign keys come
    from the key's first row, resolved in the already built ``parents``.
    """
    spec = model.tables[table]
    key_src = [c.source_column for c in spec.key_columns]
    fks = spec.foreign_keys
    carry = sorted({c for fk in fks for c, _ in _ref_key(model, fk)} - set(key_src))
    rows = wide.where(_all_not_null(key_src))
    staged = first_seen(rows, key_src, order_col=order_col, carry=carry or None)
    for fk in fks:
        staged = join_dimension(staged, parents[fk.ref_table], _ref_key(model, fk),
                                {fk.name: model.tables[fk.ref_table].primary_key.name})
    numbered = dense_ids(staged, ["first_row_id"], id_col="_id")
    return _typed(numbered, spec, extra=["first_row_id"] if with_first_row else [])


def _all_not_null(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _typed(df: DataFrame, spec: TableSpec, extra: list[str] = ()) -> DataFrame:
    """Columns of ``spec`` in position order and declared types.

    The primary key comes from ``_id``, foreign keys from columns already named after
    them, other columns from their wide-table source column.
    """
    out = []
    for c in spec.columns:
        src = "_id" if c.primary_key else c.name if c.ref_table else c.source_column
        out.append(f"CAST(`{src}` AS {c.data_type}) AS `{c.name}`")
    return df.selectExpr(*out, *[f"`{e}`" for e in extra])


def build_facts(wide: DataFrame, model: ModelSpec, table: str,
                dims: dict[str, DataFrame], order_col: str = ORDER_COL,
                keep: list[str] = (), max_broadcast_rows: int = NARROW_MAX_ROWS) -> DataFrame:
    """One fact per input row, repeats included, ids 1..n in the order of the unique
    ``order_col``."""
    spec = model.tables[table]
    needed = [order_col] + [c.source_column for c in spec.attributes]
    needed += [src for fk in spec.foreign_keys for src, _ in _ref_key(model, fk)]
    needed += list(keep)
    staged = wide.select(*dict.fromkeys(needed))
    sizes = {fk.ref_table: dims[fk.ref_table].count() for fk in spec.foreign_keys}
    # Rows that move once anyway can take the only large dimension's key along. With several large
    # ones, only keys go to the dimensions, and the rows move once to meet what was found there.
    several = sum(n > max_broadcast_rows for n in sizes.values()) > 1
    # Small dimensions first: their ids take the place of text before large ones move the rows.
    for fk in sorted(spec.foreign_keys, key=lambda fk: sizes[fk.ref_table]):
        staged = join_dimension(staged, dims[fk.ref_table], _ref_key(model, fk),
                                {fk.name: model.tables[fk.ref_table].primary_key.name},
                                max_broadcast_rows=max_broadcast_rows, keys_from=wide,
                                row_key=order_col if several else None, spread_by=order_col)
    kept = [order_col] + [c.source_column for c in spec.attributes]
    kept += [fk.name for fk in spec.foreign_keys] + list(keep)
    numbered = ids_by_key(staged.select(*dict.fromkeys(kept)), order_col, "_id", keys_from=wide)
    return _typed(numbered, spec, extra=list(keep))


def is_lookup(spec: TableSpec) -> bool:
    """A two-column dimension: id plus one natural-key value, no foreign keys."""
    return len(spec.key_columns) == 1 and len(spec.columns) == 2 and not spec.foreign_keys


def build_lookup_dimensions(wide: DataFrame, model: ModelSpec, tables: list[str],
                            order_col: str = ORDER_COL) -> dict[str, DataFrame]:
    """Several (id, value) dimensions from one pass over ``wide``.

    The source columns are unpivoted into (table, value) pairs, grouped once, and numbered
    per table by first appearance in a single ordering job.
    """
    if not tables:
        return {}
    pairs = ", ".join(f"'{t}', `{model.tables[t].key_columns[0].source_column}`"
                      for t in tables)
    stacked = wide.selectExpr(order_col, f"stack({len(tables)}, {pairs}) AS (_table, _value)")
    firsts = (stacked.where(F.col("_value").isNotNull())
              .groupBy("_table", "_value").agg(F.min(order_col).alias("first_row_id")))
    numbered = dense_ids(firsts, ["first_row_id"], id_col="_id", group_col="_table")
    out = {}
    for t in tables:
        spec = model.tables[t]
        key = spec.key_columns[0]
        out[t] = (numbered.where(F.col("_table") == t)
                  .select(F.col("_id").cast(spec.primary_key.spark_type).alias(spec.primary_key.name),
                          F.col("_value").cast(key.spark_type).alias(key.name)))
    return out


def needed_tables(model: ModelSpec, only: list[str]) -> list[str]:
    """``only`` plus every table they reference, directly or not, in load order."""
    need, todo = set(), list(only)
    while todo:
        t = todo.pop()
        if t in need:
            continue
        need.add(t)
        todo += [fk.ref_table for fk in model.tables[t].foreign_keys]
    return [t for t in model.load_order() if t in need]


def build_model(wide: DataFrame, model: ModelSpec, order_col: str = ORDER_COL,
                parallel: bool = True, only: list[str] | None = None) -> dict[str, DataFrame]:
    """All tables of the model (or those in ``only`` and their parents), parents first.

    Lookup dimensions are built together in one pass. Tables whose parents are all built
    are submitted concurrently, so their small jobs share the cluster instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    built: dict[str, DataFrame] = {}
    wanted = needed_tables(model, only) if only else model.load_order()
    lookups = [t for t in wanted if is_lookup(model.tables[t])]
    pending = [t for t in wanted if t not in lookups]

    def make(t: str) -> DataFrame:
        if model.tables[t].is_fact:
            return build_facts(wide, model, t, built, order_col)
        return build_dimension(wide, model, t, built, order_col)

    with ThreadPoolExecutor(max_workers=4 if parallel else 1) as pool:
        first_wave = {"__lookups__": pool.submit(build_lookup_dimensions, wide, model,
                                                 lookups, order_col)}
        while pending or first_wave:
            ready = [t for t in pending
                     if all(fk.ref_table in built for fk in model.tables[t].foreign_keys)]
            futures = dict(first_wave)
            futures.update({t: pool.submit(make, t) for t in ready})
            pending = [t for t in pending if t not in ready]
            first_wave = {}
            for name, fut in futures.items():
                res = fut.result()
                if name == "__lookups__":
                    built.update(res)
                else:
                    built[name] = res
            if pending and not ready and not futures:
                raise ValueError(f"unresolvable references among {pending}")
    return {t: built[t] for t in wanted}
