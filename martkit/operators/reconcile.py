"""Rebuild the wide table from a stored model and compare it with its source.

The rebuild walks foreign keys from the fact outward; a wide column is read from the
nearest table that holds it, so the fact's own category wins over the product's. The
comparison pairs rows by an explicit key, never by sort position, so one missing row
does not shift every later row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from martkit.operators.joins import NARROW_MAX_ROWS, join_dimension
from martkit.operators.key_filter import split_by_keys
from martkit.plans.model import ModelSpec
from martkit.session import store_rows

RTOL = 1e-4
ATOL = 1e-4


def rebuild_wide(tables: dict[str, DataFrame], model: ModelSpec, fact: str,
                 max_broadcast_rows: int = NARROW_MAX_ROWS) -> DataFrame:
    """Fact id plus every wide column the model stores, through inner joins only.

    A fact whose foreign keys (or its dimensions' foreign keys used on the way) find no
    row is dropped, as an inner join drops it.
    """
    spec = model.tables[fact]
    cols: dict[str, str] = {}  # wide column -> column of `staged`
    facts = tables[fact].select(*[F.col(c.name).alias(f"f__{c.name}") for c in spec.columns])
    staged = facts
    for c in spec.attributes:
        cols[c.source_column] = f"f__{c.name}"
    frontier = [(fk, "f__" + fk.name) for fk in spec.foreign_keys]
    depth_seen = set()
    while frontier:
        next_frontier = []
        # Columns reachable at this depth, claimed before going deeper.
        for fk, fk_col in frontier:
            parent = model.tables[fk.ref_table]
            wanted = [c for c in parent.columns
                      if not c.primary_key and not c.ref_table and c.source_column
                      and c.source_column not in cols]
            deeper = [p for p in parent.foreign_keys
                      if p.source_column is None or p.source_column not in cols]
            if fk.ref_table in depth_seen and not wanted:
                continue
            if not wanted and not deeper:
                continue
            prefix = f"{fk.ref_table}__"
            take = {prefix + c.name: c.name for c in wanted}
            take.update({prefix + p.name: p.name for p in deeper})
            take[prefix + "_present"] = parent.primary_key.name
            staged = join_dimension(staged, tables[fk.ref_table],
                                    [(fk_col, parent.primary_key.name)], take, how="inner",
                                    max_broadcast_rows=max_broadcast_rows,
                                    keys_from=facts, spread_by=f"f__{spec.primary_key.name}")
            for c in wanted:
                cols[c.source_column] = prefix + c.name
            next_frontier += [(p, prefix + p.name) for p in deeper]
            depth_seen.add(fk.ref_table)
        frontier = [(p, c) for p, c in next_frontier
                    if p.source_column is None or p.source_column not in cols]
    fk_sources = {fk.source_column for fk in spec.foreign_keys if fk.source_column}
    missing = [s for s in fk_sources if s not in cols]
    if missing:
        raise ValueError(f"wide columns {missing} are not reachable from {fact}")
    return staged.select(F.col(f"f__{spec.primary_key.name}").alias("id"),
                         *[F.col(v).alias(k) for k, v in sorted(cols.items())])


def numbers_match(a: Column, b: Column, rtol: float = RTOL, atol: float = ATOL) -> Column:
    """|a - b| <= max(rtol * max(|a|, |b|), atol); NULL matches only NULL."""
    close = F.abs(a - b) <= F.greatest(F.lit(rtol) * F.greatest(F.abs(a), F.abs(b)), F.lit(atol))
    return F.when(a.isNull() | b.isNull(), a.isNull() & b.isNull()).otherwise(close)


def _hashed_values(df: DataFrame, infinite: float, columns: list[str]) -> dict[str, Column]:
    """Columns as they are compared: text as it is and numbers as doubles. An infinite number matches
    no other, so each side has its own mark for it, ``infinite``."""
    return {c: F.when(F.abs(F.col(c).cast("double")) == float("inf"), infinite)
            .otherwise(F.col(c).cast("double"))
            if isinstance(df.schema[c].dataType, NumericType) else F.col(c) for c in columns}


def _digests(df: DataFrame, key: str, values: dict[str, Column]) -> dict[str, tuple]:
    """Two sums for each value, over hashes of the key with it, and for '' those of the key alone.

    Equal sums mean equal values for every key. They add up over tasks, so no row is moved. Each
    sums up a signed half of the hash, which stays far from overflow for any number of rows.
    """
    hashes = {"": F.xxhash64(F.col(key).cast("bigint"))}
    for name, v in values.items():
        hashes[name] = F.xxhash64(F.col(key).cast("bigint"), v.isNull().cast("int"), v)
    sums = [F.sum(part) for h in hashes.values()
            for part in (F.shiftright(h, 32), F.shiftright(F.shiftleft(h, 32), 32))]
    found = df.agg(F.count(key), *sums).first()
    return {name: (found[0], found[2 * i + 1], found[2 * i + 2]) for i, name in enumerate(hashes)}


def columns_to_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    columns: list[str], right_part: DataFrame | None = None
                    ) -> tuple[bool, list[str], int, int]:
    """(whether both sides have the same keys, columns that may differ, rows left, rows right).

    Columns whose digests are equal have the same values on both sides and need no join of rows.
    ``right_part`` may hold some columns of ``right``
    for the same keys, or for more of them. If the keys are the same, these columns are read there,
    and the joins from which ``right`` is made don't carry them.
    """
    l = _digests(left, left_key, _hashed_values(left, 1.0, columns))
    there = [c for c in columns if right_part is not None and c in right_part.columns]
    r = _digests(right, right_key, _hashed_values(right, 2.0, [c for c in columns if c not in there]))
    if there:
        part = _digests(right_part, right_key, _hashed_values(right_part, 2.0, there))
        if part[""] != r[""]:
            part = _digests(right, right_key, _hashed_values(right, 2.0, there))
        r |= part

    def alike(c: str) -> bool:
        kinds = [df.schema[c].dataType for df in (left, right)]
        return kinds[0] == kinds[1] or all(isinstance(k, NumericType) for k in kinds)

    return l[""] == r[""], [c for c in columns if l[c] != r[c] or not alike(c)], l[""][0], r[""][0]


def _compared(left: DataFrame, right: DataFrame, columns: list[str], rtol: float,
              atol: float) -> list[Column]:
    """A struct (column_name, left_value, right_value, differs) for each column of joined
    rows, whose sides are named l__ and r__ before the column's name."""
    cells = []
    for c in columns:
        lc, rc = F.col(f"l__{c}"), F.col(f"r__{c}")
        numeric = (isinstance(left.schema[c].dataType, NumericType)
                   and isinstance(right.schema[c].dataType, NumericType))
        same = (numbers_match(lc.cast("double"), rc.cast("double"), rtol, atol) if numeric
                else lc.eqNullSafe(rc))
        cells.append(F.struct(F.lit(c).alias("column_name"),
                              lc.cast("string").alias("left_value"),
                              rc.cast("string").alias("right_value"),
                              (~same).alias("differs")))
    return cells


def _rows_of_differing_keys(left: DataFrame, right: DataFrame, keys: list[str],
                            columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides without the rows of keys for which they hold the same rows.

    Only two hashes of each row are moved: those of the left add up to a key's sum, those of the
    right are taken from it, and what remains is 0 where both are the same.
    """
    group = F.xxhash64(*[F.col(c).isNull() for c in keys], *[F.col(c) for c in keys])
    signed = []
    for df, sign in ((left, 1), (right, -1)):
        values = _hashed_values(df, float(sign), columns).values()
        row = F.xxhash64(*[v.isNull() for v in values], *values)
        signed.append(df.select(group.alias("_group"), F.lit(sign).alias("_n"),
                                (F.shiftright(row, 32) * sign).alias("_high"),
                                (F.shiftright(F.shiftleft(row, 32), 32) * sign).alias("_low")))
    differing = store_rows(signed[0].unionByName(signed[1]).groupBy("_group")
                           .agg(*[F.sum(c).alias(c) for c in ("_n", "_high", "_low")])
                           .where("_n <> 0 OR _high <> 0 OR _low <> 0").select("_group"))
    return tuple(split_by_keys(df.withColumn("_group", group), differing, "_group")[0]
                 .drop("_group") for df in (left, right))


def _paired_by_rank(left: DataFrame, right: DataFrame, keys: list[str],
                    columns: list[str]) -> DataFrame:
    """Rows of both sides with equal ``keys`` and the same rank (`pair_no`) in the order of ``columns``.

    Columns are named l__ and r__ before their name; `_l` and `_r` say which sides have a row. Rows
    of both sides move together, once, by their keys. A row with a NULL key has no partner.
    """
    values = {mark: F.struct(*[F.col(c) for c in columns]) for mark in ("l", "r")}
    types = {mark: df.select(values[mark].alias("v")).schema["v"].dataType
             for mark, df in (("l", left), ("r", right))}
    sides = [df.select(*keys, *[(values[m] if m == mark else F.lit(None).cast(types[m])).alias(m)
                                for m in ("l", "r")])
             for mark, df in (("l", left), ("r", right))]
    on_left = F.col("l").isNotNull()
    rank = F.row_number().over(Window.partitionBy(*keys, on_left).orderBy("l", "r")).cast("bigint")
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    ranked = (sides[0].unionByName(sides[1]).repartition(*keys)
              .select(*keys, "l", "r", rank.alias("pair_no"), F.when(no_key, on_left).alias("_apart")))
    return (ranked.groupBy(*keys, "pair_no", "_apart")
            .agg(*[F.first(m, ignorenulls=True).alias(m) for m in ("l", "r")])
            .select(*keys, "pair_no", on_left.alias("_l"), F.col("r").isNotNull().alias("_r"),
                    *[F.col(f"{m}.`{c}`").alias(f"{m}__{c}") for m in ("l", "r") for c in columns]))


def differing_by_content(left: DataFrame, right: DataFrame, keys: list[str],
                         columns: list[str], rtol: float = RTOL, atol: float = ATOL) -> DataFrame:
    """One row per differing cell of two tables that share no row id.

    Rows pair when their ``keys`` are equal and they have the same rank (`pair_no`) among the
    rows of their side with these keys, in the order of ``columns``. A row without a partner
    gives one row with column_name 'left only' or 'right only'. Only keys whose rows are not the
    same on both sides are compared row by row. The rows of one key are ranked in one task, so the keys should nearly identify a row.
    """
    right = store_rows(right.select(*keys, *columns))
    left, right = _rows_of_differing_keys(left, right, keys, columns)
    pair = [*keys, "pair_no"]
    joined = _paired_by_rank(left, right, keys, columns)
    none = F.lit(None).cast("string")
    alone = F.struct(F.when(F.col("_l"), "left only").otherwise("right only").alias("column_name"),
                     none.alias("left_value"), none.alias("right_value"),
                     F.lit(True).alias("differs"))
    cells = F.array(*_compared(left, right, columns, rtol, atol))
    return (joined.select(*pair, F.explode(
        F.when(F.col("_l") & F.col("_r"), cells).otherwise(F.array(alone))).alias("cell"))
        .where("cell.differs")
        .select(*pair, "cell.column_name", "cell.left_value", "cell.right_value"))


def differing_cells(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    columns: list[str], report_key: str, rtol: float = RTOL,
                    atol: float = ATOL, right_part: DataFrame | None = None) -> DataFrame:
    """One row per differing cell of rows paired on ``left_key`` = ``right_key``.

    Columns align by name. Numbers compare within tolerance (storage types ignored), all
    else exactly, NULL only with NULL. A left row without a partner gives one row with
    column_name '*'. Output: ``report_key``, column_name, left_value, right_value. Only columns that
    differ somewhere, by their digests, are joined; for ``right_part`` see ``columns_to_join``.
    """
    differing = columns_to_join(left, right, left_key, right_key, columns, right_part)[1]
    columns = differing or columns[:1]
    lsel = left.select(F.col(left_key).alias("_key"), F.col(report_key).alias("_report"),
                       *[F.col(c).alias(f"l__{c}") for c in columns])
    rsel = right.select(F.col(right_key).alias("_rkey"), F.lit(True).alias("_present"),
                        *[F.col(c).alias(f"r__{c}") for c in columns])
    joined = lsel.join(rsel, F.col("_key") == F.col("_rkey"), "left")
    cells = _compared(left, right, columns, rtol, atol)
    unmatched = F.struct(F.lit("*").alias("column_name"), F.lit(None).cast("string").alias(
        "left_value"), F.lit(None).cast("string").alias("right_value"),
        F.lit(True).alias("differs"))
    exploded = joined.select(
        F.col("_report").alias(report_key),
        F.explode(F.when(F.col("_present").isNull(), F.array(unmatched))
                  .otherwise(F.array(*cells))).alias("cell"))
    return (exploded.where("cell.differs")
            .select(report_key, "cell.column_name", "cell.left_value", "cell.right_value"))


def count_differences(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                      columns: list[str], rtol: float = RTOL, atol: float = ATOL,
                      right_part: DataFrame | None = None
                      ) -> tuple[int, int, int, dict[str, int]]:
    """(left rows, right rows, left rows without a partner, differing cells by column) for rows
    paired on ``left_key`` = ``right_key``; cells compare as in ``differing_cells``."""
    none = dict.fromkeys(columns, 0)
    same_keys, columns, n_left, n_right = columns_to_join(left, right, left_key, right_key, columns,
                                                          right_part)
    if same_keys and not columns:
        return n_left, n_right, 0, none
    lsel = left.select(F.col(left_key).alias("_lkey"), *[F.col(c).alias(f"l__{c}") for c in columns])
    rsel = right.select(F.col(right_key).alias("_rkey"),
                        *[F.col(c).alias(f"r__{c}") for c in columns])
    joined = lsel.join(rsel, F.col("_lkey") == F.col("_rkey"), "full_outer")
    paired = F.col("_lkey").isNotNull() & F.col("_rkey").isNotNull()
    cells = _compared(left, right, columns, rtol, atol)
    found = joined.agg(F.count("_lkey"), F.count("_rkey"),
                       F.count_if(F.col("_rkey").isNull()),
                       *[F.count_if(paired & cell["differs"]) for cell in cells]).first()
    return found[0], found[1], found[2], none | dict(zip(columns, found[3:]))


def compare_names(expected: DataFrame, actual: DataFrame, on: list[str]) -> DataFrame:
    """Full outer comparison of two name lists: status 'ok', 'missing' or 'extra'."""
    e = expected.select(*on).distinct().withColumn("_e", F.lit(True))
    a = actual.select(*on).distinct().withColumn("_a", F.lit(True))
    j = e.join(a, on, "full_outer")
    return j.select(*on, F.when(F.col("_e") & F.col("_a"), "ok")
                    .when(F.col("_e"), "missing").otherwise("extra").alias("status"))
