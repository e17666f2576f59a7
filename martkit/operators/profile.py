"""Column profiles of a whole table: missing values, distinct values, frequencies, types.

Each profile is one pass: all columns are aggregated together (one ``agg`` with a
column per measure, then ``stack`` to rows), or unpivoted once into (column, value)
pairs and grouped with partial aggregation. No profile runs a job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from martkit.functions.missing import MISSING_TOKENS, is_missing
from martkit.functions.text import value_text
from martkit.operators.ordering import dense_ids


def _stack(agg: DataFrame, labels: list[str], value_cols: list[list[str]],
           names: list[str]) -> DataFrame:
    """Turn one wide row into one row per label."""
    parts = ", ".join(", ".join([f"'{lab}'"] + vals) for lab, vals in zip(labels, value_cols))
    return agg.selectExpr(f"stack({len(labels)}, {parts}) AS ({', '.join(names)})")


def missing_counts(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """(column_name, n_missing): NULL, NaN or missing-token values per column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    agg = df.agg(*[F.count_if(is_missing(c, types[c], tokens)).cast("bigint").alias(f"_m{i}")
                   for i, c in enumerate(df.columns)])
    return _stack(agg, df.columns, [[f"_m{i}"] for i in range(len(df.columns))],
                  ["column_name", "n_missing"])


def token_counts(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """(column_name, token, n) for every text column and token that occurs.

    Each row yields only the (column, token) pairs it holds, so the grouping sees token
    occurrences, not all values.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    hits = [F.when(F.col(f"`{c}`").isin(*tokens),
                   F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("token")))
            for c in text_cols]
    pairs = df.select(F.explode(F.array(*hits)).alias("_p")).where(F.col("_p").isNotNull())
    return (pairs.groupBy("_p.column_name", "_p.token").agg(F.count(F.lit(1)).alias("n"))
            .select("column_name", "token", "n"))


def unpivot_values(df: DataFrame, columns: list[str] | None = None,
                   normalize_zero: bool = True) -> DataFrame:
    """(column_name, value) pairs as text, NULL and NaN dropped.

    Doubles compare numerically (-0.0 and 0.0 are one value) and are written in shortest
    round-trip form.
    """
    cols = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = []
    for c in cols:
        t = types[c]
        v = F.col(f"`{c}`")
        if isinstance(t, (DoubleType, FloatType)):
            keep = v.isNotNull() & ~F.isnan(v)
        else:
            keep = v.isNotNull()
        pairs.append(F.when(keep, F.struct(F.lit(c).alias("column_name"),
                                           value_text(c, t).alias("value"))))
    exploded = df.select(F.explode(F.array(*pairs)).alias("_p"))
    return exploded.where(F.col("_p").isNotNull()).select("_p.column_name", "_p.value")


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, value, n, rank): every non-missing value of every column.

    rank orders a column's values by n descending, then value in binary order.
    """
    counts = unpivot_values(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    return dense_ids(counts, [F.col("n").desc(), F.col("value")], id_col="rank",
                     group_col="column_name")


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, n_distinct): exact distinct non-NULL, non-NaN values per column."""
    cols = columns or df.columns
    counts = (unpivot_values(df, cols).distinct()
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(counts, "column_name", "left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint")
                    .alias("n_distinct")))


def schema_rows(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type) from the frame's schema."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, 1)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000
                           ) -> DataFrame:
    """(column_name, n_distinct_est): HyperLogLog++ estimates, exact for small columns.

    One pass estimates every column; columns estimated under ``exact_below`` distinct
    values are then counted exactly, which is cheap because their groups are few.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for i, c in enumerate(df.columns):
        v = F.col(f"`{c}`")
        if isinstance(types[c], (DoubleType, FloatType)):
            v = F.when(F.isnan(v), F.lit(None)).otherwise(F.when(v == 0, F.lit(0.0)).otherwise(v))
        exprs.append(F.approx_count_distinct(v, rsd).cast("double").alias(f"_d{i}"))
    est = df.agg(*exprs).collect()[0]
    estimates = {c: est[f"_d{i}"] for i, c in enumerate(df.columns)}
    small = [c for c, e in estimates.items() if e < exact_below]
    if small:
        for r in distinct_counts(df, small).collect():
            estimates[r["column_name"]] = float(r["n_distinct"])
    return df.sparkSession.createDataFrame(
        [(c, estimates[c]) for c in df.columns], "column_name string, n_distinct_est double")


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """(measure, n, p..): values of the column within 1/accuracy of each target rank.

    NULL and NaN are left out; ``n`` counts the values used, exactly.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        v = F.when(F.isnan(v), F.lit(None)).otherwise(v)
        aggs += [F.count(v).alias(f"_n{i}"),
                 F.percentile_approx(v, probs, accuracy).alias(f"_q{i}")]
    row = df.agg(*aggs).collect()[0]
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    out = []
    for i, c in enumerate(columns):
        qs = row[f"_q{i}"] or [None] * len(probs)
        out.append(tuple([c, int(row[f"_n{i}"])] + [float(q) if q is not None else None
                                                     for q in qs]))
    schema = "measure string, n bigint, " + ", ".join(f"{n} double" for n in names)
    return df.sparkSession.createDataFrame(out, schema)


def heavy_hitters(df: DataFrame, columns: list[str], report_share: float = 0.0075,
                  tracked: int = 20_000) -> DataFrame:
    """(column_name, value, n_est) for values holding ``report_share`` or more of a column's
    non-NULL rows.

    One pass over all rows keeps a frequent-items summary of ``tracked`` values per column,
    which cannot miss a value with more than a few ``tracked``-ths of the rows. A second
    pass counts the summary's top values exactly, with partial aggregation.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = df.select(*[value_text(c, types[c]).alias(f"_v{i}") for i, c in enumerate(columns)])
    most = int(1.5 / report_share)
    tops = texts.agg(*[F.expr(f"approx_top_k(_v{i}, {most}, {tracked}) "
                              f"FILTER (WHERE _v{i} IS NOT NULL)") for i in range(len(columns))])
    cands = [{"column_name": c, "value": item["item"]}
             for c, top in zip(columns, tops.first()) for item in top or []]
    if not cands:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n_est double")
    cand_df = F.broadcast(df.sparkSession.createDataFrame(
        [(r["column_name"], r["value"]) for r in cands], "column_name string, value string"))
    pairs = unpivot_values(df, columns)
    exact = (pairs.join(cand_df, ["column_name", "value"], "left_semi")
             .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    counts_row = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_c{i}")
                          for i, c in enumerate(columns)])
    non_null = _stack(counts_row, columns, [[f"_c{i}"] for i in range(len(columns))],
                      ["column_name", "t"])
    return (exact.join(F.broadcast(non_null), "column_name")
            .where(F.col("n") >= F.col("t") * F.lit(report_share))
            .select("column_name", "value", F.col("n").cast("double").alias("n_est")))
