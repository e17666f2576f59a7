"""A profile of the extract that is kept current as deliveries arrive.

Each delivery is read once and leaves a small summary of every column: counts, a sketch of its
distinct values and, for numbers, a sketch of their ranks. Summaries add up, so the profile after
any delivery comes from the stored summaries alone, and older rows are never read again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from martkit.functions.missing import is_missing
from martkit.plans import sales
from martkit.plans.feed import distinct_changes, feed, line_columns
from martkit.session import dataset_dir, path_exists

# Sizes of the sketches: distinct values are off by 0.8% (standard error) with 2^14 registers,
# ranks by about 0.2% of the rows with a k of 2,000.
LOG_REGISTERS = 14
RANK_K = 2_000

_SUMMARY = ("delivered date, column_name string, n_rows bigint, n_missing bigint, "
            "values_seen binary, ranks binary, run int")


def column_summaries(rows: DataFrame, columns: list[str], by: str | None = None) -> DataFrame:
    """One mergeable summary for each column, and each value of ``by`` if given.

    All columns are summarised in one pass with partial aggregation.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    summaries = []
    for c in columns:
        missing = is_missing(c, types[c])
        number = isinstance(types[c], DoubleType)
        value = F.when(~missing, F.col(c))
        # Zero has two signs but is one value.
        exact = F.when(value == 0, F.lit("0")).otherwise(value.cast("string")) if number else value
        ranks = F.kll_sketch_agg_double(value, RANK_K) if number else F.lit(None).cast("binary")
        summaries.append(F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
            F.count_if(missing).alias("n_missing"),
            F.hll_sketch_agg(exact, LOG_REGISTERS).alias("values_seen"), ranks.alias("ranks")))
    keys = [by] if by else []
    return (rows.groupBy(*keys).agg(F.array(*summaries).alias("_s"))
            .select(*keys, F.inline("_s")))


def running_profiles(summaries: DataFrame) -> DataFrame:
    """The profile of all rows up to each delivery, from one summary per delivery and column.

    Deliveries are numbered from 0 by ``delivered``, NULL first. One task holds the summaries of a
    column, whose number is that of deliveries.
    """
    so_far = Window.partitionBy("column_name").orderBy("delivered")
    ranks = F.col("_ranks")
    return (summaries.select(
        (F.row_number().over(so_far) - 1).alias("delivery_no"), "column_name",
        F.sum("n_rows").over(so_far).alias("n_rows"),
        F.sum("n_missing").over(so_far).alias("n_missing"),
        F.hll_union_agg("values_seen").over(so_far).alias("_values"),
        F.kll_merge_agg_double("ranks").over(so_far).alias("_ranks"))
        .select("delivery_no", "column_name", "n_rows", "n_missing",
                F.hll_sketch_estimate("_values").cast("double").alias("n_distinct_est"),
                F.when(F.kll_sketch_get_n_double(ranks) > 0,
                       F.kll_sketch_get_quantile_double(ranks, F.lit(0.5))).alias("median_est")))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of each delivery and column."""
    newest = Window.partitionBy("delivered")
    return (spark.read.schema(_SUMMARY).parquet(path)
            .withColumn("_newest", F.max("run").over(newest)).where("run = _newest")
            .drop("_newest", "run"))


def profile_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each column's profile after the extract and after every day's delivery of the change feed.

    A day's delivery holds its inserts and updates. Only days that have no summary yet are read,
    and the newest one that has, since it may have grown. A new extract starts a new profile.
    """
    columns = line_columns(spark, source_dir)
    stamp = hashlib.sha1(sales.source_stamp(spark, source_dir).encode()).hexdigest()[:12]
    path = f"{dataset_dir(spark, source_dir, 'delivery_profiles')}/{stamp}"
    changes = (feed(spark, source_dir).where("Change_Type IN ('insert', 'update')")
               .withColumn("delivered", F.to_date("Arrived_At")))
    run = 0
    if path_exists(spark, f"{path}/_SUCCESS"):
        last_run, last_day = spark.read.schema(_SUMMARY).parquet(path).agg(
            F.max("run"), F.max("delivered")).first()
        run = last_run + 1
        if last_day:
            changes = changes.where(F.col("Arrived_At") >= F.lit(last_day))
    else:
        first = column_summaries(sales.raw_lines(spark, source_dir), columns)
        (first.select(F.lit(None).cast("date").alias("delivered"), "*", F.lit(run).alias("run"))
         .write.parquet(path))
    found = column_summaries(distinct_changes(changes), columns, by="delivered")
    found.withColumn("run", F.lit(run)).write.mode("append").parquet(path)
    return running_profiles(_stored(spark, path))
