"""Appending deliveries of new lines to the stored model, with a check of each one first.

A delivery with a value that doesn't fit the model is refused whole: none of its lines is stored,
and they are kept in a table of their own with what is wrong. The checks read only new lines and the
dimensions' keys. All deliveries of a run are checked, and the accepted ones appended, together: the
number of jobs doesn't grow with the number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.missing import any_missing
from martkit.functions.scalars import standardize_values, truncate_text
from martkit.operators.ordering import first_seen
from martkit.plans import sales
from martkit.plans.clean import NAME_LENGTH, clean_rows
from martkit.plans.feed import append_increment, distinct_changes
from martkit.plans.model import ModelSpec
from martkit.session import cut_lineage, path_exists, read_table
from martkit.sources.catalog import read_stored

_REPORT = ("Batch_ID bigint, n_lines bigint, n_violations bigint, accepted boolean, "
           "orders_added bigint, members_added bigint")


def line_violations(model: ModelSpec) -> Column:
    """The names of a line's columns whose value doesn't fit the model: text that is too long, and
    dates that can't be read. Missing values are not looked for."""
    rules = {}
    for c in model.columns:
        if c.source_column and not c.ref_table:
            if c.data_type == "date":
                value = F.col(c.source_column)
                rules[c.source_column] = value.try_cast("timestamp_ntz").isNull() | ~value.rlike(
                    r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$")
            elif c.max_length:
                rules[c.source_column] = F.char_length(c.source_column) > c.max_length
    return F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad in sorted(rules.items())]),
                    lambda name: name.isNotNull())


def _members_added(spark: SparkSession, model: ModelSpec, namespace: str,
                   lines: DataFrame) -> DataFrame:
    """(Batch_ID, members_added): keys that the dimensions lack, at the delivery of their first
    change."""
    found = None
    for t in model.dimension_tables():
        keys = model.tables[t].key_columns
        firsts = first_seen(lines, [k.source_column for k in keys], "Change_Seq", ["Batch_ID"])
        stored = read_stored(spark, namespace, t).select(
            *[F.col(k.name).alias(f"_k{i}") for i, k in enumerate(keys)])
        same = [F.col(k.source_column) == F.col(f"_k{i}") for i, k in enumerate(keys)]
        new = firsts.join(stored, same, "left_anti").select("Batch_ID")
        found = new if found is None else found.unionByName(new)
    return found.groupBy("Batch_ID").agg(F.count(F.lit(1)).alias("members_added"))


def append_deliveries(spark: SparkSession, source_dir: str, changes: DataFrame) -> DataFrame:
    """Check and append the deliveries of ``changes`` that were not seen yet.

    Returns one row per delivery, earlier ones included: its complete new lines, how many of their
    values don't fit, whether it was accepted, and what it added to the facts and dimensions.
    Giving the same deliveries again adds nothing.
    """
    run = sales.prepare_append(spark, source_dir, "deliveries")
    model = sales.model_spec(spark, source_dir)
    report_path, refused_path = f"{run}/report", f"{run}/refused_lines"
    if path_exists(spark, f"{report_path}/_SUCCESS"):
        seen = spark.read.schema(_REPORT).parquet(report_path).select("Batch_ID")
        changes = changes.join(seen, "Batch_ID", "left_anti")
    changes = cut_lineage(changes)
    columns = sales.raw_lines(spark, source_dir).columns
    aliases = read_table(spark, source_dir, sales.ALIASES)
    inserts = distinct_changes(changes.where("Change_Type = 'insert'")).select(
        "Change_Seq", "Batch_ID", *columns)
    complete = standardize_values(inserts.where(~any_missing(inserts, columns)), "Country", aliases)
    lines = cut_lineage(complete.withColumn("Product_Name",
                                            truncate_text("Product_Name", NAME_LENGTH))
                        .withColumn("violations", line_violations(model)))
    checked = cut_lineage(lines.groupBy("Batch_ID").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.size("violations")).alias("n_violations")))
    faulty = checked.where("n_violations > 0").select("Batch_ID")
    lines.join(faulty, "Batch_ID", "left_semi").write.mode("append").parquet(refused_path)
    accepted = cut_lineage(lines.join(faulty, "Batch_ID", "left_anti").drop("violations"))
    members = cut_lineage(_members_added(spark, model, sales.NAMESPACE, accepted))
    append_increment(spark, model, sales.NAMESPACE,
                     clean_rows(accepted.drop("Batch_ID"), aliases, keep=["Change_Seq"]),
                     f"{run}/loaded_changes")
    fits = F.coalesce("n_violations", F.lit(0)) == 0
    (changes.select("Batch_ID").distinct().join(checked, "Batch_ID", "left")
     .join(members, "Batch_ID", "left")
     .select("Batch_ID", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
             F.coalesce("n_violations", F.lit(0)).cast("bigint").alias("n_violations"),
             fits.alias("accepted"),
             F.when(fits, F.coalesce("n_lines", F.lit(0))).otherwise(0).cast("bigint")
             .alias("orders_added"),
             F.coalesce("members_added", F.lit(0)).cast("bigint").alias("members_added"))
     .write.mode("append").parquet(report_path))
    return spark.read.schema(_REPORT).parquet(report_path)
