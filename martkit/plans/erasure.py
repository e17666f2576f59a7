"""Erasing a customer who asks for it from stored files and tables.

Every spelling of the name gets a neutral name of its own, the same in all places, so that lines,
ids, sums and the order of first lines stay as they are. New versions are written and compared in
size with the old ones, readers are switched to them, and only then the old versions go.

A job removes only what it wrote itself. So ``erase_customer`` cleans and loads the extract into a
folder of its own and erases the name there; that folder then takes the place of earlier ones, which
their owner deletes, like the raw extract and files in the checkpoint folder.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.joins import join_dimension
from martkit.plans import sales
from martkit.plans.clean import SplitResult, read_main, read_parts, write_split, write_text_parts
from martkit.plans.load import table_folders, write_load
from martkit.plans.model import ModelSpec
from martkit.session import cut_lineage, dataset_dir, read_table
from martkit.sources.catalog import table_path
from martkit.sources.run_folder import RunFolder
from martkit.sources.snapshots import latest_snapshot, publish

NAME, NOTE = "Customer_Name", "Order_Note"
ERASED = "erased"


def _folded(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def neutral_names(rows: DataFrame, customer: str, name_col: str = NAME) -> DataFrame:
    """(old_name, new_name) for each spelling of ``customer``: equal but for case and outer white
    space. Spellings are numbered in binary order; one name has few, so one task numbers them."""
    spellings = (rows.where(_folded(F.col(name_col)) == _folded(F.lit(customer)))
                 .select(F.col(name_col).alias("old_name")).distinct())
    number = F.row_number().over(Window.orderBy("old_name")).cast("string")
    return spellings.withColumn("new_name", F.concat(F.lit(f"{ERASED} "), number))


def with_neutral_names(rows: DataFrame, names: DataFrame, name_col: str,
                       note_col: str | None = None) -> DataFrame:
    """``rows`` with old names replaced and the notes of these rows blanked out."""
    found = join_dimension(rows, names, [(name_col, "old_name")], {"_new_name": "new_name"})
    hit = F.col("_new_name").isNotNull()
    return found.select(*[
        F.coalesce("_new_name", name_col).alias(c) if c == name_col
        else F.when(hit, ERASED).otherwise(F.col(c)).alias(c) if c == note_col
        else F.col(c) for c in rows.columns])


def _replace(spark: SparkSession, old_path: str, new_path: str, names: DataFrame, name_col: str,
             note_col: str | None = None) -> None:
    """Write a stored table without the old names; fail if rows were lost or added."""
    old = spark.read.parquet(old_path)
    with_neutral_names(old, names, name_col, note_col).write.parquet(new_path)
    if old.count() != spark.read.parquet(new_path).count():
        raise RuntimeError(f"{new_path} does not have the rows of {old_path}")


def erase_stored(spark: SparkSession, own: RunFolder, split: SplitResult, model: ModelSpec,
                 columns: list[str], customer: str) -> tuple[SplitResult, DataFrame]:
    """Erase ``customer`` from the split and the published model in ``own``.

    Returns the new split and (place, new_name, n_rows) of the rows that hold a neutral name.
    """
    names = cut_lineage(neutral_names(spark.read.parquet(split.parts_path), customer))
    old_files = split.parts_path.rsplit("/", 1)[0]
    files = f"{own.path}/{ERASED}-files"
    erased = dataclasses.replace(split, parts_path=f"{files}/parts", main_csv=f"{files}/main",
                                 holdout_csv=f"{files}/holdout")
    _replace(spark, split.parts_path, erased.parts_path, names, NAME, NOTE)
    write_text_parts(spark, erased, columns)

    seen = latest_snapshot(spark, own.path)
    table, key = next((t, c.name) for t in model.dimension_tables()
                      for c in model.tables[t].key_columns if c.source_column == NAME)
    old_table = seen.folders[table][0]
    new_table = table_path(f"{own.path}/{ERASED}-model", table)
    _replace(spark, old_table, new_table, names, key)
    publish(spark, own.path, {**seen.folders, table: {0: new_table}}, note=ERASED)

    place = F.when(F.col("in_holdout"), "holdout").otherwise("main")
    held = (read_parts(spark, erased, columns).groupBy(place.alias("place"), F.col(NAME).alias("new_name"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
    members = (spark.read.parquet(new_table).groupBy(F.lit(table).alias("place"),
                                                     F.col(key).alias("new_name"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    report = cut_lineage(held.unionByName(members).join(names.select("new_name"), "new_name",
                                                        "left_semi"))
    for old in (old_files, old_table):
        own.remove(own.name_of(old))
    return erased, report.select("place", "new_name", "n_rows")


def erase_customer(spark: SparkSession, source_dir: str,
                   customer: str = "Brenmoor Holdings") -> DataFrame:
    """Clean, split and load the extract, then erase a customer from all that was stored.

    (place, new_name, n_rows): where the neutral names are now, in how many rows.
    """
    own = RunFolder(spark, dataset_dir(spark, source_dir, "erased"))
    raw, model = sales.raw_lines(spark, source_dir), sales.model_spec(spark, source_dir)
    split = write_split(spark, raw, read_table(spark, source_dir, sales.ALIASES), own.path)
    write_text_parts(spark, split, raw.columns)
    version = write_load(spark, read_main(spark, split, raw.columns), model, own.path)
    publish(spark, own.path, table_folders(model, version))
    return erase_stored(spark, own, split, model, raw.columns, customer)[1]


# ---- reference SQL (DuckDB dialect) --------------------------------------------------

# Rows of each place that hold a spelling of the customer, by the spelling's neutral name.
ERASED_ROWS_SQL = f"""
WITH {sales.MODEL_TABLES_SQL},
spellings AS (
  SELECT name, 'erased ' || row_number() OVER (ORDER BY name) AS new_name
  FROM (SELECT DISTINCT Customer_Name AS name FROM split_rows
        WHERE lower(trim(Customer_Name)) = 'brenmoor holdings'))
SELECT CASE WHEN in_holdout THEN 'holdout' ELSE 'main' END AS place, new_name, count(*) AS n_rows
FROM split_rows JOIN spellings ON Customer_Name = name GROUP BY ALL
UNION ALL
SELECT 'customer', new_name, count(*) FROM customer_dim JOIN spellings ON customer_name = name
GROUP BY ALL"""
