"""Storage jobs: recreate the model's tables, round trips through tables and text.

These exercise the sinks and sources the load uses: the catalog (tables stored as
Parquet at known locations) and delimited text exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import sales
from martkit.session import dataset_dir
from martkit.sources.catalog import (catalog_reflect, overwrite_table, read_stored,
                                     schema_recreate, stored_row_counts)
from martkit.sources.csv_io import read_csv, write_csv

SCRATCH_NAMESPACE = "sales_model_scratch"
COPY_NAMESPACE = "sales_model_copy"


def schema_recreate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop and recreate the model's tables empty; the catalog's view afterwards."""
    model = sales.model_spec(spark, source_dir)
    schema_recreate(spark, model, SCRATCH_NAMESPACE,
                    dataset_dir(spark, source_dir, "empty_model"), empty=True)
    cols = catalog_reflect(spark, SCRATCH_NAMESPACE)
    counts = stored_row_counts(spark, SCRATCH_NAMESPACE, model.load_order())
    return (cols.join(counts, "table_name", "left")
            .select("table_name", "column_name", "position", "data_type", "n_rows"))


def table_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table written as a catalog table (overwrite) and read back from storage."""
    facts = sales.build_order_facts(spark, source_dir)
    overwrite_table(facts, COPY_NAMESPACE, "orders_copy",
                    dataset_dir(spark, source_dir, "table_round_trip"))
    return read_stored(spark, COPY_NAMESPACE, "orders_copy")


def catalog_reflect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables and columns of the loaded model's namespace, as stored."""
    sales.prepare_load(spark, source_dir)
    return catalog_reflect(spark, sales.NAMESPACE)


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main part written as delimited text (replacing earlier output) and read back."""
    main = sales.main_part(spark, source_dir)
    path = dataset_dir(spark, source_dir, "csv_round_trip")
    write_csv(main, path)
    return read_csv(spark, path, schema=main.schema)
