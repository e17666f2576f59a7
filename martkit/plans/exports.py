"""Jobs over delimited text exports: column types, and the whole flow from text to model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.plans import sales
from martkit.session import cut_lineage
from martkit.sources.catalog import overwrite_table
from martkit.sources.csv_io import infer_types, read_csv, read_text

EXPORT_NAMESPACE = "exports"


def typed_export(spark: SparkSession, path: str, table: str, root: str) -> DataFrame:
    """Find the column types of a text export, and store its rows as a table with these types.

    Returns (position, column_name, data_type, n_missing) for each column.
    """
    types = cut_lineage(infer_types(read_text(spark, path)))
    found = ", ".join(f"`{r['column_name']}` {r['data_type']}" for r in sorted(types.collect()))
    rows = read_csv(spark, path, schema=StructType.fromDDL(found))
    overwrite_table(rows, EXPORT_NAMESPACE, table, root)
    return types.select(F.col("position").cast("int"), "column_name", "data_type", "n_missing")


def refresh_from_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read, clean, split, load and verify an extract; (check, subject, n) of every step.

    The extract of ``source_dir`` may be text. Check `rows` counts the lines read, the complete
    ones, both parts and the stored tables; the others are the findings of the verification. A
    line with more fields than the header fails the run before any table is replaced.
    """
    findings = sales.refresh_model(spark, source_dir).collect()
    split = sales.prepare_split(spark, source_dir)
    stored = sales.prepare_load(spark, source_dir)
    rows = [("rows", "read", split.raw_rows), ("rows", "clean", split.clean_rows),
            ("rows", "main", split.main_rows), ("rows", "holdout", split.holdout_rows)]
    rows += [("rows", table, n) for table, n in sorted(stored.items())]
    rows += [(r["check"], r["subject"], r["n_findings"]) for r in findings]
    return spark.createDataFrame(rows, "check string, subject string, n bigint")
