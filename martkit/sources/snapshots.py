"""Versions of a model's tables, switched as a whole.

A snapshot lists, for each table, the folders that hold its rows. Publishing one adds a single
small file to the snapshot table; readers take the latest, so they see all tables of one snapshot
or all of another, never a mix. A new snapshot may list folders of earlier ones, so that a change
writes only the parts it touches, and an earlier snapshot stays readable and can be published
again. Jobs that publish write new folders and leave listed ones as they are.

The list has one row for each folder, a number that depends on how large parts are, not on rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.session import path_exists

_SCHEMA = "snapshot bigint, note string, table_name string, part bigint, path string"


@dataclass(frozen=True)
class Snapshot:
    """The folders of each table by part number, and a note on what made them."""

    number: int
    note: str
    folders: dict[str, dict[int, str]]


def latest_snapshot(spark: SparkSession, root: str) -> Snapshot | None:
    """The published snapshot of ``root``, or None before the first one."""
    path = f"{root.rstrip('/')}/snapshots"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    stored = spark.read.schema(_SCHEMA).parquet(path)
    number = stored.agg(F.max("snapshot")).first()[0]
    rows = stored.where(F.col("snapshot") == number).collect()
    folders: dict[str, dict[int, str]] = {}
    for r in rows:
        folders.setdefault(r["table_name"], {})[r["part"]] = r["path"]
    return Snapshot(number, rows[0]["note"], folders)


def publish(spark: SparkSession, root: str, folders: dict[str, dict[int, str]],
            note: str = "") -> Snapshot:
    """Make ``folders`` what readers of ``root`` see from now on."""
    before = latest_snapshot(spark, root)
    number = before.number + 1 if before else 1
    rows = [(number, note, table, part, path) for table, parts in folders.items()
            for part, path in parts.items()]
    # One file, which the writer puts in place in one step when it is complete.
    (spark.createDataFrame(rows, _SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root.rstrip('/')}/snapshots"))
    return Snapshot(number, note, folders)


def read_snapshot_table(spark: SparkSession, snapshot: Snapshot, table: str, schema: StructType | str,
                        parts: list[int] | None = None) -> DataFrame:
    """A table of a snapshot, or only some of its parts."""
    folders = snapshot.folders.get(table, {})
    paths = [p for n, p in folders.items() if parts is None or n in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
