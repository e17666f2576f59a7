"""Structured Streaming jobs over the change feed.

The feed arrives as Parquet files in a landing folder (each delivery adds files). Every
job keeps its progress and state in a checkpoint folder, so a stop and restart neither
loses nor repeats a change: the file source remembers which files it read, the
deduplication state remembers which changes it passed, and sinks are either Spark's
exactly-once file sink or idempotent batch writes keyed by the micro-batch.

``run_until_caught_up`` processes everything currently available and stops, which is how
a scheduled job (or a test) drives these streams; a long-running service would use a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martkit.functions.missing import MISSING_TOKENS, is_missing


def read_feed_stream(spark: SparkSession, folder: str, schema: StructType,
                     file_pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of rows from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedupe_changes(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Pass each Change_Seq on once, whenever and however often it is redelivered.

    The set of seen changes lives in the state store; passed changes are appended to a
    Parquet table through the exactly-once file sink.
    """
    return (stream.dropDuplicates(["Change_Seq"])
            .writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A complete result replaces the previous one, so replaying a batch is harmless.
        batch.write.mode("overwrite").parquet(path)
    return write


def batch_counts(stream: DataFrame, sink: str, checkpoint: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Delivered and distinct changes per delivery batch and change type.

    Two queries over the same source: one counts deliveries and arrival times, the other
    counts changes after removing copies within a batch (a change redelivered in a later
    batch counts in both). Results are kept whole in ``sink``/delivered and
    ``sink``/distinct and joined by ``read_batch_counts``.
    """
    keys = ["Batch_ID", "Change_Type"]
    delivered = (stream.groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("n_delivered"),
                      F.min("Arrived_At").alias("first_arrival"),
                      F.max("Arrived_At").alias("last_arrival")))
    distinct = (stream.dropDuplicates(["Batch_ID", "Change_Seq"]).groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("n_changes")))
    q1 = (delivered.writeStream.outputMode("complete")
          .foreachBatch(_overwrite_each_batch(f"{sink}/delivered"))
          .option("checkpointLocation", f"{checkpoint}/delivered")
          .trigger(availableNow=True).start())
    q2 = (distinct.writeStream.outputMode("complete")
          .foreachBatch(_overwrite_each_batch(f"{sink}/distinct"))
          .option("checkpointLocation", f"{checkpoint}/distinct")
          .trigger(availableNow=True).start())
    return q1, q2


def read_batch_counts(spark: SparkSession, sink: str) -> DataFrame:
    d = spark.read.parquet(f"{sink}/delivered")
    c = spark.read.parquet(f"{sink}/distinct")
    return (d.join(c, ["Batch_ID", "Change_Type"], "left")
            .select("Batch_ID", "Change_Type", "n_delivered",
                    F.coalesce("n_changes", F.lit(0)).cast("bigint").alias("n_changes"),
                    "first_arrival", "last_arrival"))


def running_missing_counts(stream: DataFrame, value_cols: list[str], sink: str,
                           checkpoint: str, tokens=MISSING_TOKENS) -> StreamingQuery:
    """Running missing-value counts per column over distinct insert and update changes."""
    types = {f.name: f.dataType for f in stream.schema.fields}
    upserts = (stream.where(F.col("Change_Type").isin("insert", "update"))
               .dropDuplicates(["Change_Seq"]))
    agg = upserts.agg(F.count(F.lit(1)).alias("n_changes"),
                      *[F.count_if(is_missing(c, types[c], tokens)).alias(f"_m{i}")
                        for i, c in enumerate(value_cols)])
    return (agg.writeStream.outputMode("complete")
            .foreachBatch(_overwrite_each_batch(sink))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_missing_counts(spark: SparkSession, sink: str, value_cols: list[str]) -> DataFrame:
    wide = spark.read.parquet(sink)
    parts = ", ".join(f"'{c}', n_changes, _m{i}" for i, c in enumerate(value_cols))
    return wide.selectExpr(
        f"stack({len(value_cols)}, {parts}) AS (column_name, n_changes, n_missing)")


def upsert_stream(spark: SparkSession, stream: DataFrame, target_path: str, checkpoint: str,
                  value_cols: list[str]) -> StreamingQuery:
    """Keep a merged table current: each micro-batch is upserted by Change_Seq.

    The merge applies a change only when it is newer than the stored row, so a replayed
    micro-batch, a redelivered change or an old change arriving late never undoes a newer
    one.
    """
    from martkit.operators.changes import merge_into_target

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_into_target(spark, target_path, batch, "Row_ID", "Change_Seq", "Change_Type",
                          value_cols)

    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def load_stream(spark: SparkSession, stream: DataFrame, apply_batch) -> StreamingQuery:
    """Run ``apply_batch(batch_frame)`` for each micro-batch of new changes."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch)

    return stream.writeStream.foreachBatch(apply)
