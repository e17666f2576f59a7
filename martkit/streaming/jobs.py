"""Streaming jobs over a source folder's change feed, each a function of (spark, folder).

Each call lets the job's stream catch up with the feed and returns the result so far. Streams
keep their progress between calls: the next call reads only what was delivered since.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import sales
from martkit.session import dataset_dir, is_folder, path_exists, path_stamp, read_table
from martkit.streaming import feed_stream as fs
from martkit.streaming import live_totals


def feed_source(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """The feed table of ``source_dir`` read as a stream (a folder of files or one file)."""
    path = f"{source_dir.rstrip('/')}/{sales.FEED}.parquet"
    schema = read_table(spark, source_dir, sales.FEED).schema
    if is_folder(spark, path):
        return fs.read_feed_stream(spark, path, schema, None, max_files_per_trigger)
    return fs.read_feed_stream(spark, os.path.dirname(path), schema, os.path.basename(path),
                               max_files_per_trigger)


def _run_dir(spark: SparkSession, source_dir: str, job: str, base: tuple[str, ...] = ()) -> str:
    """The folder where ``job`` keeps its result and progress over this source.

    A replaced table of ``base``, or a replaced feed that is a single file, starts anew; a
    folder of deliveries may grow.
    """
    feed = f"{source_dir.rstrip('/')}/{sales.FEED}.parquet"
    fixed = [f"{source_dir.rstrip('/')}/{name}.parquet" for name in base]
    if not is_folder(spark, feed):
        fixed.append(feed)
    tag = hashlib.sha1(repr([path_stamp(spark, p) for p in fixed]).encode()).hexdigest()[:12]
    return f"{dataset_dir(spark, source_dir, 'stream')}/{job}/{tag}"


def _value_cols(spark: SparkSession, source_dir: str) -> list[str]:
    return [c for c in sales.raw_lines(spark, source_dir).columns if c != "Row_ID"]


def feed_dedupe_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct change of the feed, passed on once by a deduplicating stream."""
    run = _run_dir(spark, source_dir, "dedupe")
    stream = feed_source(spark, source_dir)
    fs.run_until_caught_up(fs.dedupe_changes(stream, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select(*stream.columns)


def feed_batch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered and distinct changes per hourly batch and type, counted by a stream."""
    run = _run_dir(spark, source_dir, "batch_counts")
    q1, q2 = fs.batch_counts(feed_source(spark, source_dir), f"{run}/out", f"{run}/checkpoint")
    fs.run_until_caught_up(q1)
    fs.run_until_caught_up(q2)
    return fs.read_batch_counts(spark, f"{run}/out")


def feed_stream_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running missing-value counts per column over the feed's insert and update changes."""
    run = _run_dir(spark, source_dir, "profile")
    cols = _value_cols(spark, source_dir)
    fs.run_until_caught_up(fs.running_missing_counts(
        feed_source(spark, source_dir), cols, f"{run}/out", f"{run}/checkpoint"))
    return fs.read_missing_counts(spark, f"{run}/out", cols)


def feed_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract kept current by a stream of changes applied by Change_Seq."""
    from martkit.operators.changes import initial_target, live_rows, read_target, write_target

    run = _run_dir(spark, source_dir, "upsert", (sales.RAW,))
    base = sales.raw_lines(spark, source_dir)
    target = f"{run}/table"
    if not path_exists(spark, f"{run}/checkpoint"):  # the stream makes it after the base is whole
        write_target(initial_target(base, "Row_ID"), target, dynamic=False)
    fs.run_until_caught_up(fs.upsert_stream(spark, feed_source(spark, source_dir), target,
                                            f"{run}/checkpoint", _value_cols(spark, source_dir)))
    return live_rows(read_target(spark, target)).select(*base.columns)


def live_sales_totals(spark: SparkSession, source_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales totals per market and order month, kept current by a stream of changes."""
    run = _run_dir(spark, source_dir, "totals", (sales.RAW,))
    columns = _value_cols(spark, source_dir)
    if not path_exists(spark, f"{run}/checkpoint"):  # the stream makes it after the start is whole
        live_totals.start_totals(sales.raw_lines(spark, source_dir), run)

    def apply(changes: DataFrame, delivery: int) -> None:
        live_totals.apply_delivery(spark, run, changes, delivery, columns)

    fs.run_until_caught_up(feed_source(spark, source_dir, max_files_per_trigger).writeStream
                           .foreachBatch(apply).option("checkpointLocation", f"{run}/checkpoint")
                           .trigger(availableNow=True).start())
    return live_totals.read_totals(spark, run)


def feed_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the main part, then append new lines from the feed stream batch by batch."""
    from martkit.plans.feed import append_increment, cleaned_inserts, loaded_facts

    run = sales.prepare_append(spark, source_dir, "stream")
    log_path = f"{run}/loaded_changes"
    model = sales.model_spec(spark, source_dir)

    def apply(batch: DataFrame) -> None:
        new_lines = cleaned_inserts(spark, source_dir, batch)
        append_increment(spark, model, sales.NAMESPACE, new_lines, log_path)

    query = (fs.load_stream(spark, feed_source(spark, source_dir), apply)
             .option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    fs.run_until_caught_up(query)
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], "id bigint, change_seq bigint, category_id bigint, "
                                         "customer_id bigint, product_id bigint, "
                                         "location_id bigint")
    return loaded_facts(spark, model, log_path)
