"""Applying a change feed (inserts, updates, deletes) to a keyed table.

Changes carry a sequence number that orders the changes of one key. A change is applied
only if it is newer than what the target already holds for that key, so changes may
arrive late, out of order or more than once, and applying a feed again changes nothing.
Deletes leave a tombstone (the key, its last sequence number and a deleted flag) so that
an older change arriving later cannot bring a deleted row back.

The target is stored as Parquet partitioned by a hash bucket of the key. A merge reads
and rewrites only the buckets its changes touch (dynamic partition overwrite), so a
small batch of changes does not rewrite the whole table. Within these buckets only rows that
may have a changed key are joined with the changes; the others are copied where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.key_filter import split_by_keys
from martkit.session import files_kept_open, store_rows

SEQ = "_change_seq"
DELETED = "_deleted"
BUCKET = "_bucket"
# How many buckets the table has, stored with it as the outer partition.
BUCKETS = "_buckets"
# Rows in a bucket when the table is first written, and the least number of buckets.
ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 8


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def latest_changes(changes: DataFrame, key: str, seq: str, kind: str,
                   value_cols: list[str]) -> DataFrame:
    """The newest change per key: (key, seq, kind, values...).

    Redelivered copies (same ``seq``) collapse; ``max_by`` runs as a partial aggregate, so
    a key with very many changes sends one row per task to the shuffle.
    """
    newest = F.max_by(F.struct(F.col(seq).alias("_s"), F.col(kind).alias("_k"),
                               *[F.col(c) for c in value_cols]), F.col(seq))
    agg = changes.where(F.col(key).isNotNull()).groupBy(key).agg(newest.alias("_n"))
    return agg.select(key, F.col("_n._s").alias(seq), F.col("_n._k").alias(kind),
                      *[F.col(f"_n.{c}").alias(c) for c in value_cols])


def initial_target(base: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """A base table in target form: no change applied yet, nothing deleted.

    The number of buckets follows the size of ``base`` unless it is given.
    """
    buckets = buckets or max(LEAST_BUCKETS, -(-base.count() // ROWS_PER_BUCKET))
    return base.select(*base.columns, F.lit(None).cast("bigint").alias(SEQ),
                       F.lit(False).alias(DELETED), F.lit(buckets).alias(BUCKETS),
                       bucket_of(key, buckets).alias(BUCKET))


def write_target(df: DataFrame, path: str, dynamic: bool) -> None:
    """Write target rows partitioned by bucket; ``dynamic`` replaces only their buckets."""
    mode = "dynamic" if dynamic else "static"
    with files_kept_open(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy(BUCKETS, BUCKET).parquet(path))


def read_target(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def merge_into_target(spark: SparkSession, target_path: str, changes: DataFrame, key: str,
                      seq: str, kind: str, value_cols: list[str],
                      delete_kind: str = "delete", one_per_key: bool = False) -> int:
    """Upsert ``changes`` into the stored target; returns the number of keys changed.

    Only buckets holding a changed key are read and rewritten. A change replaces the
    stored row when the stored row has no sequence number or an older one. ``one_per_key`` says that
    ``changes`` are stored rows from ``latest_changes``, which are taken as they are.
    """
    stored = read_target(spark, target_path).select(BUCKETS).first()
    buckets = stored[0] if stored else LEAST_BUCKETS
    newest = changes if one_per_key else store_rows(
        latest_changes(changes, key, seq, kind, value_cols))
    newest = newest.withColumn(BUCKET, bucket_of(key, buckets))
    touched = [r[BUCKET] for r in newest.select(BUCKET).distinct().collect()]
    if not touched:
        return 0
    current = read_target(spark, target_path).where(F.col(BUCKET).isin(touched))
    # The rows read are replaced only when all new files are complete.
    write_target(_merged(current, newest, key, seq, kind, buckets, delete_kind), target_path,
                 dynamic=True)
    return newest.count()


def merged_once(base: DataFrame, changes: DataFrame, key: str, seq: str, kind: str,
                value_cols: list[str], delete_kind: str = "delete") -> DataFrame:
    """The live rows of ``base`` after ``changes``, for a merge whose target nobody updates later.

    The same as a merge into a target that holds ``base``, without writing that target first. The
    changes are read twice but moved once: the join takes them as they are grouped by key.
    """
    newest = latest_changes(changes, key, seq, kind, value_cols).withColumn(BUCKET, F.lit(0))
    merged = _merged(initial_target(base, key, 1), newest, key, seq, kind, 1, delete_kind,
                     keys=changes.where(F.col(key).isNotNull()))
    return live_rows(merged)


def _merged(current: DataFrame, newest: DataFrame, key: str, seq: str, kind: str, buckets: int,
            delete_kind: str, keys: DataFrame | None = None) -> DataFrame:
    """Target rows after the newest change of each key, which has the key's bucket.

    ``keys`` may hold the same keys as ``newest``, repeated or not, where they are cheaper to read.
    """
    cols = current.columns
    near, untouched = split_by_keys(current, newest if keys is None else keys, key)
    cur = near.alias("cur")
    new = newest.alias("new")
    joined = cur.join(new, F.col(f"cur.{key}") == F.col(f"new.{key}"), "full_outer")
    take_new = F.col(f"new.{seq}").isNotNull() & (
        F.col(f"cur.{SEQ}").isNull() | (F.col(f"cur.{SEQ}") < F.col(f"new.{seq}")))
    out = []
    for c in cols:
        if c == SEQ:
            newer = F.col(f"new.{seq}")
        elif c == DELETED:
            newer = F.col(f"new.{kind}") == F.lit(delete_kind)
        elif c == BUCKET:
            newer = F.col(f"new.{BUCKET}")
        elif c == BUCKETS:
            newer = F.lit(buckets)
        elif c == key:
            newer = F.col(f"new.{key}")
        else:
            # A delete carries no values; its tombstone keeps none either.
            newer = F.when(F.col(f"new.{kind}") == F.lit(delete_kind),
                           F.lit(None).cast(current.schema[c].dataType)).otherwise(
                F.col(f"new.{c}"))
        out.append(F.when(take_new, newer).otherwise(F.col(f"cur.{c}")).alias(c))
    return joined.select(*out).unionByName(untouched)


def changed_rows(spark: SparkSession, target_path: str, newest: DataFrame, key: str, seq: str,
                 kind: str, value_cols: list[str], delete_kind: str = "delete"
                 ) -> tuple[DataFrame, DataFrame]:
    """The live rows that merging ``newest`` into the stored target will remove, and those that
    it will add; a changed row is in both. ``newest`` are stored rows from ``latest_changes``."""
    stored = read_target(spark, target_path)
    first = stored.select(BUCKETS).first()
    if first:
        touched = newest.select(bucket_of(key, first[0]).alias("b")).distinct().collect()
        stored = stored.where(F.col(BUCKET).isin([r[0] for r in touched]))
    stored = split_by_keys(stored, newest, key)[0]
    # Only keys and numbers meet to tell which changes were applied before, or came too late.
    known = stored.where(F.col(SEQ).isNotNull()).select(key, F.col(SEQ).alias("_applied"))
    stale = store_rows(newest.select(key, seq).join(known, key)
                       .where(F.col("_applied") >= F.col(seq)).select(key))
    columns = [key, *value_cols]
    removed = (live_rows(stored).join(newest.select(key), key, "left_semi")
               .join(stale, key, "left_anti").select(*columns))
    added = newest.where(F.col(kind) != delete_kind).join(stale, key, "left_anti").select(*columns)
    return removed, added


def live_rows(target: DataFrame) -> DataFrame:
    """Current rows of a target: tombstones and bookkeeping columns removed."""
    return target.where(~F.col(DELETED)).drop(SEQ, DELETED, BUCKETS, BUCKET)
