"""Exact duplicates of whole texts by Grace hashing.

Texts are equal if they are the same after white space is deleted. Their contents are dealt to
buckets by digits of their SHA-256, and a bucket's contents go through a hash table that compares
them completely. A table has a fixed size: contents that find no room are written to a spill
table in the shared checkpoint folder and dealt again by the next digits, until all have passed.

A text that a large part of all rows share costs little: each task folds the copies it reads into
one row with their number before anything is shuffled, and copies of a content that is in a table
take no more room there.

Odd input: a NULL text counts as empty, and empty texts are copies of each other. A NULL id comes
after all others where the smallest one stays. Rows that repeat an id count as copies; if that id
stays, each of them is marked as kept. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import checkpoint_dir, cut_lineage, read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Bytes of different contents that a hash table holds, and that a bucket has on average.
TABLE_BYTES = 64 << 20
BUCKET_BYTES = 16 << 20
# Hexadecimal digits of the SHA-256 that deal contents to buckets; each round takes the next ones.
DIGITS = 12
# A group with more than this share of all rows is joined by broadcast: there are at most as many
# of them as the share's reciprocal.
LARGE_GROUP = 0.001

_CONTENTS = ("bucket bigint, digest string, content binary, copies bigint, chars int, "
             "id bigint, done boolean")


def bare_text(text: Column | str) -> Column:
    """The text without white space; NULL is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


class ContentTable:
    """Different contents with the number of their copies and the copy that stays.

    Contents are found in a dict, whose open addressing compares whole keys. One with no room
    left is refused, but for the first; later copies of it are refused as well.
    """

    def __init__(self, room: int):
        self.room = room
        self.clear()

    def clear(self) -> None:
        self.rows: dict[bytes, list] = {}
        self.digests: set[str] = set()
        self.used = 0

    def add(self, digest: str, content: bytes, copies: int, chars: int, row_id) -> bool:
        best = (-chars, row_id is None, row_id)
        row = self.rows.get(content)
        if row is not None:
            row[1] += copies
            row[2] = min(row[2], best)
            return True
        if digest in self.digests:
            raise ValueError(f"two different texts have the SHA-256 {digest}")
        if self.rows and self.used + len(content) > self.room:
            return False
        self.rows[content] = [digest, copies, best]
        self.digests.add(digest)
        self.used += len(content)
        return True

    def drain(self, bucket: int, with_content: bool) -> list[tuple]:
        """All rows of the table, which is empty afterwards."""
        found = [(bucket, digest, content if with_content else None, copies, -best[0], best[2],
                  not with_content) for content, (digest, copies, best) in self.rows.items()]
        self.clear()
        return found


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)], schema=schema)


_SCHEMA = pa.schema([("bucket", pa.int64()), ("digest", pa.string()), ("content", pa.binary()),
                     ("copies", pa.int64()), ("chars", pa.int32()), ("id", pa.int64()),
                     ("done", pa.bool_())])


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*[batch.column(c).to_pylist() for c in
                 ("bucket", "digest", "content", "copies", "chars", "id")])


def fold_copies(room: int) -> Callable:
    """Fold copies that one task reads; a full table is passed on and begun anew."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable(room)
        for batch in batches:
            for _, *row in _rows(batch):
                if not table.add(*row):
                    yield _batch(table.drain(0, True), _SCHEMA)
                    table.add(*row)
        if table.rows:
            yield _batch(table.drain(0, True), _SCHEMA)
    return fold


def count_buckets(room: int) -> Callable:
    """Pass each bucket, whose rows follow each other, through a table of its own.

    Contents with room come out counted, without their text; the others as they came in.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, current = ContentTable(room), None
        for batch in batches:
            out = []
            for bucket, *row in _rows(batch):
                if bucket != current:
                    out += table.drain(0, False)
                    current = bucket
                if not table.add(*row):
                    out.append((0, *row, False))
            if out:
                yield _batch(out, _SCHEMA)
        if table.rows:
            yield _batch(table.drain(0, False), _SCHEMA)
    return count


def count_contents(contents: DataFrame, total_bytes: int, folder: str,
                   table_bytes: int = TABLE_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(digest, copies, chars, id) of each different content; id is that of the copy that stays.

    ``contents`` has the columns digest, content, copies, chars and id. Each round writes the
    counted contents and those without room to its own table in ``folder``.
    """
    spark = contents.sparkSession
    left, counted, level = contents, None, 0
    while True:
        buckets = max(1, -(-total_bytes // bucket_bytes))
        digits = F.conv(F.substring("digest", 1 + DIGITS * level % 60, DIGITS), 16, 10)
        dealt = (left.withColumn("bucket", digits.cast("bigint") % buckets)
                 .repartition("bucket").sortWithinPartitions("bucket"))
        path = f"{folder}/round-{level}"
        dealt.mapInArrow(count_buckets(table_bytes), _CONTENTS).write.parquet(path)
        found = spark.read.parquet(path)
        done = found.where("done").select("digest", "copies", "chars", "id")
        counted = done if counted is None else counted.unionByName(done)
        left = found.where("NOT done")
        total_bytes = left.agg(F.sum(F.length("content"))).first()[0]
        if total_bytes is None:
            return counted
        # More buckets than the bytes ask for: these contents crowded together once.
        total_bytes, level = total_bytes * 4, level + 1


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                table_bytes: int = TABLE_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per row of ``docs``: (id, keep_id, group_size, kept, text_sha256).

    Of equal texts, the one with the most characters in its original form stays, then the one
    with the smallest id.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/exact-dedup-{uuid.uuid4().hex}"
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), bare_text(text_col).alias("bare"),
                        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"))
    rows = cut_lineage(texts.select("id", F.sha2("bare", 256).alias("digest"),
                                    F.octet_length("bare").alias("bytes")))
    n_rows, total = rows.agg(F.count(F.lit(1)), F.sum("bytes")).first()
    contents = texts.select(
        F.lit(0).cast("bigint").alias("bucket"), F.sha2("bare", 256).alias("digest"),
        F.col("bare").cast("binary").alias("content"), F.lit(1).cast("bigint").alias("copies"),
        "chars", "id")
    groups = count_contents(contents.mapInArrow(fold_copies(table_bytes), _CONTENTS),
                            total or 0, folder, table_bytes, bucket_bytes)
    several = groups.where("copies > 1").select("digest", "copies", F.col("id").alias("keep_id"))
    large = several.where(F.col("copies") > n_rows * LARGE_GROUP)
    found = rows.join(F.broadcast(large), "digest", "left")
    # Rows of large groups are done: they get a key of their own, so that they spread.
    key = F.when(F.col("copies").isNull(), F.col("digest")).otherwise(F.uuid())
    others = several.where(F.col("copies") <= n_rows * LARGE_GROUP).select(
        F.col("digest").alias("key"), F.col("copies").alias("_n"), F.col("keep_id").alias("_keep"))
    found = found.withColumn("key", key).join(others, "key", "left")
    size = F.coalesce("copies", "_n", F.lit(1))
    keep = (F.when(F.col("copies").isNotNull(), F.col("keep_id"))
            .when(F.col("_n").isNotNull(), F.col("_keep")).otherwise(F.col("id")))
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                        size.cast("bigint").alias("group_size"),
                        keep.eqNullSafe(F.col("id")).alias("kept"),
                        F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays and the number of copies."""
    return copy_groups(read_table(spark, source_dir, "documents"))
