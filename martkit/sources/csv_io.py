"""Delimited text: writing exports, reading them back typed, and file-order numbering.

Quotes inside quoted fields are doubled (``escape='"'``) in both directions, and outer
spaces are kept on write, so text survives a round trip unchanged. A quoted field may hold line
breaks, so each file is read by one task from its start: exports in many files are read in
parallel. ``multi_line=False`` lets Spark split files whose fields never hold a line break.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType)

from martkit.functions.missing import MISSING_TOKENS
from martkit.operators.joins import join_dimension

_READ_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
                 "mode": "FAILFAST", "inferSchema": "false",
                 # Check every line's number of fields, whichever columns are used.
                 "columnPruning": "false"}
# Lines in one file of an export. One task reads a whole file, so files must not grow with the table.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False,
              compression: str = "none") -> None:
    """Write ``df`` as delimited text with a header, replacing earlier output at ``path``.

    Each task writes its rows in files of at most ``ROWS_PER_FILE`` lines. The names of the files
    follow the frame's order, so a sorted frame gives an export in file order, whatever its size.
    ``single_file`` writes all rows in one task to one file, for small exports.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
     .option("maxRecordsPerFile", "0" if single_file else str(ROWS_PER_FILE))
     .option("header", "true").option("sep", sep).option("quote", '"')
     .option("compression", compression).option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("nullValue", "")
     .option("emptyValue", '""').option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .csv(path))


def read_text(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """The fields of delimited text as they are, with the header's names."""
    opts = dict(_READ_OPTIONS, sep=sep, multiLine=str(multi_line).lower())
    return spark.read.options(**opts).csv(path)


_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType(),
          "string": StringType()}
_BOOLEANS = ("true", "True", "TRUE", "false", "False", "FALSE")
_WHOLE = r"^\s*[+-]?\d+\s*$"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|(?i:inf(inity)?))\s*$"


def infer_types(text: DataFrame, tokens=MISSING_TOKENS, booleans: bool = False) -> DataFrame:
    """(position, column_name, data_type, n_missing) for each text column, from all its values.

    A column of whole numbers is `bigint`, or `string` if one of them needs more than 64 bits, so
    that long ids stay whole. Other numbers make it `double`, and anything else `string`; with
    ``booleans``, true and false make it `boolean`. Missing values say nothing; a column without
    others is `double`. The counts add up over tasks, so the
    order and division of the lines don't matter.
    """
    aggs = []
    for i, c in enumerate(text.columns):
        value = F.col(f"`{c}`")
        given = value.isNotNull() & ~value.isin(*tokens)
        whole = given & value.rlike(_WHOLE)
        aggs += [F.count_if(given).alias(f"given{i}"), F.count_if(whole).alias(f"whole{i}"),
                 F.count_if(given & value.rlike(_NUMBER)).alias(f"number{i}"),
                 F.count_if(whole & F.trim(value).try_cast("bigint").isNull()).alias(f"long{i}"),
                 F.count_if(value.isin(*_BOOLEANS) & F.lit(booleans)).alias(f"boolean{i}")]
    counts = text.agg(F.count(F.lit(1)).alias("n"), *aggs)
    columns = F.array(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
        F.when((F.col(f"given{i}") == 0) | (F.col(f"number{i}") == F.col(f"given{i}"))
               & (F.col(f"whole{i}") < F.col(f"given{i}")), "double")
        .when((F.col(f"whole{i}") == F.col(f"given{i}")) & (F.col(f"long{i}") == 0), "bigint")
        .when(F.col(f"boolean{i}") == F.col(f"given{i}"), "boolean")
        .otherwise("string").alias("data_type"),
        (F.col("n") - F.col(f"given{i}")).alias("n_missing")) for i, c in enumerate(text.columns)])
    return counts.select(F.explode(columns).alias("c")).select("c.*")


def infer_schema(text: DataFrame, tokens=MISSING_TOKENS) -> StructType:
    """The types of ``infer_types`` as a schema."""
    found = sorted(infer_types(text, tokens, booleans=True).collect())
    return StructType([StructField(r["column_name"], _TYPES[r["data_type"]]) for r in found])


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             sep: str = ",", tokens=MISSING_TOKENS, multi_line: bool = True) -> DataFrame:
    """Read delimited text with a header; missing-value tokens become NULL.

    With a ``schema`` the columns are matched to the header by name, in any file order,
    and cast to the declared types; the result has the schema's column order. Without one,
    the types are inferred from all values. A line with more fields than the header fails
    the read.
    """
    text = read_text(spark, path, sep, multi_line)
    nulled = {c: F.when(F.col(f"`{c}`").isin(*tokens), F.lit(None)).otherwise(F.col(f"`{c}`"))
              for c in text.columns}
    if schema is None:
        schema = infer_schema(text, tokens)
    missing = [f.name for f in schema.fields if f.name not in nulled]
    if missing:
        raise ValueError(f"columns absent from the file header: {missing}")
    return text.select(*[
        (nulled[f.name] if isinstance(f.dataType, StringType)
         else F.trim(nulled[f.name]).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def read_csv_first_n(spark: SparkSession, path: str, n: int, schema: StructType,
                     sep: str = ",", tokens=MISSING_TOKENS) -> DataFrame:
    """The first ``n`` data lines in file order, typed as ``read_csv`` types them.

    Files are read in the order of their names, each from its start and only until ``n``
    lines are found. The lines pass through the client, so ``n`` should be a few thousand.
    """
    text = read_text(spark, path, sep, multi_line=True)
    lines: list[tuple] = []
    for file in sorted(text.inputFiles()):
        if len(lines) < n:
            part = read_text(spark, unquote(file), sep, multi_line=True)
            lines += [tuple(r[c] for c in text.columns) for r in part.take(n - len(lines))]
    first = spark.createDataFrame(lines, text.schema)
    out = []
    for f in schema.fields:
        v = F.when(F.col(f"`{f.name}`").isin(*tokens), F.lit(None)).otherwise(F.col(f"`{f.name}`"))
        out.append((v if isinstance(f.dataType, StringType) else v.cast(f.dataType)).alias(f.name))
    return first.select(*out)


def with_file_order(spark: SparkSession, path: str, sep: str = ",",
                    multi_line: bool = True) -> DataFrame:
    """Rows of delimited text files as strings, plus ``row_key`` 1..n in file order.

    Files are taken in the order of their names. The lines are already in order within the piece
    of a file that a task reads, so they are not sorted: the pieces are counted, and each line's
    place in its piece is added to the number of lines before the piece.
    """
    text = read_text(spark, path, sep, multi_line)
    piece = ["_file", "_start"]
    lines = text.select(*[F.col(f"`{c}`") for c in text.columns],
                        F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_start"),
                        F.monotonically_increasing_id().alias("_place"))
    counts = lines.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n"),
                                       F.min("_place").alias("_first"))
    before = Window.orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*[F.col(c).alias(f"_{c}") for c in piece], "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row for each piece, a small part of the number of lines.
    placed = join_dimension(lines, counts, [(c, f"_{c}") for c in piece],
                            {"_first": "_first", "_before": "_before"}, "inner")
    return placed.select(*[F.col(f"`{c}`") for c in text.columns],
                         (F.col("_before") + F.col("_place") - F.col("_first") + 1)
                         .alias("row_key"))
