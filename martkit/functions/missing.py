"""What counts as a missing value.

A delimited-file reader treats a fixed set of texts as "no value". The same set decides
which rows the cleaning step drops, so that a table read from Parquet and the same table
read from a text export lose the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Texts a delimited-file reader reads as missing, matched exactly and case-sensitively.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def missing_sql(column: str, data_type, tokens=MISSING_TOKENS) -> str:
    """SQL text of ``is_missing``; built as one expression so a wide table's predicate
    costs one call to the JVM, not one per token."""
    c = f"`{column}`"
    if isinstance(data_type, (DoubleType, FloatType)):
        return f"({c} IS NULL OR isnan({c}))"
    if isinstance(data_type, StringType) and tokens:
        return f"({c} IS NULL OR {c} IN ({', '.join(_quote(t) for t in tokens)}))"
    return f"({c} IS NULL)"


def is_missing(column: str, data_type, tokens=MISSING_TOKENS) -> Column:
    """True when the value is NULL, a floating NaN, or (for text) a missing token."""
    return F.expr(missing_sql(column, data_type, tokens))


def is_null_or_nan(column: str, data_type) -> Column:
    """True when the value is NULL or a floating NaN; texts are never missing here."""
    c = F.col(column)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_flags(df: DataFrame, columns=None, tokens=MISSING_TOKENS) -> list[tuple[str, Column]]:
    """(column name, missing predicate) for the given columns, in table order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else df.columns
    return [(n, is_missing(n, types[n], tokens)) for n in names]


def any_missing(df: DataFrame, columns=None, tokens=MISSING_TOKENS) -> Column:
    """True when any of the columns holds a missing value."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else df.columns
    if not names:
        return F.lit(False)
    return F.expr(" OR ".join(missing_sql(n, types[n], tokens) for n in names))
