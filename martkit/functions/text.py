"""Text forms of values and name folding."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def double_to_text(column: Column | str) -> Column:
    """A double as its shortest round-trip text, always with a fractional digit.

    Decimal notation for magnitudes in [1e-4, 1e16), scientific ('5e-05', '1e+16')
    outside, -0.0 written as '0.0'. Java's own text switches to scientific notation at
    1e-3 and 1e7, so those ranges are rewritten from an exact decimal.
    """
    c = F.col(column) if isinstance(column, str) else column
    c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    java = c.cast("string")
    a = F.abs(c)
    exact = F.regexp_replace(c.cast("decimal(38,20)").cast("string"), "0+$", "")
    exact = F.when(exact.endswith("."), F.concat(exact, F.lit("0"))).otherwise(exact)
    mant = F.regexp_extract(java, r"^(-?[0-9.]+)E", 1)
    mant = F.regexp_replace(mant, r"\.0$", "")
    exp = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).cast("int")
    sci = F.concat(mant, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.lpad(F.abs(exp).cast("string"), 2, "0"))
    decimal_range = (a >= 1e-4) & (a < 1e16)
    java_scientific = java.contains("E")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c), F.lit("nan"))
            .when(~java_scientific, java)
            .when(decimal_range, exact)
            .otherwise(sci))


def value_text(column: str, data_type) -> Column:
    """Any scalar as text; doubles as ``double_to_text``."""
    from pyspark.sql.types import DoubleType, FloatType

    if isinstance(data_type, (DoubleType, FloatType)):
        return double_to_text(F.col(f"`{column}`").cast("double"))
    return F.col(f"`{column}`").cast("string")


def trim_fold(column: Column | str) -> Column:
    """Outer white space removed (Unicode white space too) and lower-cased; accents kept."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def _strip_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _fold_series(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else _strip_accents(s))


# Python workers may not have this package installed, so the folding helpers travel
# with the task by value rather than by module reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

fold_case_accents = pandas_udf(_fold_series, StringType())
fold_case_accents.__doc__ = """Unicode lower-case, canonical decomposition, combining marks dropped.

Applied to distinct names only, after Spark has reduced the rows to one per name."""
