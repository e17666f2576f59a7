"""Column-level conversions used by cleaning and loading. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO texts accepted as dates: a calendar date, optionally followed by a time of day.
_ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"


def truncate_text(column: Column | str, n: int = 255) -> Column:
    """The first ``n`` characters (Unicode code points) of the text; NULL stays NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.substring(c.cast("string"), 1, n)


def char_length(column: Column | str) -> Column:
    """Length in Unicode code points."""
    c = F.col(column) if isinstance(column, str) else column
    return F.char_length(c)


def parse_timestamp(column: Column | str, fmt: str | None = None) -> Column:
    """Parse date or date-time text into a zone-less timestamp.

    Without ``fmt`` the text must be ISO ('YYYY-MM-DD', optionally with a time of day);
    with it, the text must match that datetime pattern. NULL stays NULL. Any other text
    raises an error when evaluated, so a bad date fails the job instead of silently
    becoming NULL.
    """
    c = F.col(column) if isinstance(column, str) else column
    if fmt is not None:
        parsed = F.to_timestamp_ntz(c, F.lit(fmt))
        ok = c.isNull() | parsed.isNotNull()
        return F.when(ok, parsed).otherwise(
            F.raise_error(F.concat(F.lit("unparseable date text: "), c)).cast("timestamp_ntz"))
    parsed = F.to_timestamp_ntz(c)
    ok = c.isNull() | (c.rlike(_ISO_DATE_TIME) & parsed.isNotNull())
    return F.when(ok, parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable date text: "), c)).cast("timestamp_ntz"))


def timestamp_to_date(column: Column | str) -> Column:
    """The calendar date of a zone-less timestamp, without any time-zone shift."""
    c = F.col(column) if isinstance(column, str) else column
    return F.to_date(c)


def parse_date(column: Column | str) -> Column:
    """ISO date or date-time text to a date; a bad value fails the job."""
    return timestamp_to_date(parse_timestamp(column))


def to_whole_int(column: Column | str) -> Column:
    """A number truncated toward zero as int; NULL and NaN become NULL.

    Text goes through double first, so the text '2.0' becomes 2.
    """
    c = F.col(column) if isinstance(column, str) else column
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(None).cast("int")).otherwise(d.cast("int"))


def to_double(column: Column | str) -> Column:
    """A value as double with NaN turned into NULL."""
    c = F.col(column) if isinstance(column, str) else column
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def standardize_values(df: DataFrame, column: str, aliases: DataFrame,
                       alias_col: str = "Alias", canonical_col: str = "Canonical") -> DataFrame:
    """Replace whole, case-sensitive alias values of ``column`` by their canonical value.

    One pass: a canonical value is never replaced again. The alias table is a small rule
    table; its size is checked before it is broadcast.
    """
    from martkit.operators.joins import small_side

    rules = aliases.select(F.col(alias_col).alias("_alias"),
                           F.col(canonical_col).alias("_canonical"))
    rules = small_side(rules, what="alias rules")
    out = df.join(rules, F.col(column) == F.col("_alias"), "left")
    out = out.withColumn(column, F.coalesce(F.col("_canonical"), F.col(column)))
    return out.drop("_alias", "_canonical")
