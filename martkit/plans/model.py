"""The target dimensional model, read from its column description table.

Each row of the description names a table column: position, type, length bound,
nullability, primary key, unique-key group, referenced table and the wide-table column
that feeds it. Tables with a unique key are dimensions; a table without one is a fact.
The description is a schema (tens of rows, independent of data volume), so it is
collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (DataType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(),
    "date": DateType(), "double": DoubleType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    """One column of a target table."""

    table: str
    position: int
    name: str
    data_type: str
    max_length: int | None
    nullable: bool
    primary_key: bool
    unique_group: str | None
    ref_table: str | None
    source_column: str | None

    @property
    def spark_type(self) -> DataType:
        return _TYPES[self.data_type]


@dataclass(frozen=True)
class TableSpec:
    """One target table: its columns in position order."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def primary_key(self) -> ColumnSpec:
        return next(c for c in self.columns if c.primary_key)

    @property
    def key_columns(self) -> tuple[ColumnSpec, ...]:
        """Attributes forming the natural (unique) key, in position order."""
        return tuple(c for c in self.columns if c.unique_group and not c.primary_key)

    @property
    def foreign_keys(self) -> tuple[ColumnSpec, ...]:
        return tuple(c for c in self.columns if c.ref_table)

    @property
    def attributes(self) -> tuple[ColumnSpec, ...]:
        """Non-key columns fed straight from a wide-table column."""
        return tuple(c for c in self.columns
                     if not c.primary_key and not c.ref_table and c.source_column)

    @property
    def is_fact(self) -> bool:
        return not self.key_columns

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.spark_type, c.nullable) for c in self.columns])


@dataclass(frozen=True)
class ModelSpec:
    """All target tables, plus the order in which they can be written."""

    tables: dict[str, TableSpec]

    def load_order(self) -> list[str]:
        """Tables ordered so that every referenced table comes before its referrers."""
        done: list[str] = []
        pending = sorted(self.tables)
        while pending:
            ready = [t for t in pending
                     if all(fk.ref_table in done or fk.ref_table == t
                            for fk in self.tables[t].foreign_keys)]
            if not ready:
                raise ValueError(f"reference cycle among tables {pending}")
            done.extend(ready)
            pending = [t for t in pending if t not in ready]
        return done

    @property
    def columns(self) -> list[ColumnSpec]:
        return [c for t in sorted(self.tables) for c in self.tables[t].columns]

    def fact_tables(self) -> list[str]:
        return [t for t in self.load_order() if self.tables[t].is_fact]

    def dimension_tables(self) -> list[str]:
        return [t for t in self.load_order() if not self.tables[t].is_fact]

    def source_columns(self) -> list[str]:
        """Distinct wide-table columns the model reads, in first-use order."""
        seen: list[str] = []
        for c in sorted(self.columns, key=lambda c: (c.table, c.position)):
            if c.source_column and c.source_column not in seen:
                seen.append(c.source_column)
        return seen


def model_from_frame(model_columns: DataFrame) -> ModelSpec:
    """Read the model description table into a ``ModelSpec``; repeated rows count once."""
    rows = model_columns.dropDuplicates(["Table_Name", "Position"]).collect()
    by_table: dict[str, list[ColumnSpec]] = {}
    for r in rows:
        spec = ColumnSpec(
            table=r["Table_Name"], position=int(r["Position"]), name=r["Column_Name"],
            data_type=r["Data_Type"],
            max_length=int(r["Max_Length"]) if r["Max_Length"] is not None else None,
            nullable=bool(r["Nullable"]), primary_key=bool(r["Primary_Key"]),
            unique_group=r["Unique_Group"], ref_table=r["Ref_Table"],
            source_column=r["Source_Column"])
        by_table.setdefault(spec.table, []).append(spec)
    return ModelSpec({t: TableSpec(t, tuple(sorted(cs, key=lambda c: c.position)))
                      for t, cs in by_table.items()})
