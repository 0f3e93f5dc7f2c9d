"""The record model: the fields being migrated, their metadata, and per-record failure details."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType, VariantType

from recordlift.functions import values
from recordlift.functions.binding import with_materialized_column
from recordlift.functions.json_values import (
    as_object,
    limit_error_sql,
    get_member,
    with_parsed_object,
)
from recordlift.operators.keyed import quoted
from recordlift.storage import materialize

# Values of the ``stage`` column, which is null while a record is passing. The first two mark rows that represent
# a whole file, response or pull rather than a single record.
REJECTED_INPUT = "input"
EMPTY_INPUT = "empty"
EXTRACT = "extract"
TRANSFORM = "transform"
LOAD = "load"
HALT = "halt"

IS_RECORD = f"coalesce(stage, '') NOT IN ('{REJECTED_INPUT}', '{EMPTY_INPUT}')"

_RESERVED_COLUMNS = ("fields", "stage", "error")


@dataclass(frozen=True)
class Value:
    """A column and its data type, with operations that work uniformly on structs, maps and parsed JSON."""

    column: Column
    data_type: DataType

    def has(self, name: str) -> Column:
        """Return whether the value has a member with this exact name, even if that member is null."""
        if isinstance(self.data_type, StructType):
            return (
                F.isnotnull(self.column)
                if name in self.data_type.names
                else F.lit(False)
            )
        if isinstance(self.data_type, (MapType, VariantType)):
            return F.coalesce(
                F.map_contains_key(self._as_map().column, name), F.lit(False)
            )
        return F.lit(False)

    def get(self, name: str) -> Value:
        """Return the member with this exact name, or null if it is absent."""
        if isinstance(self.data_type, StructType) and name in self.data_type.names:
            return Value(self.column.getField(name), self.data_type[name].dataType)
        if isinstance(self.data_type, (MapType, VariantType)):
            members = self._as_map()
            return Value(get_member(members.column, name), members.data_type.valueType)
        return Value(F.expr("string(NULL)"), StringType())

    def names(self) -> Column:
        """Return the member names in ascending code point order."""
        if isinstance(self.data_type, StructType):
            return string_array(sorted(self.data_type.names))
        return F.sort_array(F.map_keys(self._as_map().column))

    def keep(self, names: Sequence[str]) -> Value:
        """Keep only the listed members, ignoring names that are absent."""
        return self._filter(names, keep=True)

    def remove(self, names: Sequence[str]) -> Value:
        """Drop the listed members."""
        return self._filter(names, keep=False)

    def set(self, members: Mapping[str, Column]) -> Column:
        """Return the value with the given members overwritten or added."""
        if isinstance(self.data_type, StructType):
            merged = {
                name: self.column.getField(name) for name in self.data_type.names
            } | dict(members)
            return F.struct(*[column.alias(name) for name, column in merged.items()])
        unchanged = self.remove(list(members))
        new_values = F.array(
            *[column.cast(unchanged.data_type.valueType) for column in members.values()]
        )
        return F.map_concat(
            unchanged.column, F.map_from_arrays(string_array(list(members)), new_values)
        )

    def schemaless(self) -> Column:
        """Convert a struct to a map, with string values if all its fields are strings and JSON values otherwise."""
        names = self.data_type.names
        if all(isinstance(field.dataType, StringType) for field in self.data_type):
            return F.map_from_arrays(
                string_array(names), F.array(*map(self.column.getField, names))
            )
        return as_object(
            F.to_variant_object(values.make_json_safe(self.column, self.data_type))
        )

    def is_empty(self) -> Column:
        return values.is_empty(self.column, self.data_type)

    def text(self) -> Column:
        return values.as_text(self.column, self.data_type)

    def json(self) -> Column:
        return values.to_json(self.column, self.data_type)

    def or_default(self, default: str) -> Column:
        """Return the value, or ``default`` where it is empty. Types that cannot hold a string are converted to text."""
        if isinstance(self.data_type, VariantType):
            return F.when(self.is_empty(), F.lit(default).cast("variant")).otherwise(
                self.column
            )
        return F.when(self.is_empty(), default).otherwise(self.text())

    def _as_map(self) -> Value:
        if isinstance(self.data_type, VariantType):
            return Value(as_object(self.column), MapType(StringType(), VariantType()))
        return self

    def _filter(self, names: Sequence[str], keep: bool) -> Value:
        if isinstance(self.data_type, StructType):
            retained = [
                field for field in self.data_type if (field.name in names) == keep
            ]
            return Value(
                F.struct(
                    *[self.column.getField(f.name).alias(f.name) for f in retained]
                ),
                StructType(retained),
            )
        members = self._as_map()
        names_array = string_array(names)
        retained = F.map_filter(
            members.column, lambda key, _: F.array_contains(names_array, key) == keep
        )
        return Value(retained, members.data_type)


@dataclass(frozen=True)
class Records:
    """A DataFrame of records being processed by a job.

    Column ``fields`` holds the data: a struct if all records share one schema, otherwise a map. ``stage`` and
    ``error`` are null until a record fails, and then say where and why; only the first failure is kept. All other
    columns are metadata, such as ``job_id`` or ``source_line``, which transformers never modify.

    Failed records stay in the DataFrame, so one pass computes both outputs and no record is lost.
    """

    frame: DataFrame

    @classmethod
    def from_table(cls, df: DataFrame, metadata_cols: Sequence[str] = ()) -> Records:
        """Create one record per row, using all columns except ``metadata_cols`` as its fields."""
        fields_sql = ", ".join(
            quoted(name) for name in df.columns if name not in metadata_cols
        )
        status_exprs = ("string(NULL) AS stage", "string(NULL) AS error")
        return cls(
            df.selectExpr(
                *map(quoted, metadata_cols),
                f"struct({fields_sql}) AS fields",
                *status_exprs,
            )
        )

    @classmethod
    def from_json(cls, df: DataFrame, json_col: str = "doc") -> Records:
        """Parse one record per row from ``json_col``. Anything other than a JSON object fails; an object that
        exceeds the parser's limits also fails, with a separate error message."""
        parsed = with_parsed_object(df, quoted(json_col), "fields")
        error_sql = f"IF(fields IS NULL, coalesce({limit_error_sql(quoted(json_col))}, 'Invalid record'), NULL)"
        with_stage = parsed.selectExpr(
            "*", f"IF(fields IS NULL, '{EXTRACT}', NULL) AS stage"
        )
        return cls(
            with_materialized_column(with_stage, "error", F.expr(error_sql)).drop(
                json_col
            )
        )

    def union(self, *others: Records) -> Records:
        """Union with other records that have the same metadata columns and ``fields`` type."""
        return Records(
            reduce(
                DataFrame.unionByName, [records.frame for records in others], self.frame
            )
        )

    @property
    def fields(self) -> Value:
        return Value(F.expr("fields"), self.frame.schema["fields"].dataType)

    @property
    def metadata(self) -> list[str]:
        return [name for name in self.frame.columns if name not in _RESERVED_COLUMNS]

    def with_fields(self, fields: Column) -> Records:
        return Records(self.frame.withColumn("fields", fields))

    def with_metadata(self, **columns: Column) -> Records:
        return Records(self.frame.withColumns(columns))

    def drop(self, *metadata_cols: str) -> Records:
        return Records(self.frame.drop(*metadata_cols))

    def reject(self, error: Column, stage: str = TRANSFORM) -> Records:
        """Mark passing records as failed where ``error`` is not null."""
        with_error = self.frame.withColumn("error", F.coalesce("error", error))
        return Records(
            with_error.withColumn(
                "stage", F.expr(f"coalesce(stage, IF(error IS NULL, NULL, '{stage}'))")
            )
        )

    def or_raise(self) -> Records:
        """Fail fast: any action on the result raises the first record error it encounters."""
        checked = self.frame.where(
            f"IF(stage != '{EMPTY_INPUT}', raise_error(error), stage IS NULL)"
        )
        return Records(
            checked.withColumns(
                dict.fromkeys(("stage", "error"), F.expr("string(NULL)"))
            )
        )

    def stored(self) -> Records:
        """Materialize the records to a scratch table so that they are not parsed again for each output."""
        return Records(materialize(self.frame, "records"))

    def passing(self) -> Records:
        return Records(self.frame.where("stage IS NULL"))

    def failures(self) -> DataFrame:
        """Return the metadata, stage and error of failed rows. Field values are omitted, as they may be sensitive."""
        return self.frame.where(f"stage != '{EMPTY_INPUT}'").drop("fields")

    def to_table(self) -> DataFrame:
        """Return the passing records with one column per field; schemaless fields remain a single map column."""
        data_type = self.fields.data_type
        if not isinstance(data_type, StructType):
            return self.passing().frame.drop("stage", "error")
        metadata_cols = [
            quoted(name) for name in self.metadata if name not in data_type.names
        ]
        return self.passing().frame.select(*metadata_cols, "fields.*")


Transformer = Callable[[Records], Records]


def string_array(strings: Sequence[str]) -> Column:
    """Build an array literal that is typed as ``array<string>`` even when empty."""
    return (
        F.array(*map(F.lit, strings))
        if strings
        else F.expr("CAST(array() AS array<string>)")
    )
