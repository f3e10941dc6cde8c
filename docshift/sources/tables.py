"""Reading migration tables with their declared schemas.

Every stage reads its inputs through :class:`Tables`: a table is read by
name from a base location, checked against its declared schema (a missing
column or a column stored with another type fails the job before anything
is written), and empty strings become NULL. Reads are lazy: filters and
column selections applied later reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from docshift.functions.columns import blanks_to_null, in_range
from docshift.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared columns and types."""


def schema_problems(have: dict[str, str], declared: dict[str, str]) -> list[str]:
    """Declared columns that are missing or stored with another type."""
    return [f"missing column {name}" if name not in have else f"column {name} is {have[name]}, declared {kind}"
            for name, kind in declared.items() if have.get(name) != kind]


def _types(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    if problems := schema_problems(_types(stored), _types(declared)):
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def _stored_type(kind: pa.DataType) -> str:
    """Spark's name of a type found in a Parquet file."""
    if pa.types.is_timestamp(kind):
        return "timestamp" if kind.tz else "timestamp_ntz"
    if pa.types.is_decimal(kind):
        return f"decimal({kind.precision},{kind.scale})"
    return {"int64": "bigint", "int32": "int", "large_string": "string"}.get(str(kind), str(kind))


def check_files(spark: SparkSession, name: str, files: list[str], declared: StructType) -> None:
    """Compare the schema of every file of a table with the declared one.

    Spark takes a table's schema from one file and reads a column that another lacks as
    NULL. So the tasks of a small job read the footers of all files. Files in a store
    that only Spark opens are looked at one by one.
    """
    want = _types(declared)

    def footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for file in batch["file"]:
                try:
                    store, path = pyarrow.fs.FileSystem.from_uri(file)
                    schema = pyarrow.parquet.read_schema(path, filesystem=store)
                    found.append("; ".join(schema_problems({f.name: _stored_type(f.type) for f in schema}, want)))
                except (pa.ArrowInvalid, NotImplementedError, OSError):
                    found.append(None)
            yield batch.assign(problems=found)

    tasks = min(len(files), spark.sparkContext.defaultParallelism * 4)
    checked = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks).mapInPandas(
        footers, "file string, problems string").filter("problems IS NULL OR problems <> ''").limit(1000)
    for row in checked.collect():
        if row["problems"]:
            raise SchemaMismatch(f"table {name}, file {row['file']}: {row['problems']}")
        check_schema(f"{name}, file {row['file']}", spark.read.parquet(row["file"]).schema, declared)


def read_raw(spark: SparkSession, path: str, name: str,
             schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table with its declared schema, values as stored."""
    declared = schema or SCHEMAS[name]
    stored = spark.read.parquet(path)
    check_schema(name, stored.schema, declared)
    if len(files := stored.inputFiles()) > 1:
        check_files(spark, name, files, declared)
    return spark.read.schema(declared).parquet(path)


def read_declared(spark: SparkSession, path: str, name: str,
                  schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table with its declared schema, blanks as NULL."""
    return blanks_to_null(read_raw(spark, path, name, schema))


class Tables:
    """Lazily read, schema-checked tables under one base location.

    ``overrides`` maps a table name to a DataFrame or a path, so a stage can
    run against staging written by an earlier stage.
    """

    def __init__(self, spark: SparkSession, base: str,
                 overrides: dict[str, DataFrame | str] | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        o = self._overrides.get(name)
        return o if isinstance(o, str) else f"{self.base}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        o = self._overrides.get(name)
        if isinstance(o, DataFrame):
            return o
        if name not in self._cache:
            self._cache[name] = read_declared(self.spark, self.path(name), name)
        return self._cache[name]

    def where(self, name: str, condition: Column) -> DataFrame:
        """Rows of ``name`` meeting ``condition``, filtered *before* empty
        strings become NULL so the predicate reaches the Parquet scan as a
        pushed filter. Only for conditions that mean the same on stored and
        cleaned values: comparisons with non-empty literals, ranges and NULL
        tests of non-string columns."""
        o = self._overrides.get(name)
        if isinstance(o, DataFrame):
            return o.filter(condition)
        raw = read_raw(self.spark, self.path(name), name)
        return blanks_to_null(raw.filter(condition))

    def with_tables(self, **tables: DataFrame | str) -> "Tables":
        merged = {**self._overrides, **tables}
        return Tables(self.spark, self.base, merged)


def scoped_scan(df: DataFrame, scope_from: int | None = None, scope_to: int | None = None,
                key: str = "scope_id") -> DataFrame:
    """Rows whose scope key lies in the inclusive range; a NULL key never
    qualifies. The predicate is a plain column comparison, so it is pushed
    into the Parquet scan and skips row groups by their min/max."""
    return df.filter(in_range(df[key], scope_from, scope_to))
