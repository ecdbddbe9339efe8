"""Declared schemas of the input tables and checked, column-pruned reads.

The analyses read five tables: ``members`` (one row per account), ``assignments``
(one row per exposure of an account to an experiment arm), ``activity`` (the large
event log), ``normal_cdf`` (a lookup table of the standard normal distribution
function) and ``experiment_specs`` (per-experiment analysis settings).

Reads are lazy. :func:`read_checked` compares the file schema with the declared
one before any data is read: a missing or mistyped column fails the load, extra
columns are ignored, and the result carries the declared columns in order, so
Catalyst can prune everything a plan does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEMBERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("activated_at", T.TimestampNTZType()),
    T.StructField("state", T.StringType()),
])

ASSIGNMENTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("experiment_group", T.StringType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
    T.StructField("location", T.StringType()),
    T.StructField("device", T.StringType()),
])

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

NORMAL_CDF_SCHEMA = T.StructType([
    T.StructField("score", T.DecimalType(18, 3)),
    T.StructField("value", T.DoubleType()),
])

EXPERIMENT_SPECS_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("control_arm", T.StringType()),
    T.StructField("treatment_arm", T.StringType()),
    T.StructField("starts_at", T.TimestampNTZType()),
    T.StructField("ends_at", T.TimestampNTZType()),
    T.StructField("cutoff_at", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
])

SCHEMAS = {
    "members": MEMBERS_SCHEMA,
    "assignments": ASSIGNMENTS_SCHEMA,
    "activity": ACTIVITY_SCHEMA,
    "normal_cdf": NORMAL_CDF_SCHEMA,
    "experiment_specs": EXPERIMENT_SPECS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Fail on a missing or mistyped column; return the declared columns in order."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_checked(spark: SparkSession, path: str, schema: T.StructType, name: str = "table") -> DataFrame:
    """Read Parquet at ``path`` and check it against ``schema`` (footer only, no data scan)."""
    return check_schema(spark.read.parquet(path), schema, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, name), SCHEMAS[name], name)


class Tables:
    """The input tables of an analysis as lazy DataFrames.

    Tables passed in are used as they are; with a ``reader``, any other table is opened
    (schema checked, no data read) on first use, so an analysis touches only its inputs.
    """

    NAMES = ("members", "assignments", "activity", "normal_cdf", "experiment_specs")

    def __init__(self, members: DataFrame | None = None, assignments: DataFrame | None = None,
                 activity: DataFrame | None = None, normal_cdf: DataFrame | None = None,
                 experiment_specs: DataFrame | None = None, reader=None):
        self._frames = {"members": members, "assignments": assignments, "activity": activity,
                        "normal_cdf": normal_cdf, "experiment_specs": experiment_specs}
        self._reader = reader

    def _get(self, name: str) -> DataFrame | None:
        if self._frames[name] is None and self._reader is not None:
            self._frames[name] = self._reader(name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced (the others still come from the same reader)."""
        merged = {**self._frames, **frames}
        return Tables(**merged, reader=self._reader)

    members = property(lambda self: self._get("members"))
    assignments = property(lambda self: self._get("assignments"))
    activity = property(lambda self: self._get("activity"))
    normal_cdf = property(lambda self: self._get("normal_cdf"))
    experiment_specs = property(lambda self: self._get("experiment_specs"))


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """The five tables stored as ``<name>.parquet`` under ``data_dir``, each opened on first use."""
    return Tables(reader=lambda name: read_table(spark, data_dir, name))
