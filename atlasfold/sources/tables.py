"""Readers for the job's input tables, each checked against its declared schema.

Inputs live in one folder as ``<name>.parquet`` (or another format Spark can
read).  Every reader projects the declared columns, so only they reach the scan,
and fails fast with a clear message when the stored schema disagrees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("projectId", T.StringType()),
        T.StructField("parentId", T.StringType()),
        T.StructField("createdOn", T.TimestampType()),
        T.StructField("modifiedOn", T.TimestampType()),
        T.StructField("createdBy", T.LongType()),
        T.StructField("modifiedBy", T.LongType()),
        T.StructField("currentVersion", T.LongType()),
        T.StructField("dataFileHandleId", T.LongType()),
        T.StructField("dataFileSizeBytes", T.LongType()),
        T.StructField("dataFileMD5Hex", T.StringType()),
        T.StructField("dataFileConcreteType", T.StringType()),
        T.StructField("dataFileBucket", T.StringType()),
        T.StructField("dataFileKey", T.StringType()),
    ]
)

MANIFEST_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("manifest_id", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

RELEASED_ENTITIES_SCHEMA = T.StructType(
    [
        T.StructField("entityId", T.StringType()),
        T.StructField("Data_Release", T.StringType()),
        T.StructField("CDS_Release", T.StringType()),
    ]
)

PROJECTS_SCHEMA = T.StructType(
    [
        T.StructField("projectId", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

CENTERS_SCHEMA = T.StructType(
    [
        T.StructField("center_name", T.StringType()),
        T.StructField("center_code", T.StringType()),
    ]
)

DATA_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_pos", T.LongType()),
        T.StructField("Attribute", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("DependsOn", T.StringType()),
        T.StructField("Valid_Values", T.StringType()),
        T.StructField("Required", T.BooleanType()),
        T.StructField("Parent", T.StringType()),
        T.StructField("Validation_Rules", T.StringType()),
    ]
)

COLUMN_NOTES_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


class InvalidInput(ValueError):
    """An input table breaks a key rule the job depends on."""


def conform_to_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns in order, failing on a missing or mistyped one.

    Names are matched exactly; the check is on the plan's schema only and
    reads no data.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name!r}")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"column {f.name!r} is {actual[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])


@dataclass(frozen=True)
class TableFolder:
    """A folder holding one dataset per input table, ``<name><suffix>``."""

    root: str
    fmt: str = "parquet"
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.format(self.fmt).load(self.path(name))


def _folder(tables: TableFolder | str) -> TableFolder:
    return tables if isinstance(tables, TableFolder) else TableFolder(tables)


def require_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Fail when the key column is null or repeated (one aggregation job)."""
    bad = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col(key).isNull() | (F.col("n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0]
        what = "null" if row[key] is None else f"repeated ({row['n']} times): {row[key]!r}"
        raise InvalidInput(f"{table}.{key} must be non-null and unique; found {what}")


def scan_file_view(spark: SparkSession, tables: TableFolder | str, check_keys: bool = False) -> DataFrame:
    """The entity inventory under its declared sixteen-column schema.

    With ``check_keys`` the id column is verified non-null and unique before
    the frame is returned; dirty values elsewhere pass through untouched.
    """
    folder = _folder(tables)
    df = conform_to_schema(folder.load(spark, "file_view"), FILE_VIEW_SCHEMA, "file_view")
    if check_keys:
        require_unique_key(df, "id", "file_view")
    return df


def scan_manifest_records(spark: SparkSession, tables: TableFolder | str) -> DataFrame:
    """Raw manifest text, one row per CSV record."""
    folder = _folder(tables)
    return conform_to_schema(
        folder.load(spark, "manifest_records"), MANIFEST_RECORDS_SCHEMA, "manifest_records"
    )


def scan_released_entities(spark: SparkSession, tables: TableFolder | str) -> DataFrame:
    """Release membership as stored: repeats and null keys are kept."""
    folder = _folder(tables)
    return conform_to_schema(
        folder.load(spark, "released_entities"), RELEASED_ENTITIES_SCHEMA, "released_entities"
    )


def scan_projects(spark: SparkSession, tables: TableFolder | str) -> DataFrame:
    folder = _folder(tables)
    return conform_to_schema(folder.load(spark, "projects"), PROJECTS_SCHEMA, "projects")


def scan_centers(spark: SparkSession, tables: TableFolder | str) -> DataFrame:
    folder = _folder(tables)
    return conform_to_schema(folder.load(spark, "centers"), CENTERS_SCHEMA, "centers")


def scan_column_notes(spark: SparkSession, tables: TableFolder | str) -> DataFrame:
    folder = _folder(tables)
    return conform_to_schema(
        folder.load(spark, "column_notes"), COLUMN_NOTES_SCHEMA, "column_notes"
    )


def scan_data_model(spark: SparkSession, tables: TableFolder | str, check_keys: bool = True, name: str = "data_model") -> DataFrame:
    """The attribute dictionary, without rows whose Attribute is null.

    ``name`` may give the table of another version of the dictionary.

    ``model_pos`` fixes which of several equal labels counts first, so it is
    checked to be non-null and unique over all rows (a small table, so the
    check is cheap).
    """
    folder = _folder(tables)
    df = conform_to_schema(folder.load(spark, name), DATA_MODEL_SCHEMA, name)
    if check_keys:
        require_unique_key(df, "model_pos", name)
    return df.where(F.col("Attribute").isNotNull())
