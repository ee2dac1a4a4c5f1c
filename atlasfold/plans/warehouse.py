"""Publish every combined table under a name in a catalog database.

A table's files are written whole to a new folder; then the catalog entry is
pointed there, so a failed write leaves the old contents.  Only where columns or
comments change is the entry made anew, between two quick catalog calls.  Entries of components that a run does not have stay as they
are.  Earlier folders are kept; their owner may expire them.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from atlasfold.plans import publish, refresh
from atlasfold.plans.stages import Stages

SUMMARY = "component string, table_name string, column_name string, data_type string, description string, n_rows bigint"


def table_name(component: str) -> str:
    """A catalog name that no other component has, even without regard to case.

    Small letters, digits and underscores, as every catalog takes them, then
    the start of a hash of the exact component text.
    """
    plain = re.sub("[^0-9a-z]+", "_", component.lower()).strip("_")
    return f"{plain or 'component'}_{hashlib.sha256(component.encode()).hexdigest()[:8]}"


def point_table(spark: SparkSession, name: str, folder: str, schema: T.StructType) -> None:
    """Make the catalog table ``name`` show the Parquet files in ``folder``.

    With an unchanged schema this is a single change of the entry.
    """
    if spark.catalog.tableExists(name) and spark.table(name).schema == schema:
        quoted = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(name)
        return
    # The table is external, so dropping its entry deletes no files.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=schema)


def publish_catalog_tables(stages: Stages, database: str, folder: str, parallelism: int = 8) -> DataFrame:
    """Write and name the table of every accepted component; returns the columns that the catalog then holds.

    Files go below ``folder``.  Nothing is written if column names would collide.
    """
    spark = stages.spark
    publish.check_collisions(stages)
    specs = publish.collect_catalog(stages)
    run = uuid.uuid4().hex
    staging = refresh.staging_path(spark, run)
    staged = refresh.write_staging(stages, staging)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def write_one(component: str) -> list[tuple]:
        name, table = table_name(component), publish.project_component(staged, component, specs[component])
        path = f"{folder.rstrip('/')}/{name}/{run}"
        table.write.parquet(path)
        point_table(spark, f"{database}.{name}", path, T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in table.schema]))
        held = spark.table(f"{database}.{name}")
        rows = held.count()
        return [(component, name, f.name, f.dataType.simpleString(), f.metadata.get("comment"), rows) for f in held.schema]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        columns = [row for rows in pool.map(write_one, sorted(specs)) for row in rows]
    publish.remove_staged(spark, staging)
    # One row per column of each table.
    return spark.createDataFrame(columns, SUMMARY)
