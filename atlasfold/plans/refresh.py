"""The nightly full refresh: publish one table per component, plus the rejection report.

Order of work:

1. read and check all seven inputs (schemas, unique inventory ids, model keys);
2. build every stage lazily and collect the small schema catalog;
3. stop before writing anything if published column names would collide;
4. write the de-duplicated rows of all components once, partitioned by
   component, to a staging table in the shared checkpoint folder;
5. replace each component's table with its typed, documented projection of
   the staging table (partition pruning reads only that component), a few
   components at a time, and remove the staging table;
6. replace the rejected-manifest report.

Tables of components absent from the run are not touched.  A table is replaced
only once its successor is written whole, so a rerun after a stop produces the
same tables without duplicates.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasfold.config import DEFAULT_CONFIG, ConsolidationConfig
from atlasfold.operators.util import checkpoint_dir, materialize
from atlasfold.plans import publish
from atlasfold.plans.stages import Inputs, Stages

REJECTED_REPORT = "rejected_manifests"


def staging_path(spark: SparkSession, run_id: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/staging-{run_id}"


def write_staging(stages: Stages, path: str, components: list[str] | None = None) -> DataFrame:
    """Write the distinct rows of the given (default: all) components once, partitioned by component."""
    rows = stages.distinct_rows
    if components is not None:
        rows = rows.where(F.col("component").isin(components))
    rows.write.mode("errorifexists").partitionBy("component").parquet(path)
    return stages.spark.read.parquet(path)


def publish_components(
    stages: Stages,
    target_root: str,
    components: list[str] | None = None,
    parallelism: int = 8,
    run_id: str | None = None,
) -> DataFrame:
    """Write the tables of the given (default: all accepted) components.

    Returns the run summary: component, is_assay, n_manifests, n_rows,
    n_columns.
    """
    spark = stages.spark
    publish.check_collisions(stages)
    specs = publish.collect_catalog(stages, components)
    if components is not None:
        missing = sorted(set(components) - set(specs))
        if missing:
            raise KeyError(f"no accepted manifest has component(s) {missing}")
    for c in specs:
        publish.safe_sink_name(c)
    run_id = run_id or uuid.uuid4().hex
    staging = staging_path(spark, run_id)
    staged = write_staging(stages, staging, components)

    def write_one(component: str) -> None:
        table = publish.project_component(staged, component, specs[component])
        publish.overwrite_table(table, publish.table_path(target_root, component))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for f in [pool.submit(write_one, c) for c in sorted(specs)]:
            f.result()

    counts = staged.groupBy("component").agg(F.count(F.lit(1)).alias("n_rows"))
    manifests = (
        stages.accepted.where(F.col("component").isin(list(specs)))
        .groupBy("component", "is_assay")
        .agg(F.count(F.lit(1)).alias("n_manifests"))
    )
    widths = spark.createDataFrame(
        [(c, len(cols)) for c, cols in specs.items()], "component string, n_columns bigint"
    )
    summary = materialize(
        manifests.join(counts, "component", "left")
        .join(widths, "component")
        .select(
            "component",
            "is_assay",
            F.col("n_manifests").cast("long"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
            F.col("n_columns").cast("long"),
        )
    )
    publish.remove_staged(spark, staging)
    return summary


def write_rejected_report(stages: Stages, report_root: str) -> str:
    path = f"{report_root.rstrip('/')}/{REJECTED_REPORT}"
    publish.overwrite_table(stages.rejected, path)
    return path


def refresh(
    spark: SparkSession,
    tables: str | Inputs,
    target_root: str,
    report_root: str | None = None,
    config: ConsolidationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Full refresh of every component table under ``target_root``.

    The rejected-manifest report goes to ``report_root`` (default: the
    ``_reports`` folder under the target root, which no component can name,
    see :func:`publish.safe_sink_name`).  Returns the run summary.
    """
    inputs = tables if isinstance(tables, Inputs) else Inputs(spark, tables, check_keys=True)
    validate_inputs(inputs)
    stages = Stages(inputs, config)
    summary = publish_components(stages, target_root)
    write_rejected_report(stages, report_root or f"{target_root.rstrip('/')}/_reports")
    return summary


def validate_inputs(inputs: Inputs) -> None:
    """Touch every input so schema and key checks run before any work."""
    for name in (
        "file_view",
        "manifest_records",
        "released_entities",
        "projects",
        "centers",
        "data_model",
        "column_notes",
    ):
        getattr(inputs, name)
