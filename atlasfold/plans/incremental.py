"""Incremental refresh: bring published tables up to date by re-reading only what changed.

Every refresh also writes a small state table, one row per chosen manifest:
its center, version, a fingerprint of its raw records, its component and its
rejection reason, plus a fingerprint of the data model and column notes.  The
next run compares today's chosen manifests with that state:

* a manifest with the same center, version and record fingerprint is
  *unchanged*: its outcome is taken from the state and its rows from the
  published table, so it is never parsed again;
* every other chosen manifest (new pick, new version, new content) is parsed,
  reviewed and conformed as in a full refresh;
* rows of manifests no longer chosen or accepted simply are not carried over.

Kept rows lose their file facts and release columns and are enriched again
with today's inventory and releases, so changed facts are corrected
everywhere.  The new tables are written to a staging folder first; a small
marker then names the staging folder, and only after that are the published
tables, the report and the state replaced.  A run that stops before the
marker leaves everything as it was; a run that stops after it is completed
by the next start from the staged files, so no row is lost or doubled.

If the data model or the notes changed, or no state exists, a full refresh
runs instead, since every schema may have changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from atlasfold.config import DEFAULT_CONFIG, ConsolidationConfig
from atlasfold.operators import validation
from atlasfold.operators.util import broadcast_if, checkpoint_dir, materialize
from atlasfold.plans import publish
from atlasfold.plans import refresh as full
from atlasfold.plans.stages import Inputs, Stages

STATE = "_state"
#: Manifests of a component whose ids every task may get, about 50 MB.
FEW_MANIFESTS = 500_000


def state_path(target_root: str, name: str) -> str:
    return f"{target_root.rstrip('/')}/{STATE}/{name}"


def record_fingerprints(records: DataFrame) -> DataFrame:
    """manifest_id, content_hash: an order-free fingerprint of each file's records.

    XOR of per-record hashes plus the record count is a combinable aggregate,
    so it runs with map-side partial aggregation and no manifest is gathered
    in one task.
    """
    return records.groupBy("manifest_id").agg(
        F.concat_ws(
            ":",
            F.count(F.lit(1)).cast("string"),
            F.bit_xor(F.xxhash64("record_no", "record")).cast("string"),
        ).alias("content_hash")
    )


def dictionary_fingerprint(inputs: Inputs) -> str:
    """Fingerprint of the data model and the column notes (both small)."""
    model = inputs.data_model
    notes = inputs.column_notes

    def fingerprint(table: DataFrame) -> str:
        # As JSON with its nulls, a text that moves to an empty neighbouring column changes the hash.
        row = F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})
        n, h = table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(row))).first()
        return f"{n}:{h}"

    return f"{fingerprint(model)}:{fingerprint(notes)}"


def manifest_state(stages: Stages, reviewed: DataFrame, fingerprint: str) -> DataFrame:
    """The state rows for reviewed manifests."""
    hashes = record_fingerprints(stages.chosen_records)
    return reviewed.join(hashes, "manifest_id", "left").select(
        "manifest_id",
        "center",
        "version",
        F.coalesce(F.col("content_hash"), F.lit("0:0")).alias("content_hash"),
        "component",
        "reason",
        F.lit(fingerprint).alias("dictionary_hash"),
    )


def write_state(state: DataFrame, target_root: str) -> None:
    publish.overwrite_table(state, state_path(target_root, "manifests"))


def full_refresh_with_state(
    spark: SparkSession, inputs: Inputs, target_root: str, config: ConsolidationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """A full refresh that also records the state the next incremental run needs."""
    full.validate_inputs(inputs)
    stages = Stages(inputs, config)
    summary = full.publish_components(stages, target_root)
    full.write_rejected_report(stages, f"{target_root.rstrip('/')}/_reports")
    state = materialize(manifest_state(stages, stages.reviewed, dictionary_fingerprint(inputs)))
    write_state(state, target_root)
    return summary


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return publish.read_table(spark, path)
    except AnalysisException:
        return None


def _carried_rows(spark: SparkSession, target_root: str, kept: DataFrame, specs: dict) -> DataFrame | None:
    """Rows of unchanged accepted manifests, read back from the published tables.

    Each table's attribute columns become the published-cells array again;
    file facts and releases are dropped, to be joined afresh.  The manifests'
    ids go to the tables' rows, of which one manifest may have a large share.
    """
    frames = []
    kept_by_component = {r["component"]: r["count"] for r in kept.groupBy("component").count().collect()}
    for component in sorted(kept_by_component):
        cols = specs.get(component)
        table = _read_or_none(spark, publish.table_path(target_root, component))
        if cols is None or table is None:
            return None
        attr_cols = [c.column_name for c in cols if c.source == "pub"]
        expected = [c.column_name for c in cols]
        if table.columns != expected:
            return None
        ids = kept.where(F.col("component") == component).select(
            F.col("manifest_id").alias("_mid"), "is_assay", "is_accessory"
        )
        ids = broadcast_if(ids, kept_by_component[component] <= FEW_MANIFESTS)
        names = {c.name: c.column_name for c in cols}
        rows = table.join(ids, table["Manifest_Id"] == ids["_mid"])
        entity = names.get("entityId") if "entityId" in [c.name for c in cols if c.source == "pub"] else None
        link = names.get("Accessory Synapse ID")
        frames.append(
            rows.select(
                F.lit(component).alias("component"),
                F.array(*[F.col(f"`{c}`") for c in attr_cols]).alias("pub"),
                F.col("Center").alias("center"),
                F.col("Manifest_Id").alias("manifest_id"),
                F.col("Manifest_Version").alias("version"),
                "is_assay",
                "is_accessory",
                (F.col(f"`{entity}`") if entity else F.lit(None).cast("string")).alias("entity_id"),
                (F.col(f"`{link}`") if link else F.lit(None).cast("string")).alias("link_id"),
            ).distinct()
        )
    if not frames:
        return spark.createDataFrame(
            [],
            "component string, pub array<string>, center string, manifest_id string, version bigint, "
            "is_assay boolean, is_accessory boolean, entity_id string, link_id string",
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _finish_pending(spark: SparkSession, target_root: str) -> None:
    """Complete a swap that a stopped run had staged."""
    marker = _read_or_none(spark, state_path(target_root, "pending"))
    if marker is None:
        return
    rows = marker.collect()
    if not rows:
        return
    staging = rows[0]["staging"]
    components = [r["component"] for r in rows if r["component"] is not None]
    _swap(spark, target_root, staging, components)


def _swap(spark: SparkSession, target_root: str, staging: str, components: list[str]) -> None:
    for component in components:
        table = publish.read_table(spark, f"{staging}/tables/{component}")
        publish.overwrite_table(table, publish.table_path(target_root, component))
    report = publish.read_table(spark, f"{staging}/rejected")
    publish.overwrite_table(report, f"{target_root.rstrip('/')}/_reports/{full.REJECTED_REPORT}")
    state = publish.read_table(spark, f"{staging}/state")
    write_state(state, target_root)
    empty = spark.createDataFrame([], "staging string, component string")
    publish.overwrite_table(empty, state_path(target_root, "pending"))


def incremental_refresh(
    spark: SparkSession,
    tables: str | Inputs,
    target_root: str,
    config: ConsolidationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Update the tables under ``target_root``; returns the refresh summary."""
    inputs = tables if isinstance(tables, Inputs) else Inputs(spark, tables, check_keys=True)
    full.validate_inputs(inputs)
    _finish_pending(spark, target_root)

    previous = _read_or_none(spark, state_path(target_root, "manifests"))
    fingerprint = dictionary_fingerprint(inputs)
    if previous is None or previous.where(F.col("dictionary_hash") != fingerprint).limit(1).count():
        return full_refresh_with_state(spark, inputs, target_root, config)

    base = Stages(inputs, config)
    today = base.chosen.join(record_fingerprints(base.chosen_records), "manifest_id", "left").withColumn(
        "content_hash", F.coalesce(F.col("content_hash"), F.lit("0:0"))
    )
    unchanged = materialize(
        today.join(
            previous.select("manifest_id", "center", "version", "content_hash", "component", "reason"),
            ["manifest_id", "center", "version", "content_hash"],
        )
    )
    changed_ids = today.join(unchanged.select("manifest_id"), "manifest_id", "left_anti").select("manifest_id")

    probe = Stages(inputs, config, only_manifests=changed_ids)
    changed_reviewed = probe.reviewed
    reviewed = unchanged.select("manifest_id", "center", "version", "component", "reason").unionByName(
        changed_reviewed.select("manifest_id", "center", "version", "component", "reason")
    )
    accepted = materialize(validation.accepted_manifests(reviewed, config))
    rejected = validation.rejected_manifests(reviewed)

    kept = accepted.join(unchanged.select("manifest_id"), "manifest_id", "left_semi")
    catalog_stages = Stages(inputs, config, only_manifests=changed_ids, accepted_override=accepted)
    specs = publish.collect_catalog(catalog_stages)
    carried = _carried_rows(spark, target_root, kept, specs)
    if carried is None:
        return full_refresh_with_state(spark, inputs, target_root, config)

    stages = Stages(
        inputs, config, only_manifests=changed_ids, accepted_override=accepted, carried_rows=carried
    )
    publish.check_collisions(stages)
    run_id = uuid.uuid4().hex
    staging = f"{checkpoint_dir(spark).rstrip('/')}/incremental-{run_id}"
    staged = full.write_staging(stages, f"{staging}/rows")
    for component, cols in specs.items():
        publish.safe_sink_name(component)
        publish.overwrite_table(
            publish.project_component(staged, component, cols), f"{staging}/tables/{component}"
        )
    publish.overwrite_table(rejected, f"{staging}/rejected")
    state = unchanged.select(
        "manifest_id", "center", "version", "content_hash", "component", "reason"
    ).unionByName(
        changed_reviewed.join(
            record_fingerprints(probe.chosen_records), "manifest_id", "left"
        ).select(
            "manifest_id",
            "center",
            "version",
            F.coalesce(F.col("content_hash"), F.lit("0:0")).alias("content_hash"),
            "component",
            "reason",
        )
    ).withColumn("dictionary_hash", F.lit(fingerprint))
    publish.overwrite_table(state, f"{staging}/state")

    marker = spark.createDataFrame(
        [(staging, c) for c in sorted(specs)] or [(staging, None)], "staging string, component string"
    )
    publish.overwrite_table(marker, state_path(target_root, "pending"))
    _swap(spark, target_root, staging, sorted(specs))

    summary_rows = publish.read_table(spark, f"{staging}/rows")
    counts = summary_rows.groupBy("component").agg(F.count(F.lit(1)).alias("n_rows"))
    manifests = accepted.groupBy("component", "is_assay").agg(F.count(F.lit(1)).alias("n_manifests"))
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
