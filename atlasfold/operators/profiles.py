"""Audit and profiling reports over the consolidation's intermediate results.

Each report is a grouped aggregation with partial (map-side) aggregation, or
an anti/semi join against a key set; none groups raw rows per manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasfold.config import DEFAULT_CONFIG, ConsolidationConfig
from atlasfold.functions.text import normalize_label
from atlasfold.operators.parsing import ParsedManifests, attach_to_blocks


def component_row_counts(accepted: DataFrame, status: DataFrame) -> DataFrame:
    rows = status.select("manifest_id", "n_data_rows")
    return (
        accepted.join(rows, "manifest_id", "left")
        .groupBy("component", "center")
        .agg(
            F.count(F.lit(1)).alias("n_manifests"),
            F.coalesce(F.sum("n_data_rows"), F.lit(0)).cast("long").alias("n_rows"),
        )
    )


def center_manifest_summary(
    centers: DataFrame, picks: DataFrame, names: DataFrame, accepted: DataFrame, rejected: DataFrame, status: DataFrame
) -> DataFrame:
    center_list = centers.select(F.col("center_name").alias("center")).distinct()
    folders = (
        picks.join(names.select("projectId", F.col("project_name").alias("center")), "projectId")
        .groupBy("center")
        .agg(F.count(F.lit(1)).alias("n_folders"))
    )
    acc = (
        accepted.join(status.select("manifest_id", "n_data_rows"), "manifest_id", "left")
        .groupBy("center")
        .agg(
            F.count(F.lit(1)).alias("n_accepted"),
            F.coalesce(F.sum("n_data_rows"), F.lit(0)).alias("n_rows"),
        )
    )
    rej = rejected.groupBy("center").agg(F.count(F.lit(1)).alias("n_rejected"))
    out = center_list.join(folders, "center", "left").join(acc, "center", "left").join(rej, "center", "left")
    return out.select(
        "center",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("n_folders", "n_accepted", "n_rejected", "n_rows")
        ],
    )


def participant_profiles(rows: DataFrame, participant: str, lists: dict[str, str]) -> DataFrame:
    """For each participant, the sorted distinct values of every column of ``lists``, each under its new name.

    Values are made distinct before they are gathered, so a participant whom
    very many rows name costs no more than what these rows say.
    """
    said = F.array(*(F.struct(F.lit(name).alias("list"), F.col(f"`{column}`").alias("value")) for column, name in lists.items()))
    values = (
        rows.select(F.col(f"`{participant}`").alias("participant_id"), F.explode(said).alias("said"))
        .where("participant_id is not null and said.value is not null")
        .select("participant_id", "said.*")
        .distinct()
    )
    gathered = [F.sort_array(F.collect_list(F.when(F.col("list") == name, F.col("value")))).alias(name) for name in lists.values()]
    return values.groupBy("participant_id").agg(*gathered)


def attribute_fill_rates(rows: DataFrame, ordered: DataFrame) -> DataFrame:
    """n_rows, n_filled and their ratio per (component, attribute)."""
    per_pos = (
        rows.select("component", F.posexplode("values").alias("pos", "value"))
        .groupBy("component", (F.col("pos") + 1).cast("int").alias("ordinal"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_filled"))
    )
    return per_pos.join(F.broadcast(ordered), ["component", "ordinal"]).select(
        "component",
        "attribute",
        "n_rows",
        "n_filled",
        (F.col("n_filled") / F.col("n_rows")).cast("double").alias("fill_ratio"),
    )


def attribute_value_cardinality(rows: DataFrame, ordered: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per (component, attribute)."""
    per_pos = (
        rows.select("component", F.posexplode("values").alias("pos", "value"))
        .groupBy("component", (F.col("pos") + 1).cast("int").alias("ordinal"))
        .agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    )
    return per_pos.join(F.broadcast(ordered), ["component", "ordinal"]).select(
        "component", "attribute", F.col("approx_distinct").cast("long").alias("approx_distinct")
    )


def id_backfill_counts(rows: DataFrame) -> DataFrame:
    own = F.col("own_id").isNotNull()
    uuid = F.col("uuid").isNotNull()
    return rows.groupBy("component").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(own).alias("n_own_id"),
        F.count_if(~own & uuid).alias("n_from_uuid"),
        F.count_if(~own & ~uuid).alias("n_no_id"),
    )


def null_token_usage(parsed: ParsedManifests, per_manifest: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """How often each missing-value spelling occurs in kept cells, per component."""
    rows = attach_to_blocks(
        parsed.rows.select("manifest_id", "blk", "fields"),
        per_manifest.select("manifest_id", "component", "src"),
        parsed.blocks,
    )
    raw = rows.select(
        "component",
        F.explode(
            F.transform(F.col("src"), lambda p: F.when(p > 0, F.get(F.col("fields"), p - 1)))
        ).alias("value"),
    )
    return (
        raw.where(F.col("value").isin(list(config.null_tokens)))
        .groupBy("component", F.col("value").alias("token"))
        .agg(F.count(F.lit(1)).alias("n_cells"))
    )


def dropped_manifest_columns(parsed: ParsedManifests, per_manifest: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Header columns (first occurrences) that match no attribute, with fill counts."""
    headers = parsed.headers.select("manifest_id", "header")
    dropped = (
        per_manifest.select("manifest_id", "component", "attrs")
        .join(headers, "manifest_id")
        .select(
            "manifest_id",
            "component",
            "attrs",
            "header",
            F.posexplode("header").alias("pos", "column_name"),
        )
        .where(
            (F.array_position(F.col("header"), F.col("column_name")) == F.col("pos") + 1)
            & ~F.array_contains(F.col("attrs"), F.col("column_name"))
        )
        .select("manifest_id", "component", "column_name", (F.col("pos") + 1).cast("int").alias("col"))
    )
    positions = dropped.groupBy("manifest_id").agg(F.collect_list("col").alias("cols"))
    rows = attach_to_blocks(parsed.rows.select("manifest_id", "blk", "fields"), positions, parsed.blocks)
    filled = (
        rows.select("manifest_id", "fields", F.explode("cols").alias("col"))
        .where(~F.get(F.col("fields"), F.col("col") - 1).isin(list(config.null_tokens)))
        .groupBy("manifest_id", "col")
        .agg(F.count(F.lit(1)).alias("n_filled"))
    )
    return dropped.join(filled, ["manifest_id", "col"], "left").select(
        "manifest_id",
        "component",
        "column_name",
        F.coalesce(F.col("n_filled"), F.lit(0)).cast("long").alias("n_filled"),
    )


def missing_manifest_attributes(per_manifest: DataFrame) -> DataFrame:
    return per_manifest.select(
        "manifest_id",
        "component",
        F.explode(F.arrays_zip(F.col("attrs").alias("attribute"), F.col("src").alias("src"))).alias("a"),
    ).where(F.col("a.src") == 0).select("manifest_id", "component", F.col("a.attribute").alias("attribute"))


def entities_in_multiple_manifests(rows: DataFrame) -> DataFrame:
    pairs = rows.where(F.col("entity_id").isNotNull()).select(
        F.col("entity_id").alias("entityId"), "manifest_id", "component"
    ).distinct()
    return (
        pairs.groupBy("entityId")
        .agg(
            F.count_distinct("manifest_id").alias("n_manifests"),
            F.sort_array(F.collect_set("manifest_id")).alias("manifest_ids"),
            F.sort_array(F.collect_set("component")).alias("components"),
        )
        .where(F.col("n_manifests") >= 2)
    )


def unreleased_assay_files(assay_rows: DataFrame, active: DataFrame, released: DataFrame) -> DataFrame:
    ent = F.col("entity_id")
    active_ids = active.select(F.col("id").alias("entity_id"))
    released_ids = released.where(F.col("entityId").isNotNull()).select(
        F.col("entityId").alias("entity_id")
    ).distinct()
    return (
        assay_rows.where(ent.isNotNull())
        .join(active_ids, "entity_id", "left_semi")
        .join(released_ids, "entity_id", "left_anti")
        .groupBy("component", "center", F.col("entity_id").alias("entityId"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def manifest_entities_missing_from_view(assay_rows: DataFrame, active: DataFrame, files: DataFrame) -> DataFrame:
    active_ids = active.select(F.col("id").alias("entity_id"))
    missing = (
        assay_rows.where(F.col("entity_id").isNotNull())
        .join(active_ids, "entity_id", "left_anti")
        .groupBy("manifest_id", "component", "center", "entity_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    inventory = files.select(F.col("id").alias("entity_id"), F.lit(True).alias("in_inventory"))
    return missing.join(inventory, "entity_id", "left").select(
        "manifest_id",
        "component",
        "center",
        F.col("entity_id").alias("entityId"),
        "n_rows",
        F.coalesce(F.col("in_inventory"), F.lit(False)).alias("in_inventory"),
    )


def files_without_metadata(center_files: DataFrame, assay_rows: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    described = assay_rows.where(F.col("entity_id").isNotNull()).select(
        F.col("entity_id").alias("id")
    )
    is_manifest = F.coalesce(F.col("name").contains(config.manifest_marker), F.lit(False))
    return (
        center_files.where(~is_manifest)
        .join(described, "id", "left_anti")
        .select("id", "projectId", "center", "parentId", "dataFileSizeBytes")
    )


def release_file_totals(released: DataFrame, active: DataFrame, files: DataFrame) -> DataFrame:
    members = released.where(F.col("Data_Release").isNotNull()).select(
        "Data_Release", F.col("entityId").alias("id")
    ).distinct()
    sizes = active.select("id", F.col("dataFileSizeBytes").alias("size"), F.lit(True).alias("active"))
    known = files.select("id", F.lit(True).alias("known"))
    joined = members.join(sizes, "id", "left").join(known, "id", "left")
    return joined.groupBy("Data_Release").agg(
        F.count_if(F.col("active").isNotNull()).alias("n_files"),
        F.coalesce(F.sum(F.when(F.col("active").isNotNull(), F.col("size"))), F.lit(0))
        .cast("long")
        .alias("total_bytes"),
        F.count_if(F.col("id").isNotNull() & F.col("known").isNull()).alias("n_unknown"),
    )


def release_membership_conflicts(released: DataFrame) -> DataFrame:
    """Entities listed in two releases with different packages, and how many rows a release join makes of each.

    Of all (release, package) pairs of an entity, two differ in both parts
    exactly when there are two releases and two packages among them.
    """
    both = F.col("Data_Release").isNotNull() & F.col("CDS_Release").isNotNull()
    return (
        released.where(F.col("entityId").isNotNull())
        .groupBy("entityId")
        .agg(
            F.sort_array(F.collect_set(F.when(both, F.col("Data_Release")))).alias("data_releases"),
            F.sort_array(F.collect_set(F.when(both, F.col("CDS_Release")))).alias("cds_releases"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where((F.size("data_releases") >= 2) & (F.size("cds_releases") >= 2))
    )


def release_component_counts(assay_releases: DataFrame) -> DataFrame:
    return (
        assay_releases.where(F.col("Data_Release").isNotNull())
        .groupBy("Data_Release", "component")
        .agg(
            F.count_distinct("entity_id").alias("n_entities"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def header_near_misses(parsed: ParsedManifests, per_manifest: DataFrame) -> DataFrame:
    """Dropped header columns that match an attribute once case and spaces are ignored.

    These are the columns a curator most likely meant to submit ('filename'
    for 'Filename').  The work is per manifest header and attribute list, never
    per data row.
    """
    headers = parsed.headers.select("manifest_id", "header")
    dropped = (
        per_manifest.select("manifest_id", "component", "attrs")
        .join(headers, "manifest_id")
        .select("manifest_id", "component", "attrs", "header", F.posexplode("header").alias("pos", "column_name"))
        .where(
            (F.array_position(F.col("header"), F.col("column_name")) == F.col("pos") + 1)
            & ~F.array_contains(F.col("attrs"), F.col("column_name"))
        )
    )
    return dropped.select(
        "manifest_id", "component", "column_name", F.explode("attrs").alias("attribute")
    ).where(normalize_label(F.col("column_name")) == normalize_label(F.col("attribute")))
