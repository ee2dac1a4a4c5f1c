"""Ready-made jobs: each takes a SparkSession and the folder of input tables.

Every function reads the stored tables (``<folder>/<name>.parquet``), runs one
step or report of the consolidation and returns its DataFrame unexecuted,
except where the step itself is a write (publishing), which then returns what
it wrote as read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasfold.config import DEFAULT_CONFIG, ConsolidationConfig
from atlasfold.operators import catalog as cat
from atlasfold.operators import discovery, model, parsing, profiles, provenance, references, rules, validation
from atlasfold.operators.util import bounded_broadcast, checkpoint_dir
from atlasfold.plans import incremental, refresh, warehouse
from atlasfold.plans.stages import Inputs, Stages
from atlasfold.sources import tables as src


def _stages(spark: SparkSession, tables: str, config: ConsolidationConfig = DEFAULT_CONFIG) -> Stages:
    return Stages.from_folder(spark, tables, config)


# -- inputs -------------------------------------------------------------------
def scan_file_view(spark: SparkSession, tables: str) -> DataFrame:
    """The inventory, after checking its schema and that ids are unique and set."""
    return src.scan_file_view(spark, tables, check_keys=True)


def scan_released_entities(spark: SparkSession, tables: str) -> DataFrame:
    return src.scan_released_entities(spark, tables)


def scan_data_model(spark: SparkSession, tables: str) -> DataFrame:
    return src.scan_data_model(spark, tables, check_keys=True)


# -- discovery ----------------------------------------------------------------
def active_files(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).active_files


def manifest_candidates(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).manifest_candidates.select("id", "projectId", "parentId", "modifiedOn")


def manifest_per_folder(spark: SparkSession, tables: str) -> DataFrame:
    return discovery.manifest_per_folder(_stages(spark, tables).folder_picks)


def manifest_center_names(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return discovery.manifest_center_names(s.folder_picks, s.project_names, s.config, s.names_small)


def chosen_manifests(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).chosen


def manifests_by_project(spark: SparkSession, tables: str) -> DataFrame:
    return discovery.manifests_by_project(_stages(spark, tables).folder_picks)


def stale_manifest_picks(spark: SparkSession, tables: str) -> DataFrame:
    return discovery.stale_manifest_picks(_stages(spark, tables).folder_picks)


def cloud_storage_paths(spark: SparkSession, tables: str) -> DataFrame:
    return discovery.cloud_storage_paths(_stages(spark, tables).active_files)


def center_storage_totals(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return discovery.center_storage_totals(s.active_files, s.project_names, s.config, s.names_small)


def duplicate_file_checksums(spark: SparkSession, tables: str) -> DataFrame:
    return discovery.duplicate_file_checksums(_stages(spark, tables).active_files)


def release_file_totals(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return profiles.release_file_totals(s.inputs.released_entities, s.active_files, s.inputs.file_view)


# -- parsing ------------------------------------------------------------------
def parse_manifest_records(spark: SparkSession, tables: str) -> DataFrame:
    return parsing.manifest_cells(_stages(spark, tables).parsed_all)


def manifest_components(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return validation.manifest_components(s.parsed_all, s.config)


def manifest_parse_issues(spark: SparkSession, tables: str) -> DataFrame:
    return parsing.parse_issues(_stages(spark, tables).parsed_all)


# -- model --------------------------------------------------------------------
def model_labels(spark: SparkSession, tables: str) -> DataFrame:
    return model.model_labels(src.scan_data_model(spark, tables))


def first_model_entries(spark: SparkSession, tables: str) -> DataFrame:
    return model.first_model_entries(src.scan_data_model(spark, tables)).drop("Description")


def model_list_items(spark: SparkSession, tables: str) -> DataFrame:
    return model.model_list_items(src.scan_data_model(spark, tables))


# -- validation ---------------------------------------------------------------
def accepted_manifests(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).accepted


def rejected_manifests(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).rejected


# -- attributes ---------------------------------------------------------------
def base_attributes(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).base_attributes.select("component", "attribute").distinct()


def conditional_attributes(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return model.conditional_attributes(s.base_attributes, s.model_index).select(
        "component", "attribute"
    ).distinct()


def extra_attributes(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return model.extra_attributes(s.accepted_components, s.config).select("component", "attribute")


def resolved_attributes(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).resolved.select("component", "attribute")


# -- conformed rows -------------------------------------------------------------
def conformed_cells(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).conformed_cells


def component_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return profiles.component_row_counts(s.accepted, s.parsed.status)


def assay_file_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).assay_with_files.select(
        "manifest_id",
        "row_no",
        F.col("entity_id").alias("entityId"),
        "File_Size",
        "md5",
        "Cloud_Storage_Path",
    )


def assay_release_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).assay_with_releases.select(
        "manifest_id",
        "row_no",
        F.col("entity_id").alias("entityId"),
        "Data_Release",
        "CDS_Release",
    )


def accessory_release_links(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).accessory_with_releases.select(
        "manifest_id",
        "row_no",
        F.col("link_id").alias("accessory_synapse_id"),
        F.col("rel_entity_id").alias("entityId"),
        "Data_Release",
    )


# -- catalog and guards ---------------------------------------------------------
def schema_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).catalog.select("component", "name", "column_name", "type", "description")


def column_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    limit = s.config.broadcast_row_limit
    small = s.inputs.is_small("data_model", limit) and s.inputs.is_small("column_notes", limit)
    return cat.column_descriptions(
        s.catalog.select("name"), s.inputs.data_model, s.inputs.column_notes, s.config, small
    )


def column_name_collisions(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).column_name_collisions()


def component_sink_collisions(spark: SparkSession, tables: str) -> DataFrame:
    return _stages(spark, tables).component_sink_collisions()


# -- reports --------------------------------------------------------------------
def center_manifest_summary(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return profiles.center_manifest_summary(
        s.inputs.centers, s.folder_picks, s.project_names, s.accepted, s.rejected, s.parsed.status
    )


def attribute_fill_rates(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return profiles.attribute_fill_rates(s.conformed, s.ordered_attributes)


def attribute_value_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return profiles.attribute_value_cardinality(s.conformed, s.ordered_attributes)


def id_backfill_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.id_backfill_counts(_stages(spark, tables).conformed)


def null_token_usage(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return profiles.null_token_usage(s.parsed, s.manifest_layouts, s.config)


def dropped_manifest_columns(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return profiles.dropped_manifest_columns(s.parsed, s.manifest_layouts, s.config)


def header_near_misses(spark: SparkSession, tables: str) -> DataFrame:
    """Submitted columns dropped only because their case or spacing differs."""
    s = _stages(spark, tables)
    return profiles.header_near_misses(s.parsed, s.manifest_layouts)


def missing_manifest_attributes(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.missing_manifest_attributes(_stages(spark, tables).manifest_layouts)


def entities_in_multiple_manifests(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.entities_in_multiple_manifests(_stages(spark, tables).conformed)


def unreleased_assay_files(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return profiles.unreleased_assay_files(s.assay_rows, s.active_files, s.inputs.released_entities)


def manifest_entities_missing_from_view(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return profiles.manifest_entities_missing_from_view(s.assay_rows, s.active_files, s.inputs.file_view)


def files_without_metadata(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    return profiles.files_without_metadata(
        discovery.center_files(s.active_files, s.project_names, s.config, s.names_small), s.assay_rows, s.config
    )


def release_component_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.release_component_counts(_stages(spark, tables).assay_with_releases)


def release_membership_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.release_membership_conflicts(src.scan_released_entities(spark, tables))


def participant_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """What all accepted manifests together say about each participant, contradictions included."""
    lists = {
        "component": "components",
        "center": "centers",
        "Gender": "genders",
        "Ethnicity": "ethnicities",
        "Vital Status": "vital_statuses",
        "Primary Diagnosis": "primary_diagnoses",
        "Treatment Type": "treatment_types",
        "Biospecimen ID": "biospecimen_ids",
    }
    attributes = [name for name in lists if name not in ("component", "center")]
    rows = _stages(spark, tables).rows_with(["Participant ID", *attributes])
    return profiles.participant_profiles(rows, "Participant ID", lists)


def file_biospecimen_provenance(spark: SparkSession, tables: str) -> DataFrame:
    """The biospecimens each annotated file derives from, itself or through its parent files."""
    biospecimens, parent = ["Biospecimen ID", "Parent Biospecimen ID"], "Parent Data File ID"
    rows = _stages(spark, tables).rows_with([*biospecimens, parent]).where("is_assay")
    return provenance.file_biospecimens(rows, biospecimens, parent)


def unresolved_references(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of participants, biospecimens, files and entities that manifests name but nothing defines."""
    s = _stages(spark, tables)
    rows = s.rows_with(["Participant ID", "Biospecimen ID", "Parent Biospecimen ID", "Parent Data File ID", "Accessory Synapse ID"])
    participants = rows.where("component = 'Demographics'").select("Participant ID").distinct()
    biospecimens = rows.where("component = 'Biospecimen'").select("Biospecimen ID").distinct()
    defined = {
        "Participant ID": participants,
        "Biospecimen ID": biospecimens,
        "Parent Biospecimen ID": biospecimens,
        "Parent Data File ID": s.active_files.select("id"),
        "Accessory Synapse ID": s.inputs.file_view.select("id"),
    }
    return references.unresolved_references(rows, defined)


def metadata_rule_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Cells that break a rule of the data model, for curators to return to the centers."""
    s = _stages(spark, tables)
    by_component = rules.component_rules(s.ordered_attributes, rules.attribute_rules(s.inputs.data_model))
    return rules.rule_violations(s.conformed, bounded_broadcast(by_component, s.config.broadcast_row_limit))


def published_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Columns that published tables gain or lose by the last edits of the data model."""
    now = _stages(spark, tables)
    before = now.under_model(src.scan_data_model(spark, tables, name="data_model_previous"))
    return cat.schema_changes(now.published_columns, before.published_columns)


def duplicate_rows_removed(spark: SparkSession, tables: str) -> DataFrame:
    s = _stages(spark, tables)
    counts = s.published_rows.groupBy("component").agg(F.sum("copies").alias("n_before"), F.count(F.lit(1)).alias("n_after"))
    return counts.withColumn("n_removed", F.col("n_before") - F.col("n_after"))


# -- writing jobs ---------------------------------------------------------------
def default_publish_root(spark: SparkSession) -> str:
    """Where the writing jobs publish when no target is given: a ``published``
    folder inside the shared folder of the setting ``spark.checkpoint.dir``, the
    same in every session, or else inside the session's checkpoint folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{shared.rstrip('/')}/published"


def publish_catalog_tables(
    spark: SparkSession, tables: str, database: str = "combined_metadata", folder: str | None = None
) -> DataFrame:
    """Publish all combined tables by name in a catalog database; returns what it then holds."""
    stages = Stages.from_folder(spark, tables, check_keys=True)
    return warehouse.publish_catalog_tables(stages, database, folder or f"{default_publish_root(spark)}/_catalog")


def release_download_lists(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write the files of each data release, contents of released folders included, as a list of its own.

    The lists are Parquet folders ``release=<name>`` in a new folder, by default
    below the published tables.  Returns them all as read back.
    """
    s = _stages(spark, tables)
    target = folder or f"{default_publish_root(spark)}/_release_lists/{uuid.uuid4().hex}"
    lists = provenance.released_files(s.active_files, s.inputs.file_view, s.inputs.released_entities)
    by_release = lists.withColumn("release", F.col("Data_Release")).hint("rebalance", F.col("release"))
    by_release.write.partitionBy("release").parquet(target)
    return spark.read.schema(lists.schema).parquet(target).select(*lists.columns)


def refresh_combined_tables(spark: SparkSession, tables: str, target_root: str | None = None) -> DataFrame:
    """Full refresh of all component tables; returns one summary row per table.

    The run also records the per-manifest state an incremental refresh needs.
    """
    inputs = Inputs(spark, tables, check_keys=True)
    return incremental.full_refresh_with_state(spark, inputs, target_root or default_publish_root(spark))


def incremental_refresh(spark: SparkSession, tables: str, target_root: str | None = None) -> DataFrame:
    """Update published tables from the state of the previous refresh."""
    return incremental.incremental_refresh(spark, tables, target_root or default_publish_root(spark))
