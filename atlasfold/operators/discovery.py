"""Find the manifests a run reads: active files, one manifest per folder, allowed centers.

All steps are filters, one grouped aggregation and joins with the two small
configuration tables (projects and centers), so they plan as a single scan of
the inventory plus one shuffle on the folder key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasfold.config import DEFAULT_CONFIG, ConsolidationConfig
from atlasfold.functions.storage import cloud_scheme, cloud_storage_path
from atlasfold.operators.util import broadcast_if

ACTIVE_FILE_COLUMNS = (
    "id",
    "name",
    "projectId",
    "parentId",
    "modifiedOn",
    "currentVersion",
    "dataFileSizeBytes",
    "dataFileMD5Hex",
    "dataFileConcreteType",
    "dataFileBucket",
    "dataFileKey",
)


def active_files(files: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Inventory rows of type exactly 'file' outside the excluded projects.

    Both predicates reach the Parquet scan as pushed filters.
    """
    keep = (F.col("type") == "file") & ~F.col("projectId").isin(list(config.excluded_projects))
    return files.where(keep).select(*ACTIVE_FILE_COLUMNS)


def manifest_candidates(active: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active files whose name contains the manifest marker (case-sensitive)."""
    return active.where(F.col("name").contains(config.manifest_marker)).select(
        "id", "projectId", "parentId", "modifiedOn", "currentVersion"
    )


def folder_picks(candidates: DataFrame) -> DataFrame:
    """One row per non-null folder with the chosen manifest and its facts.

    The manifest is the greatest id in binary string order; projectId and
    modifiedOn are the independent maxima of the folder.  The chosen file's own
    version and modification time come from the same aggregation with
    ``max_by`` over the id, and the most recently modified candidate (ties:
    greatest id) from a struct maximum, so no self-join is needed.
    """
    return (
        candidates.where(F.col("parentId").isNotNull())
        .groupBy("parentId")
        .agg(
            F.max("id").alias("manifest_id"),
            F.max("projectId").alias("projectId"),
            F.max("modifiedOn").alias("modifiedOn"),
            F.max_by("currentVersion", "id").alias("version"),
            F.max_by("modifiedOn", "id").alias("picked_modified_on"),
            F.max(F.struct("modifiedOn", "id")).alias("newest"),
        )
    )


def manifest_per_folder(picks: DataFrame) -> DataFrame:
    return picks.select("parentId", "manifest_id", "projectId", "modifiedOn")


def stale_manifest_picks(picks: DataFrame) -> DataFrame:
    """Folders whose chosen manifest is not the most recently modified one."""
    return picks.where(F.col("manifest_id") != F.col("newest.id")).select(
        "parentId",
        "manifest_id",
        "picked_modified_on",
        F.col("newest.id").alias("newest_id"),
        F.col("newest.modifiedOn").alias("newest_modified_on"),
    )


def manifests_by_project(picks: DataFrame) -> DataFrame:
    """Each project's chosen manifests, sorted in binary string order."""
    return (
        picks.where(F.col("projectId").isNotNull())
        .groupBy("projectId")
        .agg(
            F.sort_array(F.collect_list("manifest_id")).alias("manifest_ids"),
            F.count(F.lit(1)).alias("n_manifests"),
        )
    )


def center_names(
    projects: DataFrame, centers: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG, small: bool = True
) -> DataFrame:
    """projectId, project_name and whether that name is exactly an allowed center.

    Both inputs are dictionary-sized configuration tables; ``small`` says that
    their size check passed, so this and the joins with the result broadcast.
    """
    allowed = broadcast_if(
        centers.select(F.col("center_name").alias("name")).distinct().withColumn(
            "is_center", F.lit(True)
        ),
        small,
    )
    return projects.select("projectId", "name").join(allowed, "name", "left").select(
        "projectId",
        F.col("name").alias("project_name"),
        F.coalesce(F.col("is_center"), F.lit(False)).alias("is_center"),
    )


def manifest_center_names(
    picks: DataFrame, names: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG, small: bool = True
) -> DataFrame:
    return picks.join(broadcast_if(names, small), "projectId", "left").select(
        "manifest_id",
        "parentId",
        "projectId",
        "project_name",
        F.coalesce(F.col("is_center"), F.lit(False)).alias("is_center"),
    )


def chosen_manifests(
    picks: DataFrame, names: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG, small: bool = True
) -> DataFrame:
    """The manifests a run reads: chosen per folder, of allowed centers only."""
    named = broadcast_if(names.where(F.col("is_center")), small)
    return picks.join(named, "projectId").select(
        "manifest_id",
        "parentId",
        "projectId",
        F.col("project_name").alias("center"),
        "version",
    )


def cloud_storage_paths(active: DataFrame) -> DataFrame:
    return active.select(
        "id",
        cloud_storage_path(
            F.col("dataFileConcreteType"), F.col("dataFileBucket"), F.col("dataFileKey")
        ).alias("Cloud_Storage_Path"),
    )


def center_files(
    active: DataFrame, names: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG, small: bool = True
) -> DataFrame:
    """Active files of projects whose name is an allowed center, with that name."""
    named = broadcast_if(names.where(F.col("is_center")), small)
    return active.join(named, "projectId").withColumnRenamed("project_name", "center")


def center_storage_totals(
    active: DataFrame, names: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG, small: bool = True
) -> DataFrame:
    """Files and bytes per allowed center and cloud scheme (partial aggregation)."""
    files = center_files(active, names, config, small).withColumn(
        "scheme",
        F.when(
            cloud_storage_path(
                F.col("dataFileConcreteType"), F.col("dataFileBucket"), F.col("dataFileKey")
            ).isNotNull(),
            cloud_scheme(F.col("dataFileConcreteType")),
        ),
    )
    return files.groupBy("center", "scheme").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("dataFileSizeBytes"), F.lit(0)).cast("long").alias("total_bytes"),
    )


def duplicate_file_checksums(active: DataFrame) -> DataFrame:
    """Checksums held by two or more active file ids."""
    return (
        active.where(F.col("dataFileMD5Hex").isNotNull())
        .groupBy(F.col("dataFileMD5Hex").alias("md5"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.count_distinct("projectId").alias("n_projects"),
            F.coalesce(F.sum("dataFileSizeBytes"), F.lit(0)).cast("long").alias("total_bytes"),
        )
        .where(F.col("n_files") >= 2)
    )
