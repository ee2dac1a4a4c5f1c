"""Attach file facts and release membership to conformed rows.

Assay rows get the size, checksum and cloud path of the file their entityId
names, then one row per matching release row; accessory rows get the release
row of the entity their link column names.  Keys may be null: null
matches null, which :func:`null_safe_left_join` computes without sending all
null keys to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasfold.functions.storage import cloud_storage_path
from atlasfold.operators.util import join_each, null_safe_left_join


def file_facts(active: DataFrame, *more: str) -> DataFrame:
    """fid, File_Size, md5, Cloud_Storage_Path and ``more`` columns of every active file."""
    return active.select(
        *more,
        F.col("id").alias("fid"),
        F.col("dataFileSizeBytes").alias("File_Size"),
        F.col("dataFileMD5Hex").alias("md5"),
        cloud_storage_path(
            F.col("dataFileConcreteType"), F.col("dataFileBucket"), F.col("dataFileKey")
        ).alias("Cloud_Storage_Path"),
    )


def join_file_facts(rows: DataFrame, active: DataFrame, key: str = "entity_id") -> DataFrame:
    """Left join on key == active file id; a null key matches nothing.

    Active file ids are never null, so null-keyed rows skip the shuffle and
    get null facts directly.
    """
    facts = file_facts(active)
    k = F.col(key)
    matched = rows.where(k.isNotNull()).join(facts, k == F.col("fid"), "left").drop("fid")
    unmatched = rows.where(k.isNull()).select(
        "*",
        F.lit(None).cast("long").alias("File_Size"),
        F.lit(None).cast("string").alias("md5"),
        F.lit(None).cast("string").alias("Cloud_Storage_Path"),
    )
    return matched.unionByName(unmatched)


def join_releases(rows: DataFrame, released: DataFrame, key: str, with_cds: bool = True) -> DataFrame:
    """One row per release row whose entityId equals the key, null-safe."""
    cols = [F.col("entityId").alias("rel_entity_id"), "Data_Release"]
    if with_cds:
        cols.append("CDS_Release")
    return null_safe_left_join(rows, released.select(*cols), key, "rel_entity_id")


def distinct_releases(released: DataFrame, *facts: str) -> DataFrame:
    """rel_entity_id and ``facts`` of the release rows, each once, with the number of its ``copies``."""
    return released.groupBy(F.col("entityId").alias("rel_entity_id"), *facts).agg(F.count(F.lit(1)).alias("copies"))


def counted(rows: DataFrame) -> DataFrame:
    """Each different row once, with the number of its ``repeats``."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("repeats"))


def each_release(rows: DataFrame, releases: DataFrame) -> DataFrame:
    """Each different row, none of which has a key, once with every one of the ``distinct_releases`` without an entity.

    Repeats are counted before the join, which makes far more rows than it reads.
    """
    return join_each(counted(rows), releases.where("rel_entity_id is null"))


def enrich_assay_rows(rows: DataFrame, active: DataFrame, released: DataFrame, key: str = "entity_id") -> DataFrame:
    """Each different assay row with its file facts, once for each different release of its file.

    ``repeats`` is the number of equal rows, ``copies`` that of equal releases, null where there is none.

    Rows with a null key are split off once: they match no file and only the
    null-keyed release rows.  The rest join the inventory and the
    releases on the same key, so at scale both shuffled joins share one
    partitioning of the rows.
    """
    k = F.col(key)
    facts = file_facts(active)
    rel = distinct_releases(released, "Data_Release", "CDS_Release")
    keyed = (
        rows.where(k.isNotNull())
        .join(facts, k == F.col("fid"), "left")
        .drop("fid")
        .join(rel, k == F.col("rel_entity_id"), "left")
    )
    unkeyed = rows.where(k.isNull()).select(
        "*",
        F.lit(None).cast("long").alias("File_Size"),
        F.lit(None).cast("string").alias("md5"),
        F.lit(None).cast("string").alias("Cloud_Storage_Path"),
    )
    return counted(keyed).unionByName(each_release(unkeyed, rel))


def link_accessory_rows(rows: DataFrame, released: DataFrame, key: str = "link_id") -> DataFrame:
    """Each different accessory row once for each different release its link names, with ``repeats`` and ``copies`` as for assay rows."""
    k = F.col(key)
    rel = distinct_releases(released, "Data_Release")
    keyed = rows.where(k.isNotNull()).join(rel, k == F.col("rel_entity_id"), "left")
    return counted(keyed).unionByName(each_release(rows.where(k.isNull()), rel))
