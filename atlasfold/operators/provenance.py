"""Follow parent links: from files to the biospecimens they derive from, and to the releases that hold them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasfold.operators.enrich import file_facts
from atlasfold.operators.util import materialize


def nearest_origins(own: DataFrame, parents: DataFrame) -> DataFrame:
    """node, origin and n_steps: every origin a node reaches, with the fewest parent links to it.

    ``own`` (node, origin) says what a node names itself and ``parents``
    (node, parent) where it goes on.  Each round follows one more link from the
    pairs that the round before found first, so cycles end by themselves and a
    pair is found at its smallest distance.  Parents that name nothing and have
    no parents lead nowhere.
    """
    links = materialize(parents.where("node != parent").select(F.col("node").alias("child"), "parent").distinct())
    fresh = materialize(own.select("node", "origin", F.lit(0).alias("n_steps")).distinct())
    found = [fresh]
    while not fresh.isEmpty():
        further = fresh.join(links, F.col("node") == F.col("parent")).select(F.col("child").alias("node"), "origin", F.lit(len(found)).alias("n_steps"))
        known = reduce(DataFrame.unionByName, found)
        fresh = materialize(further.distinct().join(known.select("node", "origin"), ["node", "origin"], "left_anti"))
        found.append(fresh)
    return reduce(DataFrame.unionByName, found)


def file_biospecimens(rows: DataFrame, biospecimen_columns: list[str], parent_column: str) -> DataFrame:
    """entityId, biospecimen_id, n_steps from rows that describe a file (entity_id) and hold these cells as columns."""
    files = rows.where("entity_id is not null").select(F.col("entity_id").alias("node"), *(f"`{c}`" for c in [*biospecimen_columns, parent_column]))
    own = files.select("node", F.explode(F.array(*(F.col(f"`{c}`") for c in biospecimen_columns))).alias("origin")).where("origin is not null")
    parents = files.select("node", F.col(f"`{parent_column}`").alias("parent")).where("parent is not null")
    return nearest_origins(own, parents).select(F.col("node").alias("entityId"), F.col("origin").alias("biospecimen_id"), "n_steps")


def released_files(files: DataFrame, entities: DataFrame, released: DataFrame) -> DataFrame:
    """Each release's files with their facts, and how many parent links lead from the file to a listed entity.

    A release holds what it lists (released: entityId, Data_Release) and all
    that lies below it by the parentId of ``entities``, of any type.
    """
    listed = released.select(F.col("entityId").alias("node"), F.col("Data_Release").alias("origin")).where("node is not null and origin is not null")
    parents = entities.select(F.col("id").alias("node"), F.col("parentId").alias("parent")).where("parent is not null")
    reached = nearest_origins(listed, parents).select("node", F.col("origin").alias("Data_Release"), F.col("n_steps").alias("n_links"))
    return reached.join(file_facts(files, "name"), F.col("node") == F.col("fid")).select("Data_Release", F.col("node").alias("entityId"), "n_links", "name", "File_Size", "md5", "Cloud_Storage_Path")
