"""Documented schemas of the published tables, and the guards run before writing.

The catalog lists every column of every component table in order, with its
published (sanitized) name, its type and a description taken from the data
model, else from the column notes, else a default text.  It is small (bounded
by components times model attributes) and is collected once to drive the
per-component projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasfold.config import DEFAULT_CONFIG, ConsolidationConfig
from atlasfold.functions.text import sanitize_name
from atlasfold.operators.util import broadcast_if

PROVENANCE = ("center", "manifest_id", "version")
ASSAY_COLUMNS = ("File_Size", "md5", "Cloud_Storage_Path", "Data_Release", "CDS_Release")
ACCESSORY_COLUMNS = ("entityId", "Data_Release")


def provenance_names(config: ConsolidationConfig) -> tuple[str, str, str]:
    return (config.center_column, config.manifest_id_column, config.manifest_version_column)


def catalog_columns(layouts: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """component, position, name, source: every published column in order.

    ``source`` says where the value comes from: ``pub`` (an attribute cell, at
    ``src_index`` in the row's published array) or the name of a row column.
    """
    prov = [
        F.struct(F.lit(n).alias("name"), F.lit(s).alias("source"))
        for n, s in zip(provenance_names(config), PROVENANCE)
    ]
    assay = [F.struct(F.lit(n).alias("name"), F.lit(n).alias("source")) for n in ASSAY_COLUMNS]
    accessory = [
        F.struct(F.lit("entityId").alias("name"), F.lit("rel_entity_id").alias("source")),
        F.struct(F.lit("Data_Release").alias("name"), F.lit("Data_Release").alias("source")),
    ]
    attrs = F.transform(
        F.col("pub_attrs"), lambda a: F.struct(a.alias("name"), F.lit("pub").alias("source"))
    )
    empty = F.array().cast("array<struct<name:string,source:string>>")
    tail = F.concat(
        F.array(*prov),
        F.when(F.col("is_assay"), F.array(*assay)).otherwise(empty),
        F.when(F.col("is_accessory") & ~F.col("is_assay"), F.array(*accessory)).otherwise(empty),
    )
    cols = layouts.select(
        "component",
        "is_assay",
        "is_accessory",
        F.posexplode(F.concat(attrs, tail)).alias("pos", "c"),
        F.size("pub_attrs").alias("n_attrs"),
    )
    return cols.select(
        "component",
        "is_assay",
        "is_accessory",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.name").alias("name"),
        F.col("c.source").alias("source"),
        F.when(F.col("c.source") == "pub", F.col("pos")).cast("int").alias("src_index"),
    )


def column_descriptions(
    names: DataFrame,
    model: DataFrame,
    notes: DataFrame,
    config: ConsolidationConfig = DEFAULT_CONFIG,
    small: bool = True,
) -> DataFrame:
    """name, description, source ('model', 'notes' or 'default').

    The model and the notes are dictionary-sized inputs; ``small`` says their
    size check passed, so their lookups are broadcast.
    """
    by_attribute = broadcast_if(
        model.groupBy(F.col("Attribute").alias("name")).agg(
            F.min_by("Description", "model_pos").alias("model_text")
        ),
        small,
    )
    noted = broadcast_if(
        notes.groupBy(F.col("column_name").alias("name")).agg(
            F.first("description").alias("notes_text")
        ),
        small,
    )
    described = names.select("name").distinct().join(by_attribute, "name", "left").join(
        noted, "name", "left"
    )
    text = F.coalesce(F.col("model_text"), F.col("notes_text"), F.lit(config.default_description))
    source = (
        F.when(F.col("model_text").isNotNull(), F.lit("model"))
        .when(F.col("notes_text").isNotNull(), F.lit("notes"))
        .otherwise(F.lit("default"))
    )
    return described.select(
        "name",
        F.substring(text, 1, config.description_limit).alias("description"),
        source.alias("source"),
    )


def schema_catalog(
    columns: DataFrame,
    model: DataFrame,
    notes: DataFrame,
    config: ConsolidationConfig = DEFAULT_CONFIG,
    small: bool = True,
) -> DataFrame:
    """component, position, name, column_name, type, description, source, src_index."""
    desc = column_descriptions(columns, model, notes, config, small)
    return columns.join(desc.withColumnRenamed("source", "description_source"), "name").select(
        "component",
        "position",
        "name",
        sanitize_name(F.col("name")).alias("column_name"),
        F.when(F.col("name").isin(list(config.integer_columns)), F.lit("integer"))
        .otherwise(F.lit("STRING"))
        .alias("type"),
        "description",
        "description_source",
        "source",
        "src_index",
        "is_assay",
        "is_accessory",
    )


def schema_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """component, column_name, change: columns that the current tables have gained or lost.

    Both frames hold (component, column_name).  Tables that are not published
    now stay as they were, so they have no changes.
    """
    current, previous = current.distinct(), previous.distinct()
    added = current.join(previous, ["component", "column_name"], "left_anti").withColumn("change", F.lit("added"))
    kept = previous.join(current.select("component").distinct(), "component", "left_semi")
    removed = kept.join(current, ["component", "column_name"], "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select("component", "column_name", "change")


def column_name_collisions(catalog: DataFrame) -> DataFrame:
    """Per component, sanitized lower-cased names shared by distinct names."""
    return (
        catalog.groupBy("component", F.lower(F.col("column_name")).alias("column_name"))
        .agg(F.sort_array(F.collect_set("name")).alias("names"))
        .where(F.size("names") >= 2)
    )


def component_sink_collisions(components: DataFrame) -> DataFrame:
    """Lower-cased component names shared by distinct components."""
    return (
        components.select("component")
        .distinct()
        .groupBy(F.lower(F.col("component")).alias("sink_name"))
        .agg(F.sort_array(F.collect_set("component")).alias("components"))
        .where(F.size("components") >= 2)
    )
