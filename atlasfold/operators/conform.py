"""Fit accepted manifest rows to their component's attribute set.

Per manifest, a small table holds the position of every attribute of its
component in the manifest's header (``array_position`` finds the first of a
repeated name, and 0 for a missing one).  That table is spread over the
manifest's blocks and joined to the rows, and one ``transform`` picks each
row's cells: unknown columns disappear, missing ones come out null, and
missing-value tokens become null.  Rows stay arrays aligned with the
component's attribute list until a table is published, so all components
share one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasfold.config import DEFAULT_CONFIG, ConsolidationConfig
from atlasfold.functions.text import null_if_token
from atlasfold.operators.parsing import ParsedManifests, attach_to_blocks
from atlasfold.operators.util import bounded_broadcast


def component_layouts(lists: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per component: attrs, and the published attribute list with source indexes.

    The published list drops the fallback identifier (its value fills the
    primary one first) and, for the accessory component, its own entity id,
    which the release link replaces.
    """
    primary, fallback, entity = "Id", "Uuid", "entityId"
    is_accessory = F.col("component") == config.accessory_component
    pub = F.filter(
        F.col("attrs"),
        lambda a: (a != fallback) & ~(is_accessory & (a == entity)),
    )
    return lists.select(
        "component",
        "attrs",
        pub.alias("pub_attrs"),
        F.transform(pub, lambda a: F.array_position(F.col("attrs"), a).cast("int")).alias("pub_src"),
        F.array_position(F.col("attrs"), primary).cast("int").alias("id_i"),
        F.array_position(F.col("attrs"), fallback).cast("int").alias("uuid_i"),
        F.array_position(F.col("attrs"), entity).cast("int").alias("entity_i"),
        F.array_position(F.col("attrs"), config.accessory_link).cast("int").alias("link_i"),
    )


def manifest_layouts(accepted: DataFrame, parsed: ParsedManifests, layouts: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per accepted manifest: its facts plus header positions of every attribute."""
    comp = bounded_broadcast(layouts, config.broadcast_row_limit, "component layouts")
    return (
        accepted.join(comp, "component")
        .join(parsed.headers.select("manifest_id", "header"), "manifest_id")
        .withColumn(
            "src",
            F.transform(F.col("attrs"), lambda a: F.array_position(F.col("header"), a).cast("int")),
        )
        .drop("header")
    )


def conformed_rows(parsed: ParsedManifests, per_manifest: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per data row of an accepted manifest.

    Columns: manifest_id, row_no, component, center, version, is_assay,
    is_accessory, values (aligned with attrs), pub (aligned with pub_attrs,
    identifier back-filled), entity_id and link_id (the row's entityId and
    accessory link cells).
    """
    rows = attach_to_blocks(parsed.rows.drop("n_fields"), per_manifest, parsed.blocks)
    tokens = config.null_tokens
    values = F.transform(
        F.col("src"),
        lambda p: F.when(p > 0, null_if_token(F.get(F.col("fields"), p - 1), tokens)),
    )
    rows = rows.withColumn("values", values)

    def cell(i):
        return F.when(i > 0, F.get(F.col("values"), i - 1))

    pub = F.transform(
        F.col("pub_src"),
        lambda s: F.when(
            (s == F.col("id_i")) & (F.col("uuid_i") > 0),
            F.coalesce(F.get(F.col("values"), s - 1), cell(F.col("uuid_i"))),
        ).otherwise(F.get(F.col("values"), s - 1)),
    )
    return rows.select(
        "manifest_id",
        "row_no",
        "component",
        "center",
        "version",
        "is_assay",
        "is_accessory",
        "values",
        pub.alias("pub"),
        cell(F.col("entity_i")).alias("entity_id"),
        cell(F.col("link_i")).alias("link_id"),
        cell(F.col("id_i")).alias("own_id"),
        cell(F.col("uuid_i")).alias("uuid"),
    )


def with_cells(rows: DataFrame, lists: DataFrame, attributes: list[str], config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Conformed rows with the cells of some attributes as columns of those names, null where a component lacks one."""
    places = lists.select("component", *(F.array_position("attrs", a).cast("int").alias(f"{a} at") for a in attributes))
    placed = rows.join(bounded_broadcast(places, config.broadcast_row_limit), "component")
    cells = [F.when(F.col(f"`{a} at`") > 0, F.get("values", F.col(f"`{a} at`") - 1)).alias(a) for a in attributes]
    return placed.select(*(f"`{c}`" for c in rows.columns), *cells)


def conformed_cells(rows: DataFrame, resolved_ordered: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Long form: one row per data row and attribute of its component."""
    # Attribute names per component: at most components times model items.
    names = F.broadcast(resolved_ordered.select("component", "ordinal", "attribute"))
    cells = rows.select(
        "manifest_id",
        "row_no",
        "component",
        F.posexplode("values").alias("pos", "value"),
    ).withColumn("ordinal", (F.col("pos") + 1).cast("int"))
    return cells.join(names, ["component", "ordinal"]).select(
        "manifest_id", "row_no", "attribute", "value"
    )
