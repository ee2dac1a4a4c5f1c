"""Type every parsed manifest and split the chosen ones into accepted and rejected.

A manifest is typed by the ``Component`` cell of its first data row.  It is
rejected, with the first reason that applies, when it cannot be read, has no
``Component`` column or no data row, has a null first component, or names a
component without a usable template in the data model.  Every chosen manifest
ends up in exactly one of the two tables, and a bad file never stops the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasfold.config import DEFAULT_CONFIG, ConsolidationConfig
from atlasfold.functions.text import contains_any, null_if_token
from atlasfold.operators.model import ModelIndex, template_entries
from atlasfold.operators.parsing import ParsedManifests


def manifest_components(parsed: ParsedManifests, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """manifest_id, component: the Component value of data row 1.

    Only readable manifests with a data row and a header column named exactly
    like the component column appear; a null token gives a null component.
    """
    readable = parsed.status.where(F.col("readable")).select("manifest_id")
    first_rows = parsed.rows.where(F.col("row_no") == 1).select("manifest_id", "fields")
    pos = F.array_position(F.col("header"), F.lit(config.component_column))
    return (
        first_rows.join(parsed.headers.select("manifest_id", "header"), "manifest_id")
        .join(readable, "manifest_id", "left_semi")
        .where(pos > 0)
        .select(
            "manifest_id",
            null_if_token(F.get(F.col("fields"), (pos - 1).cast("int")), config.null_tokens).alias(
                "component"
            ),
        )
    )


def classify(manifests: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add is_assay (name contains an assay token) and is_accessory."""
    return manifests.withColumns(
        {
            "is_assay": contains_any(F.col("component"), config.assay_tokens),
            "is_accessory": F.coalesce(
                F.col("component") == config.accessory_component, F.lit(False)
            ),
        }
    )


def review_manifests(
    chosen: DataFrame,
    parsed: ParsedManifests,
    components: DataFrame,
    index: ModelIndex,
    config: ConsolidationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Every chosen manifest with its component and rejection reason (null if accepted)."""
    status = parsed.status.select("manifest_id", "readable")
    typed = components.withColumn("typed", F.lit(True))
    templates = template_entries(components.where(F.col("component").isNotNull()), index)
    reviewed = (
        chosen.select("manifest_id", "center", "version")
        .join(status, "manifest_id", "left")
        .join(typed, "manifest_id", "left")
        .join(templates, "component", "left")
    )
    reason = (
        F.when(~F.coalesce(F.col("readable"), F.lit(False)), F.lit("unreadable"))
        .when(F.col("typed").isNull(), F.lit("no_component"))
        .when(F.col("component").isNull(), F.lit("null_component"))
        .when(
            ~F.coalesce(F.col("has_template"), F.lit(False)) | F.col("DependsOn").isNull(),
            F.lit("not_in_model"),
        )
    )
    return reviewed.select("manifest_id", "center", "version", "component", reason.alias("reason"))


def accepted_manifests(reviewed: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    return classify(
        reviewed.where(F.col("reason").isNull()).select("manifest_id", "center", "version", "component"),
        config,
    )


def rejected_manifests(reviewed: DataFrame) -> DataFrame:
    return reviewed.where(F.col("reason").isNotNull()).select(
        "manifest_id",
        "center",
        F.when(F.col("reason") == "not_in_model", F.col("component")).alias("component"),
        "reason",
    )
