"""Resolve each component's attribute set from the data model.

The data model is a dictionary of attributes, templates (components) and valid
values.  A component's columns are its identifier columns, its template's
``DependsOn`` list, the ``DependsOn`` lists of the valid values of those
attributes (one hop, never transitive) and fixed extras.  Everything here is a
join over the model, computed once for all components; the model is a small
dictionary, so its derived tables are broadcast after a size check.

Each resolved attribute carries an ordering key that reproduces first
appearance: identifiers, then template items in list order, then the one-hop
items in the order of their valid values' rows in the model, then extras.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasfold.config import DEFAULT_CONFIG, ConsolidationConfig
from atlasfold.functions.text import normalize_label, strip_spaces
from atlasfold.operators.util import broadcast_if


def model_labels(model: DataFrame) -> DataFrame:
    return model.select("model_pos", "Attribute", normalize_label(F.col("Attribute")).alias("label"))


def first_model_entries(model: DataFrame) -> DataFrame:
    """For each label, the row with the smallest model_pos, nulls and all."""
    labelled = model.withColumn("label", normalize_label(F.col("Attribute")))
    first = labelled.groupBy("label").agg(
        F.min_by(
            F.struct("model_pos", "Attribute", "DependsOn", "Valid_Values", "Description"),
            "model_pos",
        ).alias("e")
    )
    return first.select(
        "label",
        "e.model_pos",
        "e.Attribute",
        "e.DependsOn",
        "e.Valid_Values",
        "e.Description",
    )


def model_list_items(model: DataFrame) -> DataFrame:
    """Pieces of DependsOn and Valid_Values split at every comma.

    Spaces are stripped at both ends (tabs stay); empty pieces are left out
    without renumbering the rest.
    """
    parts = []
    for name in ("DependsOn", "Valid_Values"):
        parts.append(
            model.select(
                "model_pos",
                F.lit(name).alias("list"),
                F.posexplode(F.split(F.col(name), ",", -1)).alias("pos0", "piece"),
            )
        )
    items = parts[0].unionByName(parts[1])
    return items.select(
        "model_pos",
        "list",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        strip_spaces(F.col("piece")).alias("item"),
    ).where(F.col("item") != "")


class ModelIndex:
    """First entries and their list items, keyed for label lookups.

    The caller checks the model's row count once; ``small`` says it passed.
    Every derived table is then at most the model's size times its list
    lengths and is broadcast.
    """

    def __init__(self, model: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG, small: bool = True):
        self.config = config
        self.first = broadcast_if(first_model_entries(model), small)
        items = model_list_items(model)
        firsts = self.first.select("label", "model_pos")
        self.depends = broadcast_if(
            items.where(F.col("list") == "DependsOn")
            .join(firsts, "model_pos")
            .select("label", F.col("model_pos").alias("entry_pos"), F.col("pos").alias("dpos"), F.col("item").alias("dep")),
            small,
        )
        self.values = broadcast_if(
            items.where(F.col("list") == "Valid_Values")
            .join(firsts, "model_pos")
            .select(F.col("label").alias("vlabel"), F.col("pos").alias("vpos"), F.col("item").alias("value")),
            small,
        )


def template_entries(components: DataFrame, index: ModelIndex) -> DataFrame:
    """component, has_template, depends_on for each distinct component.

    The template is the first entry whose label equals the component
    lower-cased, spaces kept ('Imaging Level 2' finds nothing).
    """
    return components.select("component").distinct().join(
        index.first.select(F.col("label").alias("tlabel"), "DependsOn"),
        F.lower(F.col("component")) == F.col("tlabel"),
        "left",
    ).select(
        "component",
        F.col("tlabel").isNotNull().alias("has_template"),
        "DependsOn",
    )


def _long(x) -> Column:
    return (x if isinstance(x, Column) else F.lit(x)).cast("long")


def _order(group: int, i, j=0, k=0) -> Column:
    """Ordering key of an attribute's first appearance."""
    return F.struct(
        F.lit(group).alias("g"), _long(i).alias("i"), _long(j).alias("j"), _long(k).alias("k")
    )


def base_attributes(components: DataFrame, index: ModelIndex) -> DataFrame:
    """component, attribute, ord: identifier columns plus the template's items."""
    comps = components.select("component").distinct()
    ids = index.config.id_attributes
    id_rows = comps.select(
        "component",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("attribute"), _order(0, n - len(ids)).alias("ord"))
                    for n, a in enumerate(ids)
                ]
            )
        ),
    )
    tmpl = comps.join(
        index.depends,
        F.lower(F.col("component")) == F.col("label"),
    ).select("component", F.col("dep").alias("attribute"), _order(0, F.col("dpos")).alias("ord"))
    return id_rows.unionByName(tmpl)


def conditional_attributes(base: DataFrame, index: ModelIndex) -> DataFrame:
    """One hop: items required by a valid value of a base attribute."""
    expandable = base.where(~F.col("attribute").isin(list(index.config.no_expand)))
    with_values = expandable.join(
        index.values, normalize_label(F.col("attribute")) == F.col("vlabel")
    )
    hop = with_values.join(index.depends, normalize_label(F.col("value")) == F.col("label"))
    return hop.select(
        "component",
        F.col("dep").alias("attribute"),
        _order(1, F.col("entry_pos"), F.col("dpos")).alias("ord"),
    )


def extra_attributes(components: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    spark = components.sparkSession
    rules = spark.createDataFrame(
        [(c, a, n) for n, (c, a) in enumerate(config.extra_attributes)],
        "component string, attribute string, n long",
    )
    return components.select("component").distinct().join(F.broadcast(rules), "component").select(
        "component", "attribute", _order(2, F.col("n")).alias("ord")
    )


def resolved_attributes(components: DataFrame, index: ModelIndex) -> DataFrame:
    """component, attribute, ord: the distinct union with each first-appearance key."""
    base = base_attributes(components, index)
    allattrs = (
        base.unionByName(conditional_attributes(base, index))
        .unionByName(extra_attributes(components, index.config))
        .groupBy("component", "attribute")
        .agg(F.min("ord").alias("ord"))
    )
    return allattrs


def attribute_lists(resolved: DataFrame) -> DataFrame:
    """component, attrs: the ordered attribute list of each component."""
    return resolved.groupBy("component").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("ord", "attribute"))), lambda x: x["attribute"]
        ).alias("attrs")
    )


def ordered_attributes(lists: DataFrame) -> DataFrame:
    """component, ordinal, attribute: the attribute lists in long form."""
    return lists.select("component", F.posexplode("attrs").alias("pos", "attribute")).select(
        "component", (F.col("pos") + 1).cast("int").alias("ordinal"), "attribute"
    )
