"""Check conformed cells against the rules that the data model states for their attributes.

Rules are data: which attributes are required, which values they may take, and
a rule text (``num`` or ``regex search <pattern>``).  They are laid out per
component beside its attribute list, so a row is checked in one pass and only
its faulty cells become rows.
"""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasfold.functions.text import normalize_label, strip_spaces

NUMBER_RULE, PATTERN_RULE = "num", "regex search "
#: An optional sign, digits with at most one decimal point, an optional exponent.
NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def attribute_rules(model: DataFrame) -> DataFrame:
    """label, required, allowed, is_number and pattern, from the first entry of each label.

    A pattern that is no regular expression checks nothing, like any other rule
    text, so a slip in the model does not stop the job.
    """
    first = model.withColumn("label", normalize_label(F.col("Attribute"))).groupBy("label").agg(
        F.min_by(F.struct("Required", "Valid_Values", "Validation_Rules"), "model_pos").alias("e")
    )
    rule = F.col("e.Validation_Rules")
    items = F.filter(F.transform(F.split("e.Valid_Values", ","), strip_spaces), lambda item: item != "")
    pattern = F.when(rule.startswith(PATTERN_RULE), F.substring(rule, len(PATTERN_RULE) + 1, F.length(rule)))
    rules = first.select(
        "label",
        F.coalesce("e.Required", F.lit(False)).alias("required"),
        F.coalesce(items, F.array().cast("array<string>")).alias("allowed"),
        F.coalesce(rule == NUMBER_RULE, F.lit(False)).alias("is_number"),
        pattern.alias("pattern"),
    )
    # Patterns come from the attribute dictionary, one row each at most.
    patterns = [r["pattern"] for r in rules.where("pattern is not null").select("pattern").distinct().collect()]
    faulty = [p for p in patterns if not is_pattern(model, p)]
    return rules.withColumn("pattern", F.when(~F.col("pattern").isin(faulty), F.col("pattern"))) if faulty else rules


def is_pattern(frame: DataFrame, text: str) -> bool:
    """Whether Spark, whose dialect is Java's, can compile the text as a regular expression."""
    try:
        frame.sparkSession._jvm.java.util.regex.Pattern.compile(text)
    except IllegalArgumentException:
        return False
    return True


def component_rules(ordered_attributes: DataFrame, rules: DataFrame) -> DataFrame:
    """component and ``rules``, an entry per attribute in the order of the component's list."""
    ruled = ordered_attributes.join(rules, normalize_label(F.col("attribute")) == F.col("label"), "left")
    entry = F.struct("ordinal", "attribute", "required", "allowed", "is_number", "pattern")
    return ruled.groupBy("component").agg(F.sort_array(F.collect_list(entry)).alias("rules"))


def problems(value: Column, rule: Column) -> Column:
    """The names of the rules that a cell breaks, null where one does not apply."""
    return F.array(
        F.when(value.isNull() & rule["required"], "missing"),
        F.when((F.size(rule["allowed"]) > 0) & ~F.array_contains(rule["allowed"], value), "not_listed"),
        F.when(rule["is_number"] & ~value.rlike(NUMBER), "not_a_number"),
        F.when(~F.regexp_like(value, rule["pattern"]), "no_match"),
    )


def rule_violations(rows: DataFrame, by_component: DataFrame) -> DataFrame:
    """manifest_id, row_no, attribute, value, problem: one row per cell and broken rule."""
    checked = F.zip_with(
        "values",
        "rules",
        lambda value, rule: F.struct(rule["attribute"].alias("attribute"), value.alias("value"), F.array_compact(problems(value, rule)).alias("problems")),
    )
    faulty = F.filter(checked, lambda cell: F.size(cell["problems"]) > 0)
    cells = rows.join(by_component, "component").select("manifest_id", "row_no", F.explode(faulty).alias("cell"))
    return cells.select("manifest_id", "row_no", "cell.attribute", "cell.value", F.explode("cell.problems").alias("problem"))
