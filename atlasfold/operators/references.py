"""Find ids in submitted cells that no record defines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unresolved_references(rows: DataFrame, defined: dict[str, DataFrame]) -> DataFrame:
    """manifest_id, component, attribute, value and n_rows of every value without a definition.

    ``defined`` has, for each attribute to check, a one-column table of the ids
    that exist; ``rows`` have the attributes as columns.  Null cells refer to
    nothing.  Values are counted per manifest before they are looked up, so an
    id that many rows name is moved once for each manifest.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(f"`{a}`").alias("value")) for a in defined))).alias("cell")
    named = rows.select("manifest_id", "component", cells).select("manifest_id", "component", "cell.*").where("value is not null")
    counted = named.groupBy("manifest_id", "component", "attribute", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    known = reduce(DataFrame.union, (ids.toDF("value").select(F.lit(a).alias("attribute"), "value") for a, ids in defined.items()))
    return counted.join(known, ["attribute", "value"], "left_anti").select("manifest_id", "component", "attribute", "value", "n_rows")
