"""Sampling documents so that sources, languages and topics reach target shares.

Iterative proportional fitting (raking): tokens are summed for every
combination of source, language and topic.  Each combination's expected tokens
are scaled until the totals meet the target of each source, then of each
language, then of each topic, round after round.  No combination can give more
than it has.  A document is then kept with the probability of its combination,
drawn from a hash of the row, so a task that runs again draws the same.

Null sources, languages and topics form a group of their own.  Empty and null
texts have no tokens, are drawn like the rest of their group, and are kept in a
group without any tokens.  Equal rows are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasfold.llm.tables import saved, text_key

DIMENSIONS = ("source", "lang", "topic")
NONE = "(none)"


def content_topic(text: str = "text") -> Column:
    """A coarse topic told from the text itself, for corpora without a topic column."""
    t = F.coalesce(F.col(text), F.lit(""))
    return (
        F.when(t.contains("icense") | t.contains("ights reserved"), "legal")
        .when(t.contains("@"), "contact")
        .when(t.contains(" | "), "table")
        .otherwise("prose")
    )


def groups_of(topic: Column | None = None) -> dict[str, Column]:
    """The three grouping values of a document, null values as a group of their own."""
    values = {"source": F.col("source"), "lang": F.col("lang"), "topic": content_topic() if topic is None else topic}
    return {name: F.coalesce(value.cast("string"), F.lit(NONE)) for name, value in values.items()}


def token_cells(documents: DataFrame, topic: Column | None = None) -> DataFrame:
    """Tokens (here: words between white space) of each combination of source, language and topic."""
    trimmed = F.trim(F.coalesce("text", F.lit("")))
    tokens = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"\s+")))
    grouped = documents.groupBy(*[value.alias(name) for name, value in groups_of(topic).items()])
    return grouped.agg(F.sum(tokens).cast("double").alias("tokens"))


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares in proportion to (tokens ** power): below 1, small groups gain on large ones."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("weight"))
    total = sums.agg(F.sum("weight").alias("total"))
    return sums.join(F.broadcast(total)).select(dimension, (F.col("weight") / F.col("total")).alias("share"))


def _available(cells: DataFrame, dimension: str, targets: DataFrame) -> float:
    """The most tokens that can be sampled while each value of the dimension keeps its share."""
    sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("have")).join(targets.where("share > 0"), dimension)
    most = sums.where("have > 0").agg(F.min(F.col("have") / F.col("share"))).first()[0]
    return float("inf") if most is None else most


def rake(
    cells: DataFrame,
    targets: dict[str, DataFrame],
    keep: float | None = None,
    rounds: int = 30,
    tolerance: float = 5e-3,
) -> DataFrame:
    """``cells`` with ``probability``: expected tokens meet ``keep`` x all tokens, shared out by ``targets``.

    ``targets`` maps a dimension to its rows (value, share); values without a
    target are left out of the sample.  Without ``keep``, the sample is the
    largest for which no value is asked for more tokens than it has.  With a
    larger one, such values give all they have.  The rounds end once none
    changes a combination by more than ``tolerance``.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    if keep is None:
        keep = min([1.0, *(_available(cells, dimension, rows) / max(total, 1.0) for dimension, rows in targets.items())])
    budget = F.lit(keep * total)
    state = cells.withColumn("expected", F.col("tokens") * keep)
    for dimension, rows in targets.items():
        wanted = rows.select(dimension, (F.col("share") * budget).alias(f"want_{dimension}"))
        state = state.join(wanted, dimension, "left").fillna(0.0, [f"want_{dimension}"])
    state = saved(state)
    for _ in range(rounds):
        step = state.withColumn("before", F.col("expected"))
        for dimension in targets:
            # Rows here are combinations, not documents: a window holds few even for a value that most documents have.
            have = F.sum("expected").over(Window.partitionBy(dimension))
            scaled = F.col("expected") * F.when(have > 0, F.col(f"want_{dimension}") / have).otherwise(0.0)
            step = step.withColumn("expected", F.least("tokens", scaled))
        state = saved(step)
        moved = F.max(F.abs(F.col("expected") - F.col("before")) / F.greatest("before", F.lit(1.0)))
        if (state.agg(moved).first()[0] or 0.0) <= tolerance:
            break
        state = state.drop("before")
    share = F.when(F.col("tokens") > 0, F.col("expected") / F.col("tokens")).otherwise(1.0)
    return state.select(*DIMENSIONS, "tokens", "expected", share.alias("probability"))


def drawn(documents: DataFrame, cells: DataFrame, topic: Column | None = None, seed: int = 0) -> DataFrame:
    """Each document as the struct ``row``, with its source, lang, topic, probability and whether it is ``sampled``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), text_key()), F.lit(1 << 53)) / F.lit(float(1 << 53))
    groups = [value.alias(name) for name, value in groups_of(topic).items()]
    rows = documents.select(F.struct("*").alias("row"), draw.alias("draw"), *groups)
    joined = rows.join(cells.select(*DIMENSIONS, "probability"), list(DIMENSIONS))
    return joined.withColumn("sampled", F.col("draw") < F.col("probability"))


def calibrated_cells(documents: DataFrame, power: float = 0.9, keep: float | None = None) -> DataFrame:
    """Sampling probabilities for tempered shares of every dimension."""
    cells = saved(token_cells(documents))
    return rake(cells, {d: tempered_targets(cells, d, power) for d in DIMENSIONS}, keep)


def sample_to_targets(documents: DataFrame, power: float = 0.9, keep: float | None = None) -> DataFrame:
    """The sampled documents, with the columns they came with."""
    return drawn(documents, saved(calibrated_cells(documents, power, keep))).where("sampled").select("row.*")
