"""Small planning helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which rows without a join key are spread.
PARTS = 64
#: Distinct rows of which every task may get a copy for each part.
FEW_ROWS = 5_000
#: Rows that one task makes where every row meets every other.
TASK_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int, what: str = "table") -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the frame
    is returned as it is, and the planner falls back to a shuffled join (with
    adaptive execution free to re-plan it at run time).
    """
    n = df.limit(max_rows + 1).count()
    if n > max_rows:
        return df
    return F.broadcast(df)


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """The broadcast hint for a frame derived from size-checked inputs, when they passed."""
    return F.broadcast(df) if small else df


def join_each(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every left row with every right row, or with nulls where there is no right row.

    The right rows are reduced to distinct ones with counts, which are broadcast
    if they are few.  The left rows are dealt evenly over ``PARTS`` tasks, or over
    more if each would make over ``TASK_ROWS`` rows, however small the left side is.
    """
    part, copies = "join_part", "join_copies"
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    kinds = right.groupBy(*right.columns).agg(F.count(F.lit(1)).alias(copies))
    n_kinds = kinds.limit(FEW_ROWS + 1).count()
    few = n_kinds <= FEW_ROWS
    tasks = max(PARTS, left.count() * n_kinds // TASK_ROWS) if few else PARTS
    kinds = broadcast_if(kinds.withColumn(part, parts), few)
    dealt = left.repartition(tasks).withColumn(part, F.pmod(F.xxhash64(F.struct("*")), F.lit(PARTS)))
    repeated = F.explode(F.array_repeat(F.lit(True), F.coalesce(F.col(copies), F.lit(1)).cast("int")))
    return dealt.join(kinds, part, "left").withColumn(copies, repeated).drop(part, copies)


def null_safe_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join where a null key matches null keys, without a null-key hot spot.

    A shuffled join on a nullable key sends every null-keyed row to one task.
    Rows with a non-null key take an ordinary equi-join, whose frequent keys
    adaptive execution splits; see ``join_each`` for those with a null key.
    """
    lk, rk = F.col(left_key), F.col(right_key)
    matched = left.where(lk.isNotNull()).join(right, lk == rk, "left")
    return matched.unionByName(join_each(left.where(lk.isNull()), right.where(rk.isNull())))


class MissingCheckpointDir(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_dir(spark) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir (a folder every executor can reach) before running this job"
        )
    return found


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from there.

    This cuts the lineage: later plans start from the saved partitions instead
    of re-planning (and, after a lost executor, re-running) everything before.
    The saved frame keeps its partitioning.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
