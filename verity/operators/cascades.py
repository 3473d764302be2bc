"""Following reposts back to the statuses that started them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verity.session import checkpoint_root


def repost_roots(statuses: DataFrame) -> DataFrame:
    """``root`` and ``steps`` to it for every status that reposts another of the table.

    ``statuses`` has one row per ``status_id``, with ``reposted_id``; its other
    columns stay.  A root is a status whose own ``reposted_id`` is null or not in
    the table.  Statuses that lead into a circle have no root and don't come out.

    Each round replaces the ancestor a status knows by the one that ancestor
    knows, which doubles the distance covered: a chain of a million reposts takes
    about 20 rounds.  Rounds are checkpointed, and only unfinished rows are joined.
    """
    checkpoint_root(statuses.sparkSession)
    known = statuses.select(F.col("status_id").alias("root"))
    state = (
        statuses.withColumnRenamed("reposted_id", "root")
        .join(known, "root", "left_semi")
        .withColumns({"steps": F.lit(1).cast("bigint"), "done": F.lit(False)})
        .checkpoint()
    )
    before, left = None, state.count()
    # Every round finishes some statuses until only those on the way to a circle are left.
    while left and left != before:
        ancestors = state.select(
            F.col("status_id").alias("root"), F.col("root").alias("next"), F.col("steps").alias("more"), F.col("done").alias("last")
        )
        moved = state.where("not done").join(ancestors, "root", "left")
        moved = moved.select(
            *(c for c in state.columns if c not in ("root", "steps", "done")),
            F.coalesce("next", "root").alias("root"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("last", F.lit(True)).alias("done"),
        )
        state = state.where("done").unionByName(moved).checkpoint()
        before, left = left, state.where("not done").count()
    return state.where("done").drop("done", "reposted_id")
