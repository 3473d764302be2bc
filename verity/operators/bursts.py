"""Finding the days on which a term was suddenly frequent."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "term string, first int, last int, statuses bigint, weight double"
EQUAL = 1e-9  # costs closer than this are equal


def bursting_days(found: np.ndarray, totals: np.ndarray, rise: float) -> tuple[np.ndarray, np.ndarray]:
    """Which days burst, for each row of ``found``, and how much less a day then costs.

    ``found`` has a row per term and a column per day.  Each day is calm or bursting; a
    bursting one expects the term ``rise`` times as often.  The states that explain the
    counts best at the lowest cost are found for all terms at once, day by day.
    """
    usual = found.sum(axis=1, keepdims=True) / totals.sum()
    calm, burst = (-(found * np.log(p) + (totals - found) * np.log1p(-p)) for p in (usual, rise * usual))
    start = math.log(len(totals))
    # Cost and bursting days of the best way to end in each state.
    costs = np.stack([np.zeros(len(found)), np.full(len(found), np.inf)])
    days = np.zeros((2, len(found)))
    came_from = np.zeros((2, *found.shape), bool)
    for day in range(len(totals)):
        ways = np.stack([costs, costs + [[start], [0.0]]])  # to calm and to bursting, from either
        less = ways[:, 1] < ways[:, 0] - EQUAL
        from_burst = less | ((ways[:, 1] <= ways[:, 0] + EQUAL) & (days[1] < days[0]))
        came_from[:, :, day] = from_burst
        costs = np.where(from_burst, ways[:, 1], ways[:, 0]) + np.stack([calm[:, day], burst[:, day]])
        days = np.where(from_burst, days[1], days[0]) + [[0], [1]]
    state = (costs[1] < costs[0] - EQUAL) | ((costs[1] <= costs[0] + EQUAL) & (days[1] < days[0]))
    bursting = np.zeros(found.shape, bool)
    for day in reversed(range(len(totals))):
        bursting[:, day] = state
        state = came_from[state.astype(int), np.arange(len(found)), day]
    return bursting, calm - burst


def term_bursts(counts: DataFrame, totals: Sequence[int], rise: float = 2.0) -> DataFrame:
    """Unbroken runs of bursting days per term, with the days' numbers.

    ``counts`` (``term``, ``day``, ``found``) has a row for each day with the term, numbered from 0;
    ``totals`` is what ``found`` is a part of, per day.  Terms that cannot become
    ``rise`` times as frequent have no bursts.
    """
    totals = np.array(totals, float)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.zeros((len(batch), len(totals)))
            for row, days in enumerate(batch["days"]):
                for day in days:
                    found[row, day["day"]] = day["found"]
            bursting, weight = bursting_days(found, totals, rise)
            edges = np.diff(np.pad(bursting.astype(int), ((0, 0), (1, 1))), axis=1)
            (row, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            sums = [[part[r, a:b].sum() for r, a, b in zip(row, first, end)] for part in (found, weight)]
            yield pd.DataFrame(
                {"term": batch["term"].to_numpy()[row], "first": first, "last": end - 1, "statuses": np.array(sums[0], "int64"), "weight": np.array(sums[1], float)}
            )

    by_term = counts.groupBy("term").agg(F.collect_list(F.struct("day", "found")).alias("days"), F.sum("found").alias("all"))
    return by_term.where(F.col("all") * rise < float(totals.sum())).select("term", "days").mapInPandas(runs, RUNS)
