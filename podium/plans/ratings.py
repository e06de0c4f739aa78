"""Strength of committees from who beat whom, so that a medal counts for more in a strong field."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Made-up wins and losses of each committee against one of average strength; they keep ratings finite.
PRIOR_RESULTS = 1.0
PRECISION = 1e-9


def ratings(wins: np.ndarray, precision: float = PRECISION) -> np.ndarray:
    """Bradley-Terry strengths, where wins[i, j] is how often i beat j.

    Newton steps on the logarithms of the strengths, shortened while they are long. The
    likelihood has one maximum, where everybody has as many wins as expected.
    """
    met, won = wins + wins.T, wins.sum(1) + PRIOR_RESULTS
    level = np.zeros(len(wins))
    while True:
        chance = 1 / (1 + np.exp(level - level[:, None]))
        average = 1 / (1 + np.exp(-level))
        missing = won - (met * chance).sum(1) - 2 * PRIOR_RESULTS * average
        weight = met * chance * (1 - chance)
        step = np.linalg.solve(np.diag(weight.sum(1) + 2 * PRIOR_RESULTS * average * (1 - average)) - weight, missing)
        length = np.abs(step).max(initial=0)
        if length < precision:
            return np.exp(level)
        level += step / (1 + length)


def committee_strength_by_sport(clean: DataFrame) -> DataFrame:
    """Rating of each committee in each sport, from its results against others in the same events.

    In an event at one Games, a committee beats all whose best medal there is lower, or who have
    none. The odds that one beats another are the ratio of their strengths; 1 is average.
    Entries without Sport, Event, Games or NOC are left out, as are committees that neither beat
    anyone nor were beaten.

    Spark reduces the entries to results between pairs of committees. A sport's table of them
    grows with the number of committees, not with the entries.
    """
    field = ["Sport", "Event", "Games"]
    place = F.when(F.col("Medal") == "Gold", 3).when(F.col("Medal") == "Silver", 2).when(F.col("Medal") == "Bronze", 1).otherwise(0)
    best = clean.where("NOC IS NOT NULL").groupBy(*field, "NOC").agg(F.max(place).alias("place"))
    winners = best.where("place > 0").select(*field, F.col("NOC").alias("winner"), F.col("place").alias("won"))
    beaten = winners.join(best, field).where("won > place").groupBy("Sport", "winner", F.col("NOC").alias("loser")).agg(F.count("*").alias("n"))

    def rate(pairs: pd.DataFrame) -> pd.DataFrame:
        names = np.unique(pairs[["winner", "loser"]].to_numpy().ravel().astype(str))
        wins = np.zeros((len(names), len(names)))
        wins[np.searchsorted(names, pairs["winner"].to_numpy().astype(str)), np.searchsorted(names, pairs["loser"].to_numpy().astype(str))] = pairs["n"]
        return pd.DataFrame({"Sport": pairs["Sport"].iloc[0], "NOC": names, "wins": wins.sum(1).astype(int), "losses": wins.sum(0).astype(int), "strength": ratings(wins)})

    return beaten.groupBy("Sport").applyInPandas(rate, "Sport string, NOC string, wins long, losses long, strength double")
