"""Committee ratings are a fixed point of the results, and find a planted order."""

import random
from collections import Counter

import pytest

from podium import schemas
from podium.plans import ratings
from tests.test_people_and_forecast import entry


def test_ratings_explain_the_results(spark):
    draw = random.Random(5)
    power = {"AAA": 8, "BBB": 4, "CCC": 2, "DDD": 1}
    rows, wins = [], Counter()
    for games in range(300):
        left, order = dict(power), []
        while left:
            order.append(draw.choices(list(left), left.values())[0])
            del left[order[-1]]
        medals = dict(zip(order, ["Gold", "Silver", "Bronze", None]))
        rows += [entry(NOC=noc, Medal=medal, Games=str(games)) for noc, medal in medals.items()] + [entry(NOC=order[0], Games=str(games))]
        wins.update((a, b) for i, a in enumerate(order) for b in order[i + 1 :])
    rows += [entry(NOC=None, Medal="Gold", Games="1"), entry(NOC="EEE", Sport="Golf", Medal="Gold")]
    found = {r.NOC: r for r in ratings.committee_strength_by_sport(spark.createDataFrame(rows, schemas.CURATED)).collect()}
    assert sorted(found, key=lambda noc: -found[noc].strength) == list(power)
    for noc, r in found.items():
        others = [o for o in power if o != noc]
        assert (r.wins, r.losses) == (sum(wins[noc, o] for o in others), sum(wins[o, noc] for o in others))
        expected = sum((wins[noc, o] + wins[o, noc]) * r.strength / (r.strength + found[o].strength) for o in others)
        assert r.wins + 1 == pytest.approx(expected + 2 * r.strength / (r.strength + 1), abs=1e-4)


def test_no_medals_give_no_ratings(spark):
    assert ratings.committee_strength_by_sport(spark.createDataFrame([entry()], schemas.CURATED)).collect() == []
