"""Ordered reports keep their documented order, with ties and NULL keys among the rows."""

import pytest

from podium import schemas
from podium.plans import reports

# Report: its sort keys; a minus stands for descending.
ORDERS = {
    "shared_names": ["-count", "Name"],
    "medals_by_team": ["-medal_count", "Team"],
    "medal_mix_for_teams": ["-medal_count", "Team", "Medal"],
    "medals_by_year": ["Year", "Medal"],
    "sport_sex_split": ["-male_count", "Sport"],
    "sport_sex_ratio": ["-male_count", "Sport"],
    "medals_by_athlete": ["-medal_count", "Name", "Medal"],
    "teams_by_games": ["-team_count", "Games"],
    "events_by_games": ["-event_count", "Games"],
    "athletes_by_year_season": ["Year", "Season"],
    "sports_by_year_season": ["Year", "Season"],
    "entries_by_year_sex": ["Year", "Sex"],
    "age_by_region_sex": ["-avg_age", "Region", "Sex"],
    "weight_by_region_sex": ["-avg_weight", "Region", "Sex"],
    "height_by_region_sex": ["-avg_height", "Region", "Sex"],
    "entries_by_sport_sex": ["-gender_count", "Sport", "Sex"],
    "city_games_pairs": ["-game_count", "City", "Games"],
    "cities_by_games": ["-city_count", "Games"],
    "entries_by_name": ["games_count", "Name"],
    "medal_table_by_region": ["-gold", "-total", "Region"],
    "medals_by_region_year": ["Year", "Season", "Region"],
    "female_share_by_year": ["Year", "Season"],
    "home_games_medals": ["Games", "Country"],
    "games_overview": ["Games"],
    "medal_trend_by_region": ["Year", "Region"],
    "medals_per_athlete_distribution": ["medals", "Sex", "Season"],
    "repeat_medalists_by_sport": ["-repeat_medalists", "Sport"],
    "host_advantage_by_games": ["Games", "Country"],
    "medal_standings_by_games": ["Games", "rank", "NOC"],
    "event_programme_changes": ["Season", "Games", "Event"],
}


@pytest.fixture(scope="module")
def clean(spark):
    """Made-up entries: group i of a key has i entries or a tie with the next, and some keys are NULL."""
    rows = []
    for i in range(240):
        size = int((2 * i) ** 0.5) // 2
        year = 1980 + 4 * (size % 5)
        season = ("Summer", "Winter")[i % 3 == 0]
        rows.append((
            i // 3, f"Name {size % 7}" if i % 11 else None, ("F", "M", "M", None)[i % 4], 18 + size, 150 + size if i % 5 else None, 50.0 + size,
            reports.DEFAULT_TEAMS[size % 6], f"N{size % 4}", f"R{size % 4}" if size % 6 else None, f"{year} {season}", year, season,
            f"Sport {size % 5}", f"Event {(size + i % 2) % 9}", f"City {i % (2 + size % 3)}", f"R{i % 3}", ("Gold", "Silver", "Bronze", None)[(i // 2) % 4], None,
        ))
    return spark.createDataFrame(rows, schemas.CURATED).cache()


def before_or_equal(a, b, keys):
    """Whether row a may stand before row b; NULL comes last either way."""
    for key in keys:
        name = key.lstrip("-")
        x, y = a[name], b[name]
        if x is None or y is None:
            if x is not y:
                return y is None
        elif x != y:
            return (x > y) if key[0] == "-" else (x < y)
    return True


@pytest.mark.parametrize("name", ORDERS)
def test_order(clean, name):
    rows = getattr(reports, name)(clean).collect()
    first = ORDERS[name][0].lstrip("-")
    assert len(rows) > 1
    if first != "game_count":  # 1 for every pair by definition
        assert len({r[first] for r in rows}) > 1
    assert all(before_or_equal(a, b, ORDERS[name]) for a, b in zip(rows, rows[1:]))
