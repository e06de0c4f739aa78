"""The warehouse model gives the clean table back, and keys outlast later loads."""

from podium import schemas
from podium.plans import warehouse
from podium.plans.job import stored_clean
from tests.conftest import data_dir
from tests.test_people_and_forecast import entry


def plain(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def keys_by_values(rows):
    return {name: {tuple(r[c] for c in columns): r[key] for r in rows} for name, (key, columns) in warehouse.DIMENSIONS.items()}


def test_loads_keep_keys_and_repeat_no_rows(spark, scratch):
    clean = stored_clean(spark, data_dir("odd"))
    clean = clean.union(clean.limit(20))
    part = clean.where("Year < 1990 OR Year IS NULL")
    warehouse.store_model(part, scratch)
    early = keys_by_values(warehouse.read_model(spark, scratch).collect())
    for _ in range(2):
        warehouse.store_model(clean.repartition(5), scratch)
        rows = warehouse.read_model(spark, scratch).collect()
        assert plain(r[4:] for r in rows) == plain(clean.collect())
        late = keys_by_values(rows)
        for name, keys in late.items():
            assert len(set(keys.values())) == len(keys) == spark.read.parquet(f"{scratch}/{name}").count()
            assert early[name].items() <= keys.items()


def test_no_entries_make_an_empty_model(spark, scratch):
    warehouse.store_model(spark.createDataFrame([], schemas.CURATED), scratch)
    assert warehouse.read_model(spark, scratch).collect() == []
