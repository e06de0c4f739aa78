"""Stored tables, updates, restarts and CSV round trips."""

import os

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.plans import job, jobs
from podium.plans.curation import curate_source, read_inputs
from podium.plans.job import STEPS, STORED_TABLES, apply_delivery, clean_stored_table, run_curation, store_named_curation
from podium.operators.profile import partition_profile
from podium.sources.tables import exists, read_csv, replace_groups, save_named_table, save_table, update_table, write_csv
from tests.conftest import data_dir
from tests.expected_sql import as_multiset


def _contents(spark, paths):
    return {name: as_multiset(spark.read.parquet(paths[name]).collect()) for name in STORED_TABLES}


@pytest.fixture(scope="module")
def uninterrupted(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = run_curation(spark, data_dir("sf0.001"), root)
    return _contents(spark, paths)


def test_job_stores_cleaned_tables(spark, uninterrupted):
    c = curate_source(spark, data_dir("sf0.001"))
    assert uninterrupted["deduplicated"] == as_multiset(c.clean.collect())
    assert uninterrupted["curated"] == as_multiset(c.curated_clean.collect())
    assert uninterrupted["host_dimension"] == as_multiset(c.host_dim.collect())
    assert uninterrupted["enriched"] == as_multiset(c.enriched.collect())


@pytest.mark.parametrize("stop_after", STEPS)
def test_restart_after_any_step_ends_like_one_run(spark, scratch, uninterrupted, stop_after):
    folder = data_dir("sf0.001")
    run_curation(spark, folder, scratch, stop_after=stop_after)
    paths = run_curation(spark, folder, scratch)
    assert _contents(spark, paths) == uninterrupted
    assert sorted(os.listdir(scratch)) == sorted(STORED_TABLES)


def test_update_is_idempotent_and_seen_by_a_new_session(spark, scratch):
    path = f"{scratch}/curated"
    save_table(curate_source(spark, data_dir("odd")).curated, path)
    first = as_multiset(clean_stored_table(spark, path).collect())
    second = as_multiset(clean_stored_table(spark, path).collect())
    assert first == second
    other = spark.newSession()
    assert as_multiset(other.read.parquet(path).collect()) == first
    left = other.read.parquet(path).agg(F.count_if((F.col("Medal") == "NA") | (F.col("Region") == "NA"))).collect()
    assert left[0][0] == 0


def test_update_leaves_rows_with_null_predicate(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k int, v string").write.parquet(path)
    out = update_table(spark, path, [({"v": F.lit("z")}, F.col("k") > 1)])
    assert sorted(out.collect(), key=lambda r: r.v) == sorted(
        [(1, "a"), (None, "b"), (3, "z")], key=lambda r: r[1])


def test_update_reads_the_old_row(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, 2)], "a int, b int").write.parquet(path)
    out = update_table(spark, path, [({"a": F.col("b"), "b": F.col("a")}, None)]).collect()
    assert (out[0].a, out[0].b) == (2, 1)


def test_csv_bare_carriage_returns_without_final_newline(spark, scratch):
    path = os.path.join(scratch, "noc.csv")
    # Invented committee rows: quoted comma, text NA and empty fields.
    with open(path, "w", newline="") as f:
        f.write('NOC,region,notes\rAAA,"Nix, North",\rBBB,NA,some note\rCCC,,x')
    rows = [tuple(r) for r in read_csv(spark, path, schemas.NOC_REGIONS).collect()]
    assert rows == [("AAA", "Nix, North", None), ("BBB", "NA", "some note"), ("CCC", None, "x")]


def test_csv_unparsable_numbers_become_null(spark, scratch):
    path = os.path.join(scratch, "events.csv")
    with open(path, "w") as f:
        f.write("ID,Name,Sex,Age,Height,Weight,Team,NOC,Games,Year,Season,City,Sport,Event,Medal\n")
        f.write('x1,"Ana ""Al"" Lo ",F,NA,,"",T,AAA,2000 Summer,20o0,Summer,C,S,E,NA\n')
    r = read_csv(spark, path, schemas.ATHLETE_EVENTS).collect()[0]
    assert (r.ID, r.Name, r.Age, r.Height, r.Weight, r.Year, r.Medal) == (None, 'Ana "Al" Lo ', "NA", None, "", None, "NA")


def test_csv_round_trip_keeps_everything(spark, scratch):
    # Made-up rows with the awkward cases a CSV writer must quote or keep.
    rows = [
        (1, " lead and trail ", "", None, 'say "hi"', "line\nbreak", 72.5),
        (2, "comma, inside", "NA", "ünïcødé", "", "x", 1e-7),
        (None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "a bigint, b string, c string, d string, e string, f string, g double")
    write_csv(df, f"{scratch}/out")
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", df.schema)
    assert as_multiset(back.collect()) == as_multiset(rows)
    assert back.count() == 3


def test_clean_export_round_trip(spark):
    from podium.plans import jobs
    from podium.plans.job import stored_clean

    folder = data_dir("odd")
    exported = jobs.clean_csv_export(spark, folder)
    assert as_multiset(exported.collect()) == as_multiset(stored_clean(spark, folder).collect())


def test_validation_store_splits_every_row(spark, scratch):
    from podium.plans import quality
    from podium.plans.curation import read_inputs

    raw, _, _ = read_inputs(spark, data_dir("odd"))
    quality.store_validated(raw, scratch + "/v")
    valid = quality.read_valid(spark, scratch + "/v", raw.schema)
    quarantined = quality.read_quarantine(spark, scratch + "/v", raw.schema)
    assert valid.count() + quarantined.count() == raw.count()
    assert valid.columns == raw.columns
    assert as_multiset(valid.collect()) == as_multiset(raw.exceptAll(quarantined.drop("reasons")).collect())
    assert SparkSession.getActiveSession() is not None


def test_reports_can_read_the_job_output(spark, scratch):
    from podium.plans import reports
    from podium.plans.job import read_stored_curation

    folder = data_dir("sf0.001")
    run_curation(spark, folder, scratch)
    stored = read_stored_curation(spark, scratch)
    c = curate_source(spark, folder)
    assert as_multiset(stored["clean"].collect()) == as_multiset(c.clean.collect())
    assert as_multiset(reports.medals_by_team(stored["clean"]).collect()) == as_multiset(
        reports.medals_by_team(c.clean).collect())


def test_update_without_matches_leaves_files_alone(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").write.parquet(path)
    before = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    update_table(spark, path, [({"v": F.lit("z")}, F.col("v") == "NA")])
    assert sorted(f for f in os.listdir(path) if f.endswith(".parquet")) == before


def test_validation_of_an_empty_feed(spark, scratch):
    from podium.plans import quality

    raw = spark.createDataFrame([], schemas.ATHLETE_EVENTS)
    quality.store_validated(raw, scratch + "/v")
    assert quality.read_quarantine(spark, scratch + "/v", raw.schema).count() == 0
    assert quality.read_valid(spark, scratch + "/v", raw.schema).columns == raw.columns


def _copy_inputs(spark, folder):
    for name in ("athlete_events", "noc_regions", "host_cities"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")


def test_reports_see_rows_that_arrive_later(spark, scratch):
    _copy_inputs(spark, scratch)
    entries = f"{scratch}/athlete_events.parquet"
    before = jobs.clean_entries(spark, scratch).count(), jobs.athletes_by_sex(spark, scratch).collect()
    late = spark.read.parquet(entries).limit(50).withColumn("ID", F.col("ID") + 10_000_000).checkpoint()
    late.write.mode("append").parquet(entries)
    assert jobs.clean_entries(spark, scratch).count() > before[0]
    assert jobs.athletes_by_sex(spark, scratch).collect() != before[1]


def test_stored_stages_can_be_removed(spark, scratch):
    _copy_inputs(spark, scratch)
    rows = jobs.athletes_by_sex(spark, scratch).collect()
    paths = job._stored_paths(spark, scratch)
    job.remove_stored_stages(spark)
    assert not any(exists(spark, path) for path in paths)
    assert jobs.athletes_by_sex(spark, scratch).collect() == rows


@pytest.mark.parametrize("copying", [False, True])
def test_update_after_a_stop_is_right_and_leaves_nothing(spark, scratch, copying):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").write.parquet(path)
    # A run that stopped: the new version is staged, and maybe the table is half overwritten.
    spark.createDataFrame([(1, "a"), (2, "z")], "k int, v string").write.parquet(f"{path}.next")
    if copying:
        os.remove(f"{path}/_SUCCESS")
    out = update_table(spark, path, [({"v": F.lit("z")}, F.col("k") == 2)])
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, "z")]
    assert os.listdir(scratch) == ["t"]


def test_export_and_curation_replace_their_earlier_output(spark):
    folder = data_dir("sf0.001")
    for query in (jobs.clean_csv_export, jobs.athlete_curation):
        first = query(spark, folder)
        rows, place = first.count(), {os.path.dirname(f) for f in first.inputFiles()}
        again = query(spark, folder)
        assert again.count() == rows
        assert {os.path.dirname(f) for f in again.inputFiles()} == place


def test_rows_for_a_chosen_athlete(spark):
    folder = data_dir("sf0.001")
    athlete = jobs.curated_entries(spark, folder).where("ID IS NOT NULL").first().ID
    found = jobs.rows_for_athlete(spark, folder, athlete)
    assert {r.ID for r in found.collect()} == {athlete}


def test_named_tables_are_replaced_and_updated_by_name(spark, scratch):
    stages = curate_source(spark, data_dir("odd"))
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in store_named_curation(spark, data_dir("odd"), scratch).collect()}
        assert as_multiset(spark.table("FINAL_JOINED").collect()) == as_multiset(stages.curated_clean.collect())
        assert as_multiset(spark.table("final_joined_distinct").collect()) == as_multiset(stages.clean.collect())
        assert counts["joinedData"] == stages.enriched.count() and counts["host_countries"] == stages.host_dim.count()


def test_delivery_replaces_its_games_only(spark, scratch):
    raw, regions, hosts = read_inputs(spark, data_dir("odd"))
    latest = F.col("Games") == raw.agg(F.max("Games")).first()[0]
    expected = as_multiset(curate_source(spark, data_dir("odd")).clean.collect())
    path = f"{scratch}/clean"
    apply_delivery(spark, raw.withColumn("Medal", F.when(latest, "NA").otherwise(F.col("Medal"))), regions, hosts, path)
    for _ in range(2):
        assert as_multiset(apply_delivery(spark, raw.where(latest), regions, hosts, path).collect()) == expected


@pytest.mark.parametrize("stopped_at", ["writing", "moved out", "old version moved"])
def test_update_is_recovered_from_a_stop_at_any_step(spark, scratch, stopped_at):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        path = f"{scratch}/t"
        spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string").write.parquet(path)
        update_table(spark, path, [({"v": F.lit("y")}, F.col("k") == 1)])
        new = spark.read.parquet(path).withColumn("v", F.when(F.col("k") == 2, "z").otherwise(F.col("v")))
        new.write.mode("overwrite").parquet(f"{path}/_previous")
        if stopped_at != "writing":
            os.rename(f"{path}/_previous", f"{path}.next")
        if stopped_at == "old version moved":
            os.rename(path, f"{path}.next/_previous")
        out = update_table(spark, path, [({"v": F.lit("z")}, F.col("k") == 2), ({"v": F.lit("x")}, F.col("k") == 3)])
        assert sorted(map(tuple, out.collect())) == [(1, "y"), (2, "z"), (3, "x")]
        assert os.listdir(scratch) == ["t"] and not os.path.exists(f"{path}/_SUCCESS")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_partition_profile_counts_rows_where_they_lie(spark):
    df = spark.range(0, 60, 1, 4).where("id >= 15")
    out = partition_profile(df)
    assert out.collect() == [(3, 45)]
    assert "RoundRobin" not in out._jdf.queryExecution().toString()
    assert partition_profile(df.where("id < 0")).collect() == [(0, 0)]


def test_stored_tables_are_compressed_well(spark, scratch):
    df = spark.createDataFrame([(i, "NA") for i in range(50)], "id int, Medal string")
    save_table(df, f"{scratch}/saved")
    save_table(df, f"{scratch}/updated")
    update_table(spark, f"{scratch}/updated", [({"Medal": F.lit("none")}, F.col("Medal") == "NA")])
    save_named_table(df, "compressed_medals", f"{scratch}/named")
    replace_groups(df, f"{scratch}/groups", "Medal")
    for name in ("saved", "updated", "named", "groups"):
        files = spark.read.parquet(f"{scratch}/{name}").inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)
