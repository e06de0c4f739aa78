"""How CSV exports are split into files."""

from podium.sources import tables


def test_csv_files_are_bounded(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_CSV_FILE", 10)
    tables.write_csv(spark.range(0, 45, 1, 1), scratch)
    assert len(spark.read.text(scratch).inputFiles()) == 5
