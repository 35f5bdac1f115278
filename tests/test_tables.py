"""Jobs that write tables: archive re-runs, backfill ranges, keyed upserts."""

from pyspark.sql import functions as F

from linkpulse.plans import alarms, feeds, throughput


def test_archive_rerun_adds_nothing(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    path = str(tmp_path / "archive")
    first = feeds.feed_archive(spark, d, path).count()
    second = feeds.feed_archive(spark, d, path).count()
    assert first == second == feeds.archive_rows(spark, d).count()
    parts = {p.name.split("=")[0] for p in (tmp_path / "archive").iterdir() if "=" in p.name}
    assert parts == {"topic"}


def test_backfill_replaces_only_its_hours(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    path = str(tmp_path / "table")
    throughput.backfill_throughput(spark, d, path, "2026-03-02T00:00:00Z", "2026-03-03T00:00:00Z")
    before = spark.read.parquet(path)
    outside = before.where(F.col("window_hour") < "2026-03-02T06").count()
    total = before.count()
    got = throughput.throughput_backfill(spark, d, path).count()
    again = throughput.throughput_backfill(spark, d, path).count()
    full = throughput.link_throughput(spark, d).where(
        (F.col("window_start") >= F.lit("2026-03-02 06:00:00")) & (F.col("window_start") < F.lit("2026-03-02 12:00:00")))
    assert got == again == full.count()
    after = spark.read.parquet(path)
    assert after.where(F.col("window_hour") < "2026-03-02T06").count() == outside
    assert after.count() == total


def test_backfill_replaces_exactly_its_range(spark, table_dir, tmp_path):
    def samples(times):
        return table_dir({"counter_feed": [
            {"key": "k", "value": '{"bytes": 1, "bytes": 5}', "offset": i, "ts": f"2026-03-02T{t}Z"} for i, t in enumerate(times)]})

    def starts():
        return sorted(r.window_start for r in throughput.read_throughput_table(spark, path).collect())

    path = str(tmp_path / "result")
    day = ("2026-03-02T00:00:00Z", "2026-03-03T00:00:00Z")
    throughput.backfill_throughput(spark, samples(["01:00:00", "01:30:00", "02:10:00", "03:00:00", "03:00:10"]), path, *day)
    before = starts()
    assert len(before) == 5
    throughput.backfill_throughput(spark, samples(["01:00:20", "01:40:00"]), path, "2026-03-02T01:30:00Z", "2026-03-02T03:00:10Z")
    after = starts()
    assert [x in after for x in before] == [True, False, False, False, True] and len(after) == 3


def test_clean_and_empty_feeds_can_be_read_back(spark, table_dir):
    d = table_dir({"counter_feed": [{"key": "k", "value": '{"bytes": 1}', "offset": 1, "ts": "2026-03-02T00:00:00Z"}]})
    rejects = feeds.feed_rejects_quarantined(spark, d)
    assert rejects.columns == ["topic", "partition", "offset", "reason"] and rejects.count() == 0
    assert alarms.alarm_routing_outputs(spark, d).count() == 0
    assert throughput.throughput_backfill(spark, d).count() == 0
