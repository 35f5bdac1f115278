"""Batch jobs write their rows, wire records and quarantine."""

import pytest

from linkpulse.plans import feeds, outputs, profile, throughput

from .compare import diff, rows_of_spark


@pytest.mark.parametrize("run, rows, wire, topics", [
    (outputs.run_link_throughput, throughput.link_throughput, throughput.throughput_wire_records, ["throughput"]),
    (outputs.run_channel_profile, profile.channel_profile, profile.profile_wire_records, ["operational_scpc", "wan_op_db", "traffic"])])
def test_all_outputs(spark, data_root, tmp_path, run, rows, wire, topics):
    d, out = f"{data_root}/odd", str(tmp_path / "out")
    a, b = rows_of_spark(run(spark, d, out)), rows_of_spark(rows(spark, d))
    assert a == b, diff(a, b)
    sent = spark.read.json(f"{out}/wire")
    assert sent.columns == ["key", "value"] and sent.count() == wire(spark, d).count()
    rejects = feeds.feed_rejects(spark, d)
    a = rows_of_spark(spark.read.parquet(f"{out}/quarantine").select(*rejects.columns))
    b = rows_of_spark(rejects.where(rejects.topic.isin(topics)))
    assert a == b and a, diff(a, b)
