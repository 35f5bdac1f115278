import os
import tempfile

import pytest

from linkpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", app_name="linkpulse-tests", shuffle_partitions=8,
                      extra={"spark.default.parallelism": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="linkpulse-tests-")
        s.conf.set("spark.checkpoint.dir", folder)
        s.sparkContext.setCheckpointDir(folder)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def table_dir(tmp_path):
    """Write small hand-built tables as Parquet into a fresh folder."""
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    from linkpulse.sources.feeds import FEED_TOPICS, SPOKE_FEEDS

    def write(tables: dict[str, list[dict]]) -> str:
        for feed in FEED_TOPICS:
            rows = tables.get(feed, [])
            fields = [("key", pa.string()), ("value", pa.string()), ("topic", pa.string()),
                      ("partition", pa.int32()), ("offset", pa.int64()), ("ts", pa.timestamp("ms", tz="UTC"))]
            if feed in SPOKE_FEEDS:
                fields.append(("spoke", pa.string()))
            cols = {name: [] for name, _ in fields}
            for r in rows:
                for name, _ in fields:
                    if name == "topic":
                        cols[name].append(FEED_TOPICS[feed])
                    elif name == "ts":
                        cols[name].append(pd.Timestamp(r["ts"]).to_pydatetime())
                    elif name == "partition":
                        cols[name].append(r.get("partition", 0))
                    else:
                        cols[name].append(r.get(name))
            table = pa.table({n: pa.array(cols[n], type=t) for n, t in fields})
            pq.write_table(table, tmp_path / f"{feed}.parquet")
        if "site_links" in tables:
            pd.DataFrame(tables["site_links"]).to_parquet(tmp_path / "site_links.parquet", index=False)
        return str(tmp_path)

    return write
