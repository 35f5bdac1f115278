"""Running streaming queries and reading what they wrote."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import path_exists

BATCH_COL = "batch_id"


def start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` with ``sink`` called once per micro-batch.

    ``available_now`` processes everything present and stops (backfills and
    tests); otherwise the query runs continuously at ``processing_time``.
    """
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def batch_writer(path: str, partition_by: list[str] | None = None,
                 fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A micro-batch sink writing each batch to ``path/batch_id=<n>``.

    A replayed batch overwrites its own folder, so output is exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite").format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(f"{path}/{BATCH_COL}={batch_id}")
    return write


HOUR_COL = "event_hour"


def once_writer(path: str, ids: list[str], partition_by: list[str] | None = None) -> Callable[[DataFrame, int], DataFrame]:
    """A micro-batch sink that writes each record once, however late it comes,
    and returns what it wrote.

    The rows already written are the memory: a batch drops its own repeats and
    what other batches wrote for the same hours (copies share their ``ts``).
    Folders are laid out by hour first, so only the hours of the batch are
    listed and read, however long the history is. The batch's own rows don't
    count as memory, so a replayed batch replaces itself.
    """
    def sink(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        hour = F.coalesce(F.floor(F.unix_seconds("ts") / 3600), F.lit(-1)).cast("long")
        rows = batch.dropDuplicates(ids).withColumns({HOUR_COL: hour, BATCH_COL: F.lit(batch_id).cast("long")}).persist()
        try:
            hours = [f"{path}/{HOUR_COL}={r[0]}" for r in rows.select(HOUR_COL).distinct().collect()]
            earlier = [h for h in hours if path_exists(spark, h)]
            new = rows
            if earlier:
                written = (spark.read.option("basePath", path).schema(rows.select(*ids, HOUR_COL, BATCH_COL).schema)
                           .parquet(*earlier).where(F.col(BATCH_COL) != batch_id))
                new = rows.join(written.select(*ids, HOUR_COL), [*ids, HOUR_COL], "left_anti")
            (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(HOUR_COL, BATCH_COL, *(partition_by or [])).parquet(path))
            own = [h for h in (f"{h}/{BATCH_COL}={batch_id}" for h in hours) if path_exists(spark, h)]
            if not own:
                return spark.createDataFrame([], rows.schema)
            return spark.read.option("basePath", path).schema(rows.schema).parquet(*own)
        finally:
            rows.unpersist()
    return sink


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All micro-batch outputs below ``path``, with their ``batch_id``."""
    return spark.read.format(fmt).load(path)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted row per key (greatest batch id): the merged view of
    an update-mode output log. A partial aggregate, so no key is gathered."""
    rest = [c for c in updates.columns if c not in keys and c != BATCH_COL]
    latest = F.max_by(F.struct(*rest), F.col(BATCH_COL))
    return updates.groupBy(*keys).agg(latest.alias("__r")).select(*keys, "__r.*")
