"""Record identity and de-duplication.

Delivery is at-least-once: a record may arrive more than once, always as an
exact copy with the same ``(topic, partition, offset)``. De-duplicating
shuffles on the record id, which spreads evenly however skewed the record
keys are. Aggregates that are insensitive to copies (min, max, latest-by)
skip this step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.feeds import RECORD_ID


def distinct_records(df: DataFrame, id_cols=RECORD_ID) -> DataFrame:
    """Keep one copy of every record (any copy serves: copies are identical)."""
    return df.dropDuplicates(list(id_cols))


def distinct_within_feed(df: DataFrame) -> DataFrame:
    """De-duplicate rows of one feed, whose topic is fixed, by partition and offset."""
    return df.dropDuplicates(["partition", "offset"])
