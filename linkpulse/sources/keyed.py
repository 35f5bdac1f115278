"""Tables that are changed by key.

Rows lie in hash buckets of their key, one folder of Parquet files per bucket.
A version of the table is a small file that names the folder of each bucket. An
update reads and rewrites only the buckets its rows fall into, and counts once
its version file is there: readers see the old version or the new one, and a
failed update changes nothing. Reading costs one version, however many updates
came before.

One writer at a time. Versions are numbered; an update with a number that the
table has already reached is skipped, so a repeated micro-batch changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructType

from .tables import delete_folder

#: Enough for about ten million keys with narrow rows; give larger tables more.
BUCKETS = 32
_BUCKET = "key_bucket"


def newest(keys: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Keeps each key's row that is greatest in ``order`` (a partial aggregate)."""
    def of(rows: DataFrame) -> DataFrame:
        rest = F.struct(*[c for c in rows.columns if c not in keys])
        latest = F.max_by(rest, F.struct(*order))
        return rows.groupBy(*keys).agg(latest.alias("__row")).select(*keys, "__row.*").select(*rows.columns)
    return of


class KeyedTable:
    """The table at ``path``. NULL is a key value like any other."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.path, self.keys, self.buckets = spark, path, list(keys), buckets
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: dict[int, str] = {}

    def _folders(self, before: int | None = None) -> tuple[int, dict[int, str]]:
        """The newest version, or the newest one below ``before``, and the folder of each bucket."""
        try:
            known = self.spark.read.schema("bucket int, folder string, version long").parquet(f"{self.path}/versions")
            known = known if before is None else known.where(F.col("version") < before)
            newest_known = known.agg(F.max("version")).first()[0]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            newest_known = None
        if newest_known is None:
            return -1, {}
        return newest_known, {r.bucket: r.folder for r in known.where(F.col("version") == newest_known).collect()}

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            # Spark drops joins and unions with what a limit of 0 shows to be empty.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/rows/{folder}/{_BUCKET}={bucket}" for bucket, folder in folders.items()])

    def read(self, before: int | None = None) -> DataFrame:
        """The current rows, or those of the newest version below ``before``."""
        return self._rows(self._folders(before)[1])

    def merge(self, rows: DataFrame, order: Sequence[str], version: int | None = None) -> None:
        """Put ``rows`` in place of those with the same key, unless these are newer in ``order``.

        Only each key's newest row is written down and compared with the table.
        """
        latest = newest(self.keys, order)
        self.update(latest(rows), latest, version)

    def update(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int | None = None) -> None:
        """Replace the buckets that ``rows`` fall into by ``combine`` of their old rows and the new ones.

        ``combine`` must not mix keys nor drop all rows of a key. A key may have several rows.
        """
        current, folders = self._folders()
        version = current + 1 if version is None else version
        if version <= current:
            return
        folder = f"{version}-{uuid.uuid4().hex}"
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        self._written[version] = folder
        # Written down first: computing the rows may be costly, and they are read twice.
        changes = f"{self.path}/changes/{folder}"
        rows.select(*self.schema.names).withColumn(_BUCKET, bucket).write.parquet(changes)
        new = self.spark.read.schema(StructType([*self.schema.fields]).add(_BUCKET, IntegerType())).parquet(changes)
        touched = [r[0] for r in new.select(_BUCKET).distinct().collect()]
        if not touched:
            return
        old = self._rows({b: f for b, f in folders.items() if b in touched})
        combined = combine(old.unionByName(new.drop(_BUCKET))).withColumn(_BUCKET, bucket)
        (combined.repartition(len(touched), _BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.path}/rows/{folder}"))
        # One file: it appears whole or not at all.
        versions = [(b, f) for b, f in (folders | dict.fromkeys(touched, folder)).items()]
        self.spark.createDataFrame(versions, "bucket int, folder string").coalesce(1).write.parquet(
            f"{self.path}/versions/version={version}")
        delete_folder(self.spark, changes)
        self._drop_unused(current, set(folders.values()) | {folder})

    def _drop_unused(self, previous: int, used: set[str]) -> None:
        """Delete what this object has written and neither the newest version nor the one before it uses."""
        for version, folder in list(self._written.items()):
            if version < previous:
                delete_folder(self.spark, f"{self.path}/versions/version={version}")
                if folder not in used:
                    delete_folder(self.spark, f"{self.path}/rows/{folder}")
                    del self._written[version]


def merged(rows: DataFrame, path: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge ``rows`` into the table at ``path``, which may be new, and read the table back."""
    table = KeyedTable(rows.sparkSession, path, rows.schema, keys)
    table.merge(rows, order)
    return table.read()
