"""Reading query results from an operations database over JDBC.

``read_query`` runs a SQL query on the database and returns its result set
as a DataFrame. With a numeric ``partition_column`` and bounds the query is
wrapped as a sub-select and read by ``num_partitions`` parallel range
queries instead of one connection; errors propagate to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, query: str, driver: str | None = None, user: str | None = None,
                 password: str | None = None, partition_column: str | None = None,
                 lower_bound: int | None = None, upper_bound: int | None = None,
                 num_partitions: int | None = None, fetch_size: int = 10000) -> dict[str, str]:
    """Spark JDBC options for ``query``; parallel when partitioned."""
    opts = {"url": url, "fetchsize": str(fetch_size)}
    if driver:
        opts["driver"] = driver
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update({
            "dbtable": f"({query}) q",
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    else:
        opts["query"] = query
    return opts


def read_query(spark: SparkSession, url: str, query: str, **kwargs) -> DataFrame:
    """Run ``query`` against the database at ``url`` and return its rows."""
    return spark.read.format("jdbc").options(**jdbc_options(url, query, **kwargs)).load()
