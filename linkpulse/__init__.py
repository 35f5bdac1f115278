"""Spark-native processing of network-link telemetry.

The library turns raw message-bus records from five telemetry feeds (alarms,
cumulative byte counters, link capacity snapshots, service-code routes and
traffic-class definitions) into routed alarms, windowed link throughput and
per-link bandwidth profiles, in batch or as Structured Streaming jobs.

Layout:

- ``sources``    reading feeds and tables, writing sinks, JDBC reads
- ``functions``  Column-level building blocks (JSON field access, rate math)
- ``operators``  DataFrame-level building blocks (validation, decoding,
                 de-duplication, skew-safe ordered scans and as-of lookups)
- ``plans``      the batch jobs, one function per result table
- ``streaming``  the streaming jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
