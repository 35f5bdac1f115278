"""Rate arithmetic and time bucketing shared by the throughput and profile jobs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MEGA = 1_000_000.0


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``.

    Works on microseconds since the epoch, so the result does not depend on
    the session time zone (hours are UTC hours).
    """
    us = F.unix_micros(ts)
    step = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, step))


def add_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(seconds) * 1_000_000))


def time_bucket(ts: Column, seconds: int) -> Column:
    """Integer index of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds) * 1_000_000)).cast("bigint")


def bit_rate(min_bytes: Column, max_bytes: Column, seconds: float) -> Column:
    """Bits per second from the growth of a byte counter over a window."""
    return (max_bytes - min_bytes) * F.lit(8.0) / F.lit(float(seconds))


def series_key(link: Column, traffic_class: Column, direction: Column) -> Column:
    """``link-class-direction``; a missing label is written ``null``."""
    return F.concat_ws("-", *[F.coalesce(c, F.lit("null")) for c in (link, traffic_class, direction)])


def mbps_to_bps(x: Column) -> Column:
    return x * F.lit(MEGA)


def rate_cap(rate: Column, link_rate: Column) -> Column:
    """Cap a link rate at the link's available rate (0 when unknown)."""
    return F.least(rate, F.coalesce(link_rate, F.lit(0.0)))


def class_weight(cir_bps: Column, link_cir_bps: Column, total: Column, link_rate: Column) -> Column:
    """Share of a class in its channel group, scaled by total over link rate.

    ``(cir / link_cir) * (total / link_rate) * 100``; NULL when the link's
    committed rate or available rate is zero, as such weights are undefined.
    """
    defined = (link_cir_bps != 0) & (link_rate != 0)
    return F.when(defined, (cir_bps / link_cir_bps) * (total / link_rate) * F.lit(100.0))
