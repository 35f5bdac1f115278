"""Channel-group profile arithmetic as Column expressions.

For one link entry of a traffic message, given the service codes routed to
the link and the capacity snapshot in force:

- kept classes: those whose expression ends with ``"dscp " + code`` for some
  routed code (a literal suffix test: trailing space, other case, a double
  space or a clause after the code fail it; code ``1`` does not match
  ``dscp 21``);
- link CIR: sum of kept CIRs (Mbit/s, added in class order) * 1e6;
- link MIR: the greatest of 0 and the kept MIRs, * 1e6;
- rate: the rate of the link's last entry in the snapshot, else 0;
- group CIR / MIR: the link CIR / MIR capped at the rate;
- class weight: ``(cir * 1e6 / link_cir) * (total / rate) * 100`` (NULL when
  link CIR or rate is 0), where ``total`` is the snapshot's summed rate, or,
  in the ``first`` mode kept for compatibility with earlier deployments, the
  first entry's rate times the number of entries.

All of it is array higher-order functions on one row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..functions.rates import MEGA, class_weight, rate_cap

TOTAL_MODES = ("sum", "first")


def with_class_pos(classes: Column) -> Column:
    """Classes with their 0-based position in the link entry as ``class_pos``."""
    return F.transform(classes, lambda c, i: F.struct(
        c["name"].alias("name"), c["cir"].alias("cir"), c["mir"].alias("mir"),
        c["expression"].alias("expression"), i.alias("class_pos")))


def kept_classes(classes: Column, dscps: Column) -> Column:
    """Classes, in order, whose expression ends with 'dscp ' + a routed code."""
    return F.filter(classes, lambda c: F.exists(
        dscps, lambda d: c["expression"].endswith(F.concat(F.lit("dscp "), d))))


def is_kept(expression: Column, dscps: Column) -> Column:
    return F.coalesce(F.exists(dscps, lambda d: expression.endswith(F.concat(F.lit("dscp "), d))),
                      F.lit(False))


def link_cir(kept: Column) -> Column:
    return F.aggregate(kept, F.lit(0.0), lambda s, c: s + c["cir"]) * F.lit(MEGA)


def link_mir(kept: Column) -> Column:
    return F.greatest(F.lit(0.0), F.array_max(F.transform(kept, lambda c: c["mir"]))) * F.lit(MEGA)


def link_rate(entries: Column, link: Column) -> Column:
    """Rate of the last snapshot entry naming ``link`` (exact text), else 0."""
    last = F.try_element_at(F.filter(entries, lambda e: e["linkname"] == link), F.lit(-1))
    return F.coalesce(last["rate"], F.lit(0.0))


def snapshot_total(entries: Column, mode: str = "sum") -> Column:
    """Total available rate of a snapshot (0 for an empty one)."""
    if mode == "sum":
        return F.aggregate(entries, F.lit(0.0), lambda s, e: s + e["rate"])
    if mode == "first":
        return F.coalesce(F.try_element_at(entries, F.lit(1))["rate"] * F.size(entries), F.lit(0.0))
    raise ValueError(f"total mode must be one of {TOTAL_MODES}")


def members(kept: Column, lcir: Column, total: Column, rate: Column) -> Column:
    """Channel-group members: name, weight and (unscaled) MIR of kept classes.

    The link's committed rate, total and rate reach the per-class lambda as
    a second array (one copy per class) rather than as outer references, so
    they are evaluated once per link instead of being re-derived inside the
    lambda for every class.
    """
    link = F.struct(lcir.alias("lcir"), total.alias("total"), rate.alias("rate"))
    return F.zip_with(kept, F.array_repeat(link, F.size(kept)), lambda c, x: F.struct(
        c["name"].alias("chan_name"),
        class_weight(c["cir"] * F.lit(MEGA), x["lcir"], x["total"], x["rate"]).alias("weight"),
        c["mir"].alias("mir")))


def capped(x: Column, rate: Column) -> Column:
    return rate_cap(x, rate)

