"""Quality rules: text statistics and a learned decision list.

Statistics are Column expressions over whole texts. The decision list is
learned from labelled documents by sequential covering: a rule is grown one
threshold at a time to single out low-quality texts, pruned on texts it has
not seen, and kept if it is right nearly always; its texts are then set aside
and the next rule is sought. The list becomes one ordered conditional
expression, so applying it runs no Python.

Defined results: a null text has no words and fails; without usable labels
the list is empty and every document that passes the fixed limits is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from .columns import computed_once

SPACE = r"[\x20\x09-\x0D]+"
#: Labelled documents the rules are learned from, about.
SAMPLE_ROWS = 20_000
MAX_RULES, MAX_CONDITIONS = 12, 4
#: A rule must be right about this share of unseen texts, and cover this many.
PRECISION, LEAST_COVER = 0.97, 3

#: Each feature as a statistic and what it is divided by.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "exclaim_share": ("n_exclaims", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
}


def feature(name: str, stats: Column) -> Column:
    part, whole = FEATURES[name]
    return stats[part] / F.greatest(stats[whole], F.lit(1))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``stats``.

    ``n_repeat_words`` counts the words that stand in a three-word window
    occurring twice or more. Windows are compared by hashes of 64 bits less
    those of the longest position, sorted together with their positions.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumn("_words", F.array_remove(F.split(whole, SPACE), ""))
    rows = rows.withColumn("_mask", F.expr("shiftleft(1L, length(bin(size(_words)))) - 1"))
    rows = rows.withColumn("_windows", F.expr("""
        sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) ->
            (xxhash64(w, get(_words, i + 1), get(_words, i + 2)) & ~_mask) | i))"""))
    rows = rows.withColumn("_repeats", F.expr("""
        sort_array(transform(filter(_windows, (x, i) ->
            (x ^ coalesce(get(_windows, i - 1), ~x)) between 0 and _mask
            or (x ^ coalesce(get(_windows, i + 1), ~x)) between 0 and _mask), x -> x & _mask))"""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("_lines", lines)
    stats = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(_repeats, struct(0L as upto, 0L as n), (a, p) ->
            struct(p + 3 as upto, a.n + p + 3 - greatest(a.upto, p) as n), a -> a.n)""").alias("n_repeat_words"),
        F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(whole, F.lit("[!?]")).cast("long").alias("n_exclaims"))
    return rows.withColumn("stats", computed_once(stats)).drop("_words", "_mask", "_windows", "_repeats", "_lines")


def base_failed(stats: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


@dataclass(frozen=True)
class Rule:
    """A conjunction of (feature, ``>=`` or ``<=``, threshold)."""

    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        hit = np.ones(len(next(iter(x.values()))), dtype=bool)
        for name, sign, limit in self.conditions:
            hit &= x[name] >= limit if sign == ">=" else x[name] <= limit
        return hit


def _best_condition(x: dict[str, np.ndarray], low: np.ndarray) -> tuple[str, str, float] | None:
    """The threshold with the greatest information gain for low quality."""
    p0, n0 = low.sum(), (~low).sum()
    best, found = 1e-6, None
    for name, values in x.items():
        order = np.argsort(values, kind="stable")
        ordered, right = values[order], low[order]
        edges = np.flatnonzero(ordered[1:] != ordered[:-1])
        p, n = np.cumsum(right)[edges], np.cumsum(~right)[edges]
        for sign, pos, neg in (("<=", p, n), (">=", p0 - p, n0 - n)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(pos > 0, pos * (np.log2(pos / (pos + neg)) - np.log2(p0 / (p0 + n0))), 0)
            if len(gain) and gain.max() > best:
                k = int(gain.argmax())
                best, found = gain[k], (name, sign, float(ordered[edges[k]] + ordered[edges[k] + 1]) / 2)
    return found


def learn_rules(x: dict[str, np.ndarray], low: np.ndarray) -> list[Rule]:
    """Sequential covering over feature arrays; ``low`` marks low-quality texts.

    Two thirds of the texts grow the rules and the others prune them.
    """
    seen = np.arange(len(low)) % 3 != 2
    left, rules = np.ones(len(low), dtype=bool), []
    while len(rules) < MAX_RULES and (low & left & seen).any():
        conditions: tuple = ()
        inside = left & seen
        while len(conditions) < MAX_CONDITIONS and (~low & inside).any():
            more = _best_condition({k: v[inside] for k, v in x.items()}, low[inside])
            if not more:
                break
            conditions += (more,)
            inside &= Rule((more,)).covers(x)
        trials = []
        for n in range(1, len(conditions) + 1):
            hit = Rule(conditions[:n]).covers(x) & left & ~seen
            right, total = (hit & low).sum(), hit.sum()
            trials.append(((right + 1) / (total + 2), right, total, n))
        if not trials:
            break
        _, right, total, n = max(trials, key=lambda t: (t[0], -t[3]))
        if right < LEAST_COVER or right < PRECISION * total:
            break
        rules.append(Rule(conditions[:n]))
        left &= ~rules[-1].covers(x)
    return rules


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn the list from about ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0: low); null and contradictory
    labels are left out. Only numbers of the sampled documents reach the driver.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high"))
    every = max(1, known.count() // sample_rows)
    # The hash keeps about sample_rows small rows, so sending them to every task is bounded.
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("doc_id", "low")
    rows = with_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    got = sorted(rows.select("doc_id", "low", *[feature(k, F.col("stats")).alias(k) for k in FEATURES]).collect())
    if not got:
        return []
    return learn_rules({k: np.array([r[k] for r in got], dtype=float) for k in FEATURES},
                       np.array([r.low == 0 for r in got]))


def decision(rules: list[Rule], stats: Column) -> Column:
    """The number of the first rule that applies to ``stats``, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for name, sign, limit in rule.conditions:
            value = feature(name, stats)
            met &= value >= limit if sign == ">=" else value <= limit
        out = F.when(met, number).otherwise(out)
    return out
