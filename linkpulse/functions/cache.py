"""Build large Column expressions once per SparkContext.

Validation and decoding expressions are trees of hundreds of nodes, and
building one costs hundreds of calls into the JVM. They refer to columns only
by name, so the same unresolved expression can serve every DataFrame of a
session; ``per_context`` keeps one per active SparkContext and rebuilds it
after a restart.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(fn):
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        hit = cache.get(args)
        if hit is not None and hit[0] is sc:
            return hit[1]
        value = fn(*args)
        cache[args] = (sc, value)
        return value

    return wrapper
