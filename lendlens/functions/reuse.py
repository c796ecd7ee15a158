"""Reuse of built column expressions within one Spark session.

Building an expression from Python costs a round trip to the JVM per node, and
the analysis columns of the register have a few thousand nodes. An expression
that refers to columns by name only is not tied to any DataFrame, so the same
object serves every query of the session. Builders decorated with
``per_session`` run once per session and argument list; calls with arguments
that cannot be hashed (such as Column objects) are built afresh every time.
A list result is handed out as a fresh copy, so callers may extend it.
"""

import functools

from pyspark import SparkContext


def per_session(build):
    cache: dict = {}

    @functools.wraps(build)
    def wrapper(*args, **kwargs):
        key = (args, tuple(sorted(kwargs.items())))
        try:
            hash(key)
        except TypeError:
            return build(*args, **kwargs)
        context = SparkContext._active_spark_context
        hit = cache.get(key)
        if hit is None or hit[0] is not context:
            hit = (context, build(*args, **kwargs))
            cache[key] = hit
        value = hit[1]
        return list(value) if isinstance(value, list) else value

    return wrapper
