"""tidewater: event-stream analytics as composable Spark DataFrame jobs.

The library turns raw captures of an event stream (broker records, line
captures, keyed readings, profile versions) into the results a streaming
application computes: rolling keyed aggregates, event-time windows with
watermarks and late-data routing, keyed state, rule-driven pattern matching,
temporal joins and retract changelogs.  Every operator is a plain
``DataFrame -> DataFrame`` function built on Spark's public API, so the same
code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle the library's functions by value so Python workers need no installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
