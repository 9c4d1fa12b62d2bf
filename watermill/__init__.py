"""watermill: event-time window analytics on Spark DataFrames and Structured Streaming.

The package decodes JSON events from a topic (Kafka, or a folder of JSON-lines files
standing in for one), counts them in tumbling event-time windows with a watermark and
allowed lateness, issues corrected counts when late events arrive, computes exact
trailing-window aggregates for every event, and replays event tables in the load
producer's orders so that watermark settings can be backtested on history.

Everything is a ``DataFrame -> DataFrame`` function that composes with ``df.transform``.
"""

from watermill.settings import WindowSettings

__all__ = ["WindowSettings"]
