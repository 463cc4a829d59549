"""Writing records to a message-broker topic.

Rows need ``key`` and ``value`` (binary or string); Kafka's default
partitioner hashes the key, so every record of one key lands in the same
partition.  Writing needs the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def topic_writer(df: DataFrame, servers: str, topic: str, checkpoint: str, options: dict[str, str] | None = None):
    """A streaming writer for ``topic`` (start it with ``.start()``)."""
    writer = (df.select("key", "value").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer


def write_topic_batch(df: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write a batch DataFrame of ``key``/``value`` rows to ``topic``."""
    writer = (df.select("key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
