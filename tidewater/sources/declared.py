"""Tables declared by name, schema, format and options, then used from SQL.

A declaration binds a name to a source or a sink without any DDL parsing:

    source = Declared("user_source", "id STRING, name STRING, balance BIGINT",
                      connector="kafka", format="json",
                      options={"subscribe": "acct-balance-json", "startingOffsets": "earliest", ...})
    sink = Declared("user_sink", "id STRING, name STRING, balance BIGINT",
                    connector="files", format="parquet", options={"path": "..."})
    register_source(spark, source)          # a streaming temp view named user_source
    insert_into(spark, sink, "SELECT id, name, balance FROM user_source", checkpoint)

Broker sources decode the message value with the declared schema; records
whose value does not match it are kept out of the view and exposed as
``<name>_rejects``, which ``write_rejects`` keeps in a quarantine table.  A sink
can also be a database table (connector ``database``) with ``keys``: it holds one
current row per key, however often a batch is written.  A broker source can also replay a capture of records
(files with the broker's columns) by giving the option ``capture_path``, which
may be a pattern.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sinks.jdbc import create_table, read_rows, upsert_sink
from tidewater.sources.tables import schema_of
from tidewater.sources.topics import decode_messages, distinct_records, subscribe
from tidewater.streaming.files import run_to_completion, write_files


@dataclass(frozen=True)
class Declared:
    name: str
    schema: str
    connector: str  # "kafka", "files" or "database"
    format: str = "json"
    options: dict[str, str] = field(default_factory=dict)

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def keys(self) -> list[str]:
        return self.options["keys"].split(",")


def _records(spark: SparkSession, decl: Declared) -> DataFrame:
    opts = dict(decl.options)
    if "capture_path" in opts:
        recs = spark.readStream.schema(schema_of("topic_records")).parquet(opts["capture_path"])
        if "subscribePattern" in opts:
            recs = subscribe(recs, pattern=opts["subscribePattern"])
        else:
            recs = subscribe(recs, topic=opts["subscribe"])
        if opts.get("startingOffsets", "earliest") != "earliest":
            raise ValueError("a replayed capture starts at the earliest offset")
        return recs
    reader = spark.readStream.format("kafka")
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load()


def register_source(spark: SparkSession, decl: Declared) -> DataFrame:
    """Register the declared source as a streaming temp view and return it."""
    if decl.connector == "kafka":
        if decl.format != "json":
            raise ValueError("broker sources decode JSON messages")
        parsed = decode_messages(distinct_records(_records(spark, decl)), decl.schema)
        parsed.rejects.createOrReplaceTempView(f"{decl.name}_rejects")
        view = parsed.rows.select("message.*")
    elif decl.connector == "files":
        reader = spark.readStream.schema(decl.struct).format(decl.format)
        for k, v in decl.options.items():
            if k != "path":
                reader = reader.option(k, v)
        view = reader.load(decl.options["path"])
    else:
        raise ValueError(f"unknown connector {decl.connector!r}")
    view.createOrReplaceTempView(decl.name)
    return view


def write_rejects(spark: SparkSession, source: Declared, path: str, checkpoint: str) -> None:
    """Add the source's rejected records to the quarantine table at ``path``, each once, also after a restart."""
    rejects = spark.table(f"{source.name}_rejects")
    run_to_completion(write_files(rejects, path, checkpoint, name=f"{source.name}_rejects"))


def insert_into(spark: SparkSession, sink: Declared, query: str, checkpoint: str, *, connect: Callable | None = None,
                available_now: bool = True):
    """Run ``INSERT INTO sink <query>`` as a streaming query; returns the started query.

    A database sink needs ``connect`` (see ``tidewater.sinks.jdbc``).  Its query
    groups by the table's keys: each micro-batch writes the whole current row of
    every key that changed, so a replayed one changes nothing.
    """
    result = spark.sql(query)
    expected = [f.name for f in sink.struct.fields]
    if result.columns != expected:
        raise ValueError(f"query columns {result.columns} do not match sink {sink.name} {expected}")
    typed = result.select(*[F.col(f.name).cast(f.dataType) for f in sink.struct.fields])
    if sink.connector == "files":
        writer = typed.writeStream.format(sink.format).outputMode("append").option("path", sink.options["path"])
    elif sink.connector == "database":
        table, dialect = sink.options.get("table", sink.name), sink.options["dialect"]
        create_table(connect, table, sink.struct, sink.keys, dialect)
        writer = typed.writeStream.outputMode("update").foreachBatch(upsert_sink(connect, table, sink.keys, dialect))
    else:
        raise ValueError("a sink is a folder of files or a database table; tidewater.sinks writes topics")
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query_handle = writer.start()
    if available_now:
        run_to_completion(query_handle)
    return query_handle


def read_sink(spark: SparkSession, sink: Declared, connect: Callable | None = None) -> DataFrame:
    """The sink's committed contents, read with its declared schema."""
    if sink.connector == "database":
        return read_rows(spark, connect, sink.options.get("table", sink.name), sink.struct, sink.options["dialect"])
    return spark.read.schema(sink.struct).format(sink.format).load(sink.options["path"])
