"""Broker records: de-duplication, topic selection, start positions and JSON decoding.

Records carry the columns a Kafka source delivers (``key, value, topic,
partition, offset, timestamp, timestampType``).  A record is named by
``(topic, partition, offset)``; a row repeated exactly is one record.  The
functions work on a batch read of captured records and on a
``readStream.format("kafka")`` stream alike, since both have these columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidewater.sources.lines import Parsed
from tidewater.sources.tables import read_table

RECORD_ID = ["topic", "partition", "offset"]
BALANCE_TOPIC = "acct-balance-json"
BALANCE_MESSAGE = "id STRING NOT NULL, name STRING NOT NULL, balance BIGINT NOT NULL"
# Integer kinds a decoded JSON number can take when it has no fraction or exponent
# and fits a BIGINT; larger integers decode as DECIMAL, fractions as DECIMAL or DOUBLE.
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record, however late it or a repeat of it arrives.

    A stream keeps the ids of all records in its state, spread over the shuffle
    partitions; use the RocksDB state store for long streams.
    """
    if not df.isStreaming:
        # Repeats are few, so looking for them before the shuffle too would only sort all rows once more. The
        # offset goes first, as it tells most rows apart at once, while a topic's name is compared in vain.
        ids = RECORD_ID[::-1]
        return df.repartition(*ids).dropDuplicates(ids)
    return df.dropDuplicates(RECORD_ID)


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Captured broker records with exact repeats collapsed to one row per record."""
    return distinct_records(read_table(spark, folder, "topic_records"))


def whole_name(pattern: str) -> str:
    """A regex that matches only when ``pattern`` matches the whole topic name."""
    return rf"\A(?:{pattern})\z"


def subscribe(df: DataFrame, topic: str | None = None, pattern: str | None = None) -> DataFrame:
    """Records of one topic, or of every topic whose whole name matches ``pattern``."""
    if (topic is None) == (pattern is None):
        raise ValueError("give exactly one of topic or pattern")
    if topic is not None:
        return df.where(F.col("topic") == F.lit(topic))
    return df.where(F.col("topic").rlike(whole_name(pattern)))


def from_position(df: DataFrame, start) -> DataFrame:
    """Records from a start position, as a consumer starting there would read them.

    ``start`` is ``"earliest"``, ``"latest"`` (no existing record), a
    timestamp (per partition, from the first offset whose timestamp is at or
    after it, then every later offset) or a dict ``{partition: offset}``.
    """
    if start == "earliest":
        return df
    if start == "latest":
        return df.where(F.lit(False))
    if isinstance(start, dict):
        cond = None
        for part, off in start.items():
            c = (F.col("partition") == F.lit(part)) & (F.col("offset") >= F.lit(off))
            cond = c if cond is None else cond | c
        return df.where(cond if cond is not None else F.lit(False))
    first = (df.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
             .groupBy(F.col("topic").alias("__t"), F.col("partition").alias("__p"))
             .agg(F.min("offset").alias("__from")))
    # One row per topic partition: small by construction, the planner may broadcast it.
    joined = df.join(first, (df["topic"] == first["__t"]) & (df["partition"] == first["__p"]), "inner")
    return joined.where(F.col("offset") >= F.col("__from")).select(*df.columns)


def value_text(col: str = "value") -> Column:
    """The message value decoded as UTF-8 text (null stays null)."""
    return F.col(col).cast("string")


def _field_path(name: str) -> str:
    return f"$['{name}']"


def _kind(v: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")), F.lit("MISSING"))


def _fits(kind: Column, field: StructField) -> Column:
    """Whether a JSON value of ``kind`` is written as the declared type asks; nothing is converted."""
    name = field.dataType.typeName()
    if name == "string":
        fits = kind == F.lit("STRING")
    elif name == "boolean":
        fits = kind == F.lit("BOOLEAN")
    elif name == "long":
        fits = kind.isin(*_INTEGER_KINDS)
    elif name == "double":
        fits = kind.isin(*_INTEGER_KINDS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    else:
        raise ValueError(f"field {field.name!r}: a message field is STRING, BIGINT, DOUBLE or BOOLEAN, not {name}")
    return fits | kind.isin("VOID", "MISSING") if field.nullable else fits


def parse_objects(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``__v``, the JSON object that a binary value holds, or null if it isn't UTF-8 text of exactly one.

    Parsing runs inside a generator: filters on the result cannot be pushed below
    it, so the optimizer never copies the parse into each predicate.
    """
    text = F.col(value).cast("string")
    # The parser ignores what follows a value, so the text is read as the first of two
    # elements: anything after its object breaks the array, moves the end mark or adds an element.
    whole = F.try_parse_json(F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit(',"~end"]'))))
    once = F.explode(F.array(F.struct(whole.alias("v"))))
    parsed = df.select("*", once.alias("__p"), (text.rlike(r"\A\s*\{") & text.rlike(r"\}\s*\z")).alias("__braced"))
    single = (F.col("__braced") & (F.try_variant_get(F.col("__p.v"), "$[1]", "string") == F.lit("~end"))
              & F.try_variant_get(F.col("__p.v"), "$[2]", "variant").isNull())
    return parsed.withColumn("__v", F.when(single, F.try_variant_get(F.col("__p.v"), "$[0]", "variant"))) \
        .drop("__p", "__braced")


def with_reason(df: DataFrame, value: str = "value", schema: str = BALANCE_MESSAGE) -> DataFrame:
    """Add ``reason`` and the parsed message ``__v`` for messages of a declared schema.

    The first failing rule gives the reason: ``null_value`` (null or empty),
    ``not_json`` (not UTF-8 text of one JSON object), ``bad_<field>`` for the
    first field that isn't written as its declared type asks, else ``ok``.  A
    BIGINT has no fraction or exponent; a field may be missing or null unless it
    is declared NOT NULL.  Other fields play no part.  The message is parsed once
    per row into Spark's variant type; the field kinds are read from it in a
    separate projection so the parse is never repeated.
    """
    fields = StructType.fromDDL(schema).fields
    kinds = parse_objects(df, value).select("*", *[
        _kind(F.col("__v"), _field_path(f.name)).alias(f"__k{i}") for i, f in enumerate(fields)])
    reason = (F.when(F.col(value).isNull() | (F.length(value) == 0), F.lit("null_value"))
              .when(F.col("__v").isNull(), F.lit("not_json")))
    for i, field in enumerate(fields):
        reason = reason.when(~_fits(F.col(f"__k{i}"), field), F.lit(f"bad_{field.name}"))
    return kinds.withColumn("reason", reason.otherwise(F.lit("ok"))).drop(*[f"__k{i}" for i in range(len(fields))])


def _fields(schema: str) -> dict[str, Column]:
    """The declared fields of the parsed message ``__v``."""
    return {f.name: F.variant_get(F.col("__v"), _field_path(f.name), f.dataType.simpleString())
            for f in StructType.fromDDL(schema).fields}


def judge_messages(df: DataFrame, schema: str = BALANCE_MESSAGE) -> DataFrame:
    """Decode all records in one pass: ``topic, partition, offset, timestamp, message, value, reason``.

    ``reason`` is ``ok`` for a message of the declared schema.  Others have no
    ``message`` and keep their ``value``, so that one table can feed both the
    outputs and the quarantine.
    """
    fine = F.col("reason") == F.lit("ok")
    message = F.struct(*[value.alias(name) for name, value in _fields(schema).items()])
    return with_reason(df, schema=schema).select(
        "topic", "partition", "offset", "timestamp", F.when(fine, message).alias("message"),
        F.when(~fine, F.col("value")).alias("value"), "reason")


def decode_messages(df: DataFrame, schema: str) -> Parsed:
    """Split records into messages of a declared schema and a quarantine of all others.

    Rows: ``topic, partition, offset, timestamp`` and the struct ``message``.
    Rejects: ``topic, partition, offset, timestamp, value, reason``.
    """
    position = ["topic", "partition", "offset", "timestamp"]
    fine = F.col("reason") == F.lit("ok")
    fields = _fields(schema)
    # Each field is a column of its own, so that one that nobody reads isn't taken from the message.
    apart = with_reason(df, schema=schema).select(
        *position, "value", "reason", *[F.when(fine, value).alias(f"__f{i}") for i, value in enumerate(fields.values())])
    # A filter on a computed column would evaluate it apart from the other columns, and each part of
    # it as often as it is named; behind a generator it reads the finished reason.
    judged = apart.select("*", F.explode(F.array("reason")).alias("__reason")).drop("reason") \
        .withColumnRenamed("__reason", "reason")
    message = F.struct(*[F.col(f"__f{i}").alias(name) for i, name in enumerate(fields)])
    return Parsed(judged.where(fine).select(*position, message.alias("message")),
                  judged.where(~fine).select(*position, "value", "reason"))


def decode_balances(df: DataFrame) -> Parsed:
    """Split records into decoded balances and a quarantine of invalid messages.

    Rows: ``topic, partition, offset, timestamp, id, name, balance``.
    Rejects: ``topic, partition, offset, timestamp, value, reason``.
    """
    parsed = decode_messages(df, BALANCE_MESSAGE)
    return Parsed(parsed.rows.select("topic", "partition", "offset", "timestamp", "message.*"), parsed.rejects)


def balances(spark: SparkSession, folder: str, topic: str = BALANCE_TOPIC) -> Parsed:
    """Decoded balance messages of one topic, read from the earliest offset."""
    return decode_balances(subscribe(records(spark, folder), topic=topic))
