"""Meter jobs: keyed readings folded per sensor in arrival order.

Covers the record transforms (map, filter, route labels, feedback loop,
co-map with the action stream), rolling aggregates that emit one row per
reading, and count windows with and without state expiry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.keyed import (count_window_pairs, expiring_pairs, half_toward_zero, rolling_extreme,
                                       rolling_extreme_by, rolling_sum)
from tidewater.operators.scan import previous, running
from tidewater.operators.transforms import add_routes, co_map, iterate, iterate_sql, map_rows, select_route
from tidewater.sources.lines import parse_actions
from tidewater.sources.tables import read_table, stored_rows
from tidewater.streaming.keyed_state import PAIR_MEAN_OUTPUT, PAIR_MEAN_STATE, keyed_flat_map, pair_mean_step

MAX_ROUNDS = 10
TTL_US = 1_000_000


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "meter_readings")


def present(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a value: the input of every keyed fold."""
    return readings(spark, folder).where(F.col("reading").isNotNull())


def map_add_one(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading plus one; a null stays null and overflow is an error."""
    out = map_rows(readings(spark, folder), value=F.col("reading") + F.lit(1))
    return out.select("seq", "sensor_key", "value")


def filter_even_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose value is even (negative values included, nulls dropped)."""
    return readings(spark, folder).where(F.col("reading") % 2 == 0).select("seq", "sensor_key", "reading")


def split_select_routes(spark: SparkSession, folder: str, label: str = "odd") -> DataFrame:
    """Label readings 'even' or 'odd' without separating them, then keep one label."""
    labelled = add_routes(present(spark, folder), {"even": F.col("reading") % 2 == 0,
                                                   "odd": F.col("reading") % 2 != 0})
    return select_route(labelled, label).select("seq", "sensor_key", "reading", "routes")


def iterate_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback loop: odd values leave in round 1; even values circulate unchanged."""
    start = present(spark, folder).select("seq", (F.col("reading") + F.lit(1)).alias("value"))
    emitted, unfinished = iterate(start, step=None, leaves=F.col("value") % 2 != 0, max_rounds=MAX_ROUNDS)
    return (emitted.withColumn("finished", F.lit(True))
            .unionByName(unfinished.withColumn("finished", F.lit(False)))
            .select("seq", "value", "finished", F.col("rounds").cast("int")))


def iterate_until_odd(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback loop with a step that changes its rows: even readings are halved until they are odd."""
    start = present(spark, folder).select("seq", F.col("reading").alias("value"))
    return iterate_sql(start, step={"value": "value div 2"}, leaves="value % 2 != 0 or value = 0")


def meter_daily_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, lowest and highest reading of each sensor and day, weighted by how long each reading held."""
    held = previous("prev", ["read_at", "seq"], F.col("reading"))
    rows = running(present(spark, folder), ["sensor_key"], ["read_at", "seq"], [held], inclusive=False,
                   total_rows=stored_rows(spark, folder, "meter_readings")).where(F.col("prev").isNotNull())
    spans = rows.select("sensor_key", F.col("prev.v").alias("reading"), F.col("prev.o0").alias("since"),
                        F.col("read_at").alias("until"),
                        F.explode(F.sequence(F.to_date("prev.o0"), F.to_date("read_at"))).alias("day"))
    start, end = (F.unix_micros(F.date_add("day", n).cast("timestamp")) for n in (0, 1))
    time = F.least(F.unix_micros("until"), end) - F.greatest(F.unix_micros("since"), start)
    days = spans.withColumn("time", time).where(F.col("time") > 0).groupBy("day", "sensor_key").agg(
        F.sum("time").alias("time"), F.sum(F.col("reading").cast("decimal(19,0)") * F.col("time").cast("decimal(12,0)")).alias("level"),
        F.min("reading").alias("low"), F.max("reading").alias("high"))
    return days.select("day", "sensor_key", (F.col("time") / F.lit(1e6)).alias("held_seconds"),
                       (F.col("level").cast("double") / F.col("time")).alias("mean_reading"), "low", "high")


def rolling_sum_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of readings per sensor, one row per reading."""
    return rolling_sum(present(spark, folder), "sensor_key", "seq", "reading", "running_sum") \
        .select("seq", "sensor_key", "running_sum")


def rolling_min_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Running minimum per sensor; the tag is taken from the sensor's first reading."""
    out = rolling_extreme(present(spark, folder), "sensor_key", "seq", "reading", "min_reading",
                          largest=False, first_of=["tag"])
    return out.select("seq", "sensor_key", "min_reading", F.col("first_tag").alias("tag"))


def rolling_max_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum per sensor; the tag is taken from the sensor's first reading."""
    out = rolling_extreme(present(spark, folder), "sensor_key", "seq", "reading", "max_reading",
                          largest=True, first_of=["tag"])
    return out.select("seq", "sensor_key", "max_reading", F.col("first_tag").alias("tag"))


def rolling_min_by_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The record with the smallest reading so far per sensor, earliest on ties."""
    out = rolling_extreme_by(present(spark, folder), "sensor_key", "seq", "reading", ["tag"], largest=False)
    return out.select("seq", "sensor_key", F.col("best.seq").alias("min_seq"),
                      F.col("best.reading").alias("min_reading"), F.col("best.tag").alias("min_tag"))


def rolling_max_by_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The record with the largest reading so far per sensor, earliest on ties."""
    out = rolling_extreme_by(present(spark, folder), "sensor_key", "seq", "reading", ["tag"], largest=True)
    return out.select("seq", "sensor_key", F.col("best.seq").alias("max_seq"),
                      F.col("best.reading").alias("max_reading"), F.col("best.tag").alias("max_tag"))


def count_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean of each consecutive pair of readings per sensor."""
    pairs = count_window_pairs(present(spark, folder), "sensor_key", "seq", "reading")
    return pairs.select("sensor_key", "group_no", F.col("last_order").alias("last_seq"),
                        half_toward_zero("total").alias("avg_reading"))


def count_window_average_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise mean per sensor where a pending reading expires 1 s after it was stored."""
    pairs = expiring_pairs(present(spark, folder), "sensor_key", "seq", "read_at", "reading", TTL_US)
    return pairs.select("sensor_key", F.col("last_order").alias("last_seq"),
                        half_toward_zero("total").alias("avg_reading"))


def connect_co_map(spark: SparkSession, folder: str) -> DataFrame:
    """User actions and meter readings mapped into one (origin, seq, id, label) stream."""
    actions = parse_actions(read_table(spark, folder, "action_lines")).rows
    return co_map(actions, [F.lit("action").alias("origin"), "seq", F.col("user_id").alias("id"),
                            F.col("action").alias("label")],
                  readings(spark, folder), [F.lit("reading").alias("origin"), "seq",
                                            F.col("sensor_key").alias("id"), F.lit("default").alias("label")])


def keyed_stateful_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """The count-window mean run through the general keyed-state operator with a Python step."""
    return keyed_flat_map(present(spark, folder), "sensor_key", "seq", pair_mean_step,
                          PAIR_MEAN_OUTPUT, PAIR_MEAN_STATE)


# Check SQL (DuckDB) for the meter jobs.
MAP_ADD_ONE_SQL = "SELECT seq, sensor_key, reading + 1 AS value FROM meter_readings"
FILTER_EVEN_READINGS_SQL = "SELECT seq, sensor_key, reading FROM meter_readings WHERE reading % 2 = 0"
SPLIT_SELECT_ROUTES_SQL = """SELECT seq, sensor_key, reading,
  [CASE WHEN reading % 2 = 0 THEN 'even' ELSE 'odd' END] AS routes
FROM meter_readings WHERE reading IS NOT NULL AND reading % 2 <> 0"""
ITERATE_FEEDBACK_SQL = """SELECT seq, reading + 1 AS value, (reading + 1) % 2 <> 0 AS finished,
  CASE WHEN (reading + 1) % 2 <> 0 THEN 1 ELSE 10 END::INTEGER AS rounds
FROM meter_readings WHERE reading IS NOT NULL"""
ROLLING_SUM_READINGS_SQL = """SELECT seq, sensor_key,
  sum(reading) OVER (PARTITION BY sensor_key ORDER BY seq)::BIGINT AS running_sum
FROM meter_readings WHERE reading IS NOT NULL"""
ROLLING_MIN_READINGS_SQL = """SELECT seq, sensor_key, min(reading) OVER w AS min_reading, first(tag) OVER w AS tag
FROM meter_readings WHERE reading IS NOT NULL
WINDOW w AS (PARTITION BY sensor_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
ROLLING_MAX_READINGS_SQL = """SELECT seq, sensor_key, max(reading) OVER w AS max_reading, first(tag) OVER w AS tag
FROM meter_readings WHERE reading IS NOT NULL
WINDOW w AS (PARTITION BY sensor_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
ROLLING_MIN_BY_READINGS_SQL = """WITH r AS (
  SELECT seq, sensor_key, min({'v': reading, 'o': seq, 't': tag}) OVER (PARTITION BY sensor_key ORDER BY seq) AS b
  FROM meter_readings WHERE reading IS NOT NULL)
SELECT seq, sensor_key, b.o AS min_seq, b.v AS min_reading, b.t AS min_tag FROM r"""
ROLLING_MAX_BY_READINGS_SQL = """WITH r AS (
  SELECT seq, sensor_key, max({'v': reading, 'o': -seq, 't': tag}) OVER (PARTITION BY sensor_key ORDER BY seq) AS b
  FROM meter_readings WHERE reading IS NOT NULL)
SELECT seq, sensor_key, -b.o AS max_seq, b.v AS max_reading, b.t AS max_tag FROM r"""
COUNT_WINDOW_AVERAGE_SQL = """WITH r AS (
  SELECT sensor_key, seq, reading, row_number() OVER (PARTITION BY sensor_key ORDER BY seq) AS n,
         lag(reading) OVER (PARTITION BY sensor_key ORDER BY seq) AS prev
  FROM meter_readings WHERE reading IS NOT NULL)
SELECT sensor_key, (n // 2)::BIGINT AS group_no, seq AS last_seq,
       trunc((prev + reading)::HUGEINT / 2)::BIGINT AS avg_reading
FROM r WHERE n % 2 = 0"""
COUNT_WINDOW_AVERAGE_TTL_SQL = """WITH r AS (
  SELECT sensor_key, seq, reading, read_at,
         row_number() OVER (PARTITION BY sensor_key ORDER BY seq) AS n,
         lag(reading) OVER (PARTITION BY sensor_key ORDER BY seq) AS prev,
         lag(read_at) OVER (PARTITION BY sensor_key ORDER BY seq) AS prev_at
  FROM meter_readings WHERE reading IS NOT NULL
), s AS (
  SELECT *, max(CASE WHEN prev_at IS NULL OR epoch_us(read_at) - epoch_us(prev_at) > 1000000 THEN n END)
            OVER (PARTITION BY sensor_key ORDER BY seq) AS seg_start FROM r)
SELECT sensor_key, seq AS last_seq, trunc((prev + reading)::HUGEINT / 2)::BIGINT AS avg_reading
FROM s WHERE (n - seg_start) % 2 = 1"""
CONNECT_CO_MAP_SQL = r"""WITH a AS (SELECT seq, string_split(line, ',') AS f FROM action_lines)
SELECT 'action' AS origin, seq, f[1]::BIGINT AS id, f[2] AS label FROM a
WHERE len(f) >= 2 AND regexp_full_match(f[1], '-?\d+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
UNION ALL
SELECT 'reading', seq, sensor_key, 'default' FROM meter_readings"""
KEYED_STATEFUL_FLAT_MAP_SQL = COUNT_WINDOW_AVERAGE_SQL

ITERATE_UNTIL_ODD_SQL = """WITH RECURSIVE loop AS (
  SELECT seq, reading AS value, 0 AS rounds FROM meter_readings WHERE reading IS NOT NULL
  UNION ALL SELECT seq, value // 2, rounds + 1 FROM loop WHERE value % 2 = 0 AND value <> 0
) SELECT * FROM loop WHERE value % 2 <> 0 OR value = 0"""

METER_DAILY_LEVELS_SQL = """WITH spans AS (
  SELECT sensor_key, reading, read_at AS since, lead(read_at) OVER (PARTITION BY sensor_key ORDER BY read_at, seq) AS until
  FROM meter_readings WHERE reading IS NOT NULL
), days AS (
  SELECT *, unnest(generate_series(date_trunc('day', since), until, INTERVAL 1 DAY)) AS day FROM spans WHERE until > since
), parts AS (
  SELECT *, epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(since, day)) AS time FROM days
)
SELECT (day AT TIME ZONE 'UTC')::DATE AS day, sensor_key, sum(time)::DOUBLE / 1000000 AS held_seconds,
  sum(reading::HUGEINT * time)::DOUBLE / sum(time)::DOUBLE AS mean_reading, min(reading) AS low, max(reading) AS high
FROM parts WHERE time > 0 GROUP BY ALL"""
