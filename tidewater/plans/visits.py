"""Visit jobs: per-name counts in 10-second event-time windows with a watermark.

Visit lines (``name,local time``) arrive out of order.  The jobs below parse
them, assign the global bounded-out-of-orderness watermark, count visits per
name in closed tumbling windows, route late visits to a side output, apply
allowed lateness, render report lines and keep running name counts.
Each function takes ``(spark, folder)`` where ``folder`` holds the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import floor_to, format_local
from tidewater.operators.changelog import retract_changelog
from tidewater.operators.event_time import (ACCEPTED, DROPPED, ON_TIME, classify, closed_window_counts, closes_by,
                                            window_columns, with_watermark)
from tidewater.session import fresh_path
from tidewater.sources.lines import Parsed, parse_visits, tagged_visits
from tidewater.sources.tables import read_table, stored_rows
from tidewater.streaming.files import run_to_completion, stream_table

WINDOW_US = 10_000_000
DELAY_US = 5_000_000
LATENESS_US = 5_000_000
REPORT_ZONE = "+08:00"
# Name and window start of a report line; only its end is fixed, so the name may hold anything but a newline.
REPORT_LINE = r"(?s)\A(.*) -> \d+ \| \[([^,\[]+), [^,\[]+\)\z"
HOUR_US, DAY_US = 3_600_000_000, 86_400_000_000
TREND_US, TREND_STEP_US = HOUR_US, HOUR_US // 4
# Precision of the name sketches: 2^14 registers, a standard error of 0.8 %.
REACH_SKETCH = 14


def visits(spark: SparkSession, folder: str) -> Parsed:
    """Parsed visits (``seq, name, event_time, arrived_at``) and rejected lines."""
    return parse_visits(read_table(spark, folder, "visit_lines"), keep=("arrived_at",))


def classified(spark: SparkSession, folder: str, delay_us: int = DELAY_US,
               lateness_us: int = 0, by_later_rows: bool = False) -> DataFrame:
    """Valid visits with watermark, window and lateness columns."""
    rows = visits(spark, folder).rows
    return classify(rows, "seq", "event_time", size_us=WINDOW_US, delay_us=delay_us, lateness_us=lateness_us,
                    by_later_rows=by_later_rows, total_rows=stored_rows(spark, folder, "visit_lines"))


def parse_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid visit lines as ``seq, name, event_time``; bad lines go to ``visits().rejects``."""
    return visits(spark, folder).rows.select("seq", "name", "event_time")


def visit_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """On-time visits per name and closed 10 s window, 5 s watermark delay."""
    return closed_window_counts(classified(spark, folder), "name")


def punctuated_watermark_count(spark: SparkSession, folder: str) -> DataFrame:
    """As ``visit_window_count`` with no delay; a window closes only through the watermark of a later record."""
    return closed_window_counts(classified(spark, folder, delay_us=0, by_later_rows=True), "name")


def visit_late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Visits whose window had closed when they arrived, with their watermark."""
    return (classified(spark, folder).where(F.col("is_late"))
            .select("seq", "name", "event_time", "window_start", "watermark"))


def visit_allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit as on time, accepted straggler or dropped under 5 s allowed lateness."""
    return classified(spark, folder, lateness_us=LATENESS_US).select("seq", "name", "window_start", "status")


def visit_window_count_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Final window counts when each accepted straggler fires its window again."""
    rows = classified(spark, folder, lateness_us=LATENESS_US)
    return (rows.where(F.col("window_closed") & (F.col("status") != F.lit(DROPPED)))
            .groupBy("name", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 (F.lit(1) + F.count(F.when(F.col("status") == F.lit(ACCEPTED), 1))).cast("bigint").alias("fires")))


def report_lines(counts: DataFrame) -> DataFrame:
    """Window counts as lines ``name -> count | [start, end)`` in local time."""
    report = F.concat(F.col("name"), F.lit(" -> "), F.col("cnt").cast("string"), F.lit(" | ["),
                      format_local(F.col("window_start"), REPORT_ZONE), F.lit(", "),
                      format_local(F.col("window_end"), REPORT_ZONE), F.lit(")"))
    return counts.select(report.alias("report"))


def visit_window_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report lines of all closed windows as text, and return them with the name and window they tell."""
    path = f"{fresh_path(spark, 'visit_window_report')}/lines"
    report_lines(visit_window_count(spark, folder)).write.option("lineSep", "\n").text(path)
    lines = spark.read.option("lineSep", "\n").text(path)
    start = F.try_to_timestamp(F.regexp_extract("value", REPORT_LINE, 2), F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
    return lines.select(F.regexp_extract("value", REPORT_LINE, 1).alias("name"),
                        F.to_utc_timestamp(start, REPORT_ZONE).alias("window_start"), F.col("value").alias("report"))


def watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark in force at each visit's arrival and whether it came out of order."""
    rows = classified(spark, folder)
    ooo = F.coalesce(F.col("event_time") < F.col("max_before"), F.lit(False))
    return rows.select("seq", "event_time", "watermark", ooo.alias("is_out_of_order"))


def window_apply_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-window summary per name and closed window over its on-time visits."""
    rows = classified(spark, folder)
    return (rows.where(~F.col("is_late") & F.col("window_closed"))
            .groupBy("name", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event"), F.sort_array(F.collect_list("seq")).alias("seqs")))


def visit_window_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Recount of every valid visit per name and window, late ones included."""
    rows = classified(spark, folder)
    return (rows.groupBy("name", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.count(F.when(F.col("is_late"), 1)).alias("late_cnt"),
                 F.bool_or("window_closed").alias("closed")))


def _line_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit line with ``arrived_at`` and status ``on_time``, ``late`` or ``rejected``, in one read.

    Rejected lines have no event time, so they leave the watermark as it is.
    """
    lines = tagged_visits(read_table(spark, folder, "visit_lines"))
    marked = with_watermark(lines, "seq", "event_time", DELAY_US, total_rows=stored_rows(spark, folder, "visit_lines"))
    _, end = window_columns(F.col("event_time"), WINDOW_US)
    status = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
              .when(closes_by(end, F.col("watermark")), F.lit("late")).otherwise(F.lit(ON_TIME)))
    return marked.select("seq", "arrived_at", status.alias("status"))


def visit_late_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour: lines, on-time, late and rejected visits, and the late share."""
    status = _line_status(spark, folder)
    counts = (status.groupBy(F.date_trunc("hour", "arrived_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count(F.when(F.col("status") == F.lit(ON_TIME), 1)).alias("on_time"),
                   F.count(F.when(F.col("status") == F.lit("late"), 1)).alias("late"),
                   F.count(F.when(F.col("status") == F.lit("rejected"), 1)).alias("rejected")))
    share = F.when((F.col("on_time") + F.col("late")) > 0,
                   F.col("late").cast("double") / (F.col("on_time") + F.col("late")))
    return counts.withColumn("late_share", share)


def stage_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Rows entering and leaving each stage, counted in one pass over the classified lines."""
    status = _line_status(spark, folder)
    totals = status.agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(F.col("status") != F.lit("rejected"), 1)).alias("parsed"),
        F.count(F.when(F.col("status") == F.lit("rejected"), 1)).alias("rejected"),
        F.count(F.when(F.col("status") == F.lit("late"), 1)).alias("late"),
        F.count(F.when(F.col("status") == F.lit(ON_TIME), 1)).alias("on_time"),
    )
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("counter"), F.col(c).cast("bigint").alias("rows"))
        for c in ("read", "parsed", "rejected", "late", "on_time")])).alias("c")).select("c.*")


def name_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """``SELECT name, count(1) GROUP BY name`` over the visit view, as a retract changelog."""
    rows = visits(spark, folder).rows.select("seq", "name", "event_time")
    rows.createOrReplaceTempView("visits")
    view = spark.table("visits")
    return retract_changelog(view, ["name"], ["seq"], None, "cnt", carry=["seq"],
                             total_rows=stored_rows(spark, folder, "visit_lines"))


def visit_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final visits per name: the table the continuous grouped count maintains."""
    rows = visits(spark, folder).rows.select("seq", "name", "event_time")
    rows.createOrReplaceTempView("visits")
    return spark.sql("SELECT name, count(1) AS cnt FROM visits GROUP BY name")


def _windows_over(pane_start: str, pane_us: int, size_us: int) -> Column:
    """Starts of all windows of ``size_us`` that hold a pane; one window starts with every pane."""
    start = F.unix_micros(pane_start)
    return F.explode(F.sequence(start - F.lit(size_us - pane_us), start, F.lit(pane_us)))


def visit_trending_names(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """The most frequent visitors of each hour, renewed every 15 minutes.

    Visits are counted once, in panes of 15 minutes that four windows share.
    Each task keeps only its best names of a window before they are sent on.
    """
    panes = visits(spark, folder).rows.groupBy("name", floor_to(F.col("event_time"), TREND_STEP_US).alias("pane")).agg(
        F.count(F.lit(1)).alias("cnt"))
    counts = (panes.select("name", "cnt", _windows_over("pane", TREND_STEP_US, TREND_US).alias("start"))
              .groupBy("start", "name").agg(F.sum("cnt").alias("cnt")))
    order = Window.partitionBy("start").orderBy(F.desc("cnt"), "name")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.timestamp_micros("start").alias("window_start"),
                         F.timestamp_micros(F.col("start") + F.lit(TREND_US)).alias("window_end"), "rank", "name", "cnt")


def summarise_hours(rows: DataFrame) -> DataFrame:
    """Visits and a sketch of the different names per hour; summaries of the same hour can be merged."""
    return rows.groupBy(floor_to(F.col("event_time"), HOUR_US).alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"), F.hll_sketch_agg("name", REACH_SKETCH).alias("names"))


def rolling_reach(hours: DataFrame) -> DataFrame:
    """Visits and visitors of every 24 hours, from hourly summaries."""
    merged = hours.select("visits", "names", _windows_over("hour", HOUR_US, DAY_US).alias("start")).groupBy("start").agg(
        F.sum("visits").alias("visits"), F.hll_sketch_estimate(F.hll_union_agg("names")).alias("visitors"))
    return merged.select(F.timestamp_micros("start").alias("window_start"),
                         F.timestamp_micros(F.col("start") + F.lit(DAY_US)).alias("window_end"), "visits", "visitors")


def keep_hourly_reach(spark: SparkSession, folder: str, base: str, max_files_per_trigger: int | None = None) -> None:
    """Add the visits captured since the last run to the hourly summaries at ``base/hours``."""
    rows = parse_visits(stream_table(spark, folder, "visit_lines", max_files_per_trigger)).rows

    def add(batch: DataFrame, batch_id: int) -> None:
        # A repeated batch replaces its own summaries.
        summarise_hours(batch).write.mode("overwrite").parquet(f"{base}/hours/batch={batch_id}")

    run_to_completion(rows.writeStream.foreachBatch(add).option("checkpointLocation", f"{base}/checkpoint")
                      .trigger(availableNow=True).start())


def visit_reach_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """How many different visitors came in each 24 hours, renewed every hour (off by about 1 %)."""
    base = fresh_path(spark, "visit_reach")
    keep_hourly_reach(spark, folder, base)
    return rolling_reach(spark.read.parquet(f"{base}/hours"))


# Check SQL (DuckDB) for the visit jobs, used as an independent check.
# VALID_VISITS_SQL parses lines the same way; LINE_STATUS_SQL adds watermarks.
VALID_VISITS_SQL = r"""
parts AS (
  SELECT seq, arrived_at, line, string_split(line, ',') AS f FROM visit_lines
), typed AS (
  SELECT seq, arrived_at, line, f[1] AS name,
         CASE WHEN len(f) >= 2 AND f[1] <> ''
               AND regexp_full_match(f[2], '(\d{4})-(\d{1,2})-(\d{1,2}) (\d{2}):(\d{2}):(\d{2})\.(\d{3})')
              THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S.%g') END AS local_ts
  FROM parts
), valid AS (
  SELECT seq, arrived_at, name, (local_ts - INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AS event_time
  FROM typed WHERE local_ts IS NOT NULL
)"""


def _status_sql(delay_s: int, lateness_s: int = 0, closing: str = "true") -> str:
    return VALID_VISITS_SQL + f""",
marked AS (
  SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before,
         make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 10000000) AT TIME ZONE 'UTC' AS window_start
  FROM valid
), wm AS (
  SELECT *, max_before - INTERVAL {delay_s} SECOND AS watermark,
         window_start + INTERVAL 10 SECOND AS window_end FROM marked
), final AS (
  SELECT max(event_time) - INTERVAL {delay_s} SECOND AS final_wm FROM valid
  WHERE {closing}
), status AS (
  SELECT wm.*,
    (watermark IS NOT NULL AND window_end - INTERVAL 1 MILLISECOND <= watermark) AS is_late,
    CASE WHEN watermark IS NULL OR window_end - INTERVAL 1 MILLISECOND > watermark THEN 'on_time'
         WHEN window_end - INTERVAL 1 MILLISECOND + INTERVAL {lateness_s} SECOND > watermark THEN 'accepted'
         ELSE 'dropped' END AS status,
    coalesce(window_end - INTERVAL 1 MILLISECOND <= (SELECT final_wm FROM final), false) AS window_closed
  FROM wm
)"""


PARSE_VISIT_LINES_SQL = "WITH " + VALID_VISITS_SQL + "\nSELECT seq, name, event_time FROM valid"

VISIT_WINDOW_COUNT_SQL = "WITH " + _status_sql(5) + """
SELECT name, window_start, window_end, count(*) AS cnt FROM status
WHERE NOT is_late AND window_closed GROUP BY name, window_start, window_end"""

PUNCTUATED_WATERMARK_COUNT_SQL = "WITH " + _status_sql(0, closing="seq < (SELECT max(seq) FROM valid)") + """
SELECT name, window_start, window_end, count(*) AS cnt FROM status
WHERE NOT is_late AND window_closed GROUP BY name, window_start, window_end"""

VISIT_LATE_SIDE_OUTPUT_SQL = "WITH " + _status_sql(5) + """
SELECT seq, name, event_time, window_start, watermark FROM status WHERE is_late"""

VISIT_ALLOWED_LATENESS_SQL = "WITH " + _status_sql(5, 5) + """
SELECT seq, name, window_start, status FROM status"""

VISIT_WINDOW_COUNT_WITH_LATENESS_SQL = "WITH " + _status_sql(5, 5) + """
SELECT name, window_start, window_end, count(*) AS cnt,
       (1 + count(*) FILTER (WHERE status = 'accepted'))::BIGINT AS fires
FROM status WHERE window_closed AND status <> 'dropped' GROUP BY name, window_start, window_end"""

VISIT_WINDOW_REPORT_LINES_SQL = "WITH " + _status_sql(5) + """,
counts AS (SELECT name, window_start, window_end, count(*) AS cnt FROM status
           WHERE NOT is_late AND window_closed GROUP BY ALL)
SELECT name, window_start,
  name || ' -> ' || cnt::VARCHAR || ' | [' || strftime(window_start AT TIME ZONE 'Etc/GMT-8', '%Y-%m-%d %H:%M:%S.%g')
  || ', ' || strftime(window_end AT TIME ZONE 'Etc/GMT-8', '%Y-%m-%d %H:%M:%S.%g') || ')' AS report
FROM counts"""

WATERMARK_TRACE_SQL = "WITH " + _status_sql(5) + """
SELECT seq, event_time, watermark, coalesce(event_time < max_before, false) AS is_out_of_order FROM status"""

WINDOW_APPLY_SUMMARY_SQL = "WITH " + _status_sql(5) + """
SELECT name, window_start, window_end, count(*) AS cnt, min(event_time) AS first_event,
       max(event_time) AS last_event, list(seq ORDER BY seq) AS seqs
FROM status WHERE NOT is_late AND window_closed GROUP BY name, window_start, window_end"""

VISIT_WINDOW_COUNT_BATCH_SQL = "WITH " + _status_sql(5) + """
SELECT name, window_start, window_end, count(*) AS cnt, count(*) FILTER (WHERE is_late) AS late_cnt,
       bool_or(window_closed) AS closed
FROM status GROUP BY name, window_start, window_end"""

_LINE_STATUS_SQL = "WITH " + _status_sql(5) + """,
lines AS (
  SELECT seq, arrived_at, CASE WHEN is_late THEN 'late' ELSE 'on_time' END AS status FROM status
  UNION ALL
  SELECT seq, arrived_at, 'rejected' FROM typed WHERE local_ts IS NULL
)"""

VISIT_LATE_RATE_HOURLY_SQL = _LINE_STATUS_SQL + """
SELECT date_trunc('hour', arrived_at) AS hour, count(*) AS lines,
  count(*) FILTER (WHERE status = 'on_time') AS on_time, count(*) FILTER (WHERE status = 'late') AS late,
  count(*) FILTER (WHERE status = 'rejected') AS rejected,
  CASE WHEN count(*) FILTER (WHERE status <> 'rejected') > 0
       THEN (count(*) FILTER (WHERE status = 'late'))::DOUBLE / count(*) FILTER (WHERE status <> 'rejected') END
    AS late_share
FROM lines GROUP BY 1"""

STAGE_COUNTERS_SQL = _LINE_STATUS_SQL + """
SELECT 'read' AS counter, count(*) AS rows FROM lines
UNION ALL SELECT 'parsed', count(*) FILTER (WHERE status <> 'rejected') FROM lines
UNION ALL SELECT 'rejected', count(*) FILTER (WHERE status = 'rejected') FROM lines
UNION ALL SELECT 'late', count(*) FILTER (WHERE status = 'late') FROM lines
UNION ALL SELECT 'on_time', count(*) FILTER (WHERE status = 'on_time') FROM lines"""

NAME_COUNT_CHANGELOG_SQL = "WITH " + VALID_VISITS_SQL + """,
running AS (
  SELECT seq, name, count(*) OVER (PARTITION BY name ORDER BY seq) AS cnt FROM valid
)
SELECT seq, true AS is_add, name, cnt FROM running
UNION ALL
SELECT seq, false AS is_add, name, cnt - 1 FROM running WHERE cnt > 1"""

VISIT_NAME_COUNTS_SQL = "WITH " + VALID_VISITS_SQL + """
SELECT name, count(*) AS cnt FROM valid GROUP BY name"""

VISIT_TRENDING_NAMES_SQL = "WITH " + VALID_VISITS_SQL + """,
placed AS (
  SELECT name, (epoch_us(event_time) // 900000000 - unnest(range(4))) * 900000000 AS start FROM valid
), ranked AS (
  SELECT start, name, count(*) AS cnt, row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, name COLLATE "binary") AS rank
  FROM placed GROUP BY start, name
)
SELECT make_timestamp(start) AT TIME ZONE 'UTC' AS window_start, make_timestamp(start + 3600000000) AT TIME ZONE 'UTC' AS window_end,
       rank::INT AS rank, name, cnt FROM ranked WHERE rank <= 3"""

#: The exact numbers that visit_reach_rolling estimates.
EXACT_REACH_SQL = "WITH " + VALID_VISITS_SQL + """,
placed AS (SELECT name, date_trunc('hour', event_time) - to_hours(unnest(range(24))) AS window_start FROM valid)
SELECT window_start, count(*) AS visits, count(DISTINCT name) AS visitors FROM placed GROUP BY window_start"""
