"""Word jobs: tokenised text lines counted per processing-time window and overall.

Lines are captured with an arrival clock; the processing-time window of a
line is the 5-second epoch-aligned bucket of that clock.  Two tokenisers are
offered: lower-cased with empty tokens dropped, and raw (case kept, split as
a Java ``String.split(" +")`` would).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import code_points, tokens_lower, tokens_raw
from tidewater.functions.time import floor_to, plus_micros
from tidewater.operators.transforms import union_all
from tidewater.sources.tables import read_table

WINDOW_US = 5_000_000


def word_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lines")


def windowed_token_counts(lines: DataFrame, tokens, clock: str = "arrived_at",
                          size_us: int = WINDOW_US) -> DataFrame:
    """Occurrences of each token per epoch-aligned window of ``clock``."""
    start = floor_to(F.col(clock), size_us)
    exploded = lines.select(start.alias("window_start"), F.explode(tokens).alias("word"))
    return (exploded.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("cnt"))
            .select("window_start", plus_micros(F.col("window_start"), size_us).alias("window_end"), "word", "cnt"))


def word_count_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased words per 5 s window of the capture clock."""
    return windowed_token_counts(word_lines(spark, folder), tokens_lower(F.col("line")))


def word_count_raw_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Raw space-split tokens, case kept, per 5 s window of the capture clock."""
    return windowed_token_counts(word_lines(spark, folder), tokens_raw(F.col("line")))


def word_count_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of each lower-cased word over all lines."""
    words = word_lines(spark, folder).select(F.explode(tokens_lower(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def flat_map_chars(spark: SparkSession, folder: str) -> DataFrame:
    """One row per code point of each line, with its 0-based position."""
    lines = word_lines(spark, folder)
    return lines.select("seq", F.posexplode(code_points(F.col("line"))).alias("pos", "ch")) \
        .select("seq", F.col("pos").cast("int"), "ch")


def union_all_streams(spark: SparkSession, folder: str) -> DataFrame:
    """The visit, action and word line captures merged into one stream, duplicates kept."""
    return union_all({"visit": read_table(spark, folder, "visit_lines"),
                      "action": read_table(spark, folder, "action_lines"),
                      "word": read_table(spark, folder, "word_lines")})


# Check SQL (DuckDB) for the word jobs.  DuckDB's regexp_split_to_array
# splits on the same U+0020 runs.
_WINDOW = "make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 5000000) AT TIME ZONE 'UTC'"
WORD_COUNT_PROCESSING_TIME_SQL = f"""WITH t AS (
  SELECT {_WINDOW} AS window_start, unnest(regexp_split_to_array(lower(line), ' +')) AS word FROM word_lines)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS cnt
FROM t WHERE word <> '' GROUP BY window_start, word"""
WORD_COUNT_RAW_TOKENS_SQL = f"""WITH l AS (
  SELECT {_WINDOW} AS window_start, line, regexp_replace(line, ' +$', '') AS trimmed FROM word_lines
), t AS (
  SELECT window_start, unnest(CASE WHEN line = '' THEN [''] WHEN trimmed = '' THEN []::VARCHAR[]
                                   ELSE regexp_split_to_array(trimmed, ' +') END) AS word FROM l)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS cnt
FROM t GROUP BY window_start, word"""
WORD_COUNT_TOTAL_SQL = """WITH t AS (SELECT unnest(regexp_split_to_array(lower(line), ' +')) AS word FROM word_lines)
SELECT word, count(*) AS cnt FROM t WHERE word <> '' GROUP BY word"""
FLAT_MAP_CHARS_SQL = """WITH c AS (SELECT seq, line, unnest(range(1, length(line) + 1)) AS i FROM word_lines WHERE length(line) > 0)
SELECT seq, (i - 1)::INTEGER AS pos, substring(line, i, 1) AS ch FROM c"""
UNION_ALL_STREAMS_SQL = """SELECT 'visit' AS source, seq, arrived_at, line FROM visit_lines
UNION ALL SELECT 'action', seq, arrived_at, line FROM action_lines
UNION ALL SELECT 'word', seq, arrived_at, line FROM word_lines"""
