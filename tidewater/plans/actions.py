"""Action jobs: user actions matched against a changing, broadcast pattern rule.

Actions (``user_id,action``) and rules (``first_action,second_action``) share
one arrival counter.  Exactly one rule is in force at a time: each valid
rule replaces the previous one from its position on.  A user's previous
action is kept as keyed state; a match is emitted when (previous, current)
equals the rule in force at the current action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import attach_versions, interval_join, latest_per_key
from tidewater.operators.scan import Agg, previous, running
from tidewater.sources.lines import Parsed, parse_actions, parse_rules
from tidewater.sources.tables import read_table, stored_rows

CART_ADD = "CartAdd"
PAYMENT_DONE = "PaymentDone"
THREE_STEPS = ("BrowseItem", "CartAdd", "PaymentDone")
PAY_WINDOW_US = 30 * 60 * 1_000_000
BROWSE_ITEM = "BrowseItem"
SESSION_GAP_US = 30 * 60 * 1_000_000


def actions(spark: SparkSession, folder: str) -> Parsed:
    """Parsed actions (``seq, user_id, action, arrived_at``) and rejected lines."""
    return parse_actions(read_table(spark, folder, "action_lines"), keep=("arrived_at",))


def rules(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rule versions with ``valid_until_seq``, the seq of the next valid rule."""
    parsed = parse_rules(read_table(spark, folder, "rule_lines")).rows
    # The next rule is the nearest one in descending order: an exclusive running minimum.
    ordered = parsed.withColumn("__desc", -F.col("seq"))
    scanned = running(ordered, [], ["__desc"], [Agg("valid_until_seq", "min", F.col("seq"))], inclusive=False,
                      total_rows=stored_rows(spark, folder, "rule_lines"))
    return scanned.select("seq", "first_action", "second_action", "valid_until_seq")


def parse_action_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid action lines as ``seq, user_id, action``."""
    return actions(spark, folder).rows.select("seq", "user_id", "action")


def parse_rule_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rule lines as versions with the seq where the next one takes over."""
    return rules(spark, folder)


def broadcast_rule_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every action with the single rule in force when it arrived."""
    acts = parse_action_lines(spark, folder)
    attached = attach_versions(acts, rules(spark, folder), "seq", "valid_until_seq",
                               ["first_action", "second_action"], prefix="rule_")
    return attached.select("seq", "user_id", "action", "rule_seq", F.col("rule_first_action").alias("first_action"),
                           F.col("rule_second_action").alias("second_action"))


def with_previous_action(df: DataFrame, total_rows: int | None = None) -> DataFrame:
    """Add ``prev`` = struct of the user's previous action (``o0`` = its seq, ``v`` = the action)."""
    return running(df, ["user_id"], ["seq"], [previous("prev", ["seq"], F.col("action"))], inclusive=False,
                   total_rows=total_rows)


def _action_rows(spark: SparkSession, folder: str) -> int:
    return stored_rows(spark, folder, "action_lines")


def action_pattern_match(spark: SparkSession, folder: str) -> DataFrame:
    """(user, rule) whenever the previous and current actions equal the rule in force."""
    attached = broadcast_rule_join(spark, folder)
    withprev = with_previous_action(attached, _action_rows(spark, folder))
    hit = (F.col("prev").isNotNull() & F.col("rule_seq").isNotNull()
           & (F.col("prev.v") == F.col("first_action")) & (F.col("action") == F.col("second_action")))
    return withprev.where(hit).select("seq", "user_id", "first_action", "second_action", "rule_seq")


def sequence_match_three_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose three consecutive actions are BrowseItem, CartAdd, PaymentDone."""
    acts = parse_action_lines(spark, folder)
    n = _action_rows(spark, folder)
    one = with_previous_action(acts, n).withColumn("prev_action", F.col("prev.v")) \
        .withColumn("prev_seq", F.col("prev.o0")).drop("prev")
    back = F.struct(F.col("action").alias("a"), F.col("prev_action").alias("p"), F.col("prev_seq").alias("ps"))
    two = running(one, ["user_id"], ["seq"], [previous("back", ["seq"], back)], inclusive=False, total_rows=n)
    a, b, c = THREE_STEPS
    hit = (F.col("action") == F.lit(c)) & (F.col("back.v.a") == F.lit(b)) & (F.col("back.v.p") == F.lit(a))
    return two.where(hit).select("user_id", F.col("back.v.ps").alias("first_seq"), F.col("seq").alias("last_seq"))


def read_job_state(spark: SparkSession, folder: str) -> DataFrame:
    """The pattern job's keyed state after all input: each user's last action."""
    acts = parse_action_lines(spark, folder)
    return latest_per_key(acts, ["user_id"], ["seq"], ["action", "seq"]) \
        .select("user_id", F.col("action").alias("last_action"), F.col("seq").alias("last_seq"))


def action_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and distinct users of every (previous action, action) pair."""
    pairs = with_previous_action(parse_action_lines(spark, folder), _action_rows(spark, folder)).where(F.col("prev").isNotNull())
    per_user = pairs.groupBy(F.col("prev.v").alias("first_action"), F.col("action").alias("second_action"),
                             "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("first_action", "second_action").agg(
        F.sum("n").alias("pairs"), F.count(F.lit(1)).alias("users"))


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule version: actions seen while in force, matches produced and matching users."""
    versions = rules(spark, folder)
    seen = broadcast_rule_join(spark, folder).where(F.col("rule_seq").isNotNull()) \
        .groupBy("rule_seq").agg(F.count(F.lit(1)).alias("actions_seen"))
    matches = action_pattern_match(spark, folder).groupBy("rule_seq", "user_id").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("rule_seq").agg(F.sum("n").alias("matches"), F.count(F.lit(1)).alias("users"))
    out = versions.join(seen, versions["seq"] == seen["rule_seq"], "left").drop("rule_seq") \
        .join(matches, versions["seq"] == matches["rule_seq"], "left").drop("rule_seq")
    return out.select(F.col("seq").alias("rule_seq"), "first_action", "second_action",
                      F.coalesce("actions_seen", F.lit(0)).cast("bigint").alias("actions_seen"),
                      F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                      F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def interval_join_cart_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Each cart addition paired with every payment of the same user within 30 minutes after it."""
    acts = actions(spark, folder).rows
    carts = acts.where(F.col("action") == F.lit(CART_ADD)).select("user_id", F.col("seq").alias("cart_seq"),
                                                                   F.col("arrived_at").alias("cart_at"))
    pays = acts.where(F.col("action") == F.lit(PAYMENT_DONE)).select("user_id", F.col("seq").alias("pay_seq"),
                                                                      F.col("arrived_at").alias("pay_at"))
    pairs = interval_join(carts, pays, key="user_id", left_time="cart_at", right_time="pay_at",
                          lower_us=0, upper_us=PAY_WINDOW_US)
    gap = (F.unix_micros("pay_at") - F.unix_micros("cart_at")).cast("double") / F.lit(1_000_000.0)
    return pairs.select("user_id", "cart_seq", "pay_seq", gap.alias("gap_seconds"))


def user_action_sessions(spark: SparkSession, folder: str, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Each user's actions cut into sessions at gaps of more than 30 minutes, with the stage each one reached.

    Actions within one stretch of ``gap_us`` always share a session, so every
    stretch is first summed up where the rows lie.  Only these summaries, whose
    number is bounded by time and not by actions, are ordered by user.
    """
    at = F.struct("arrived_at", "seq")
    stretch = F.floor(F.unix_micros("arrived_at") / F.lit(gap_us))
    summary = {"actions": F.count(F.lit(1)), "first": F.min("arrived_at"), "last": F.max("arrived_at"),
               "browsed": F.count_if(F.col("action") == F.lit(BROWSE_ITEM)),
               "cart": F.min(F.when(F.col("action") == F.lit(CART_ADD), at)),
               "paid": F.max(F.when(F.col("action") == F.lit(PAYMENT_DONE), at))}
    parts = actions(spark, folder).rows.groupBy("user_id", stretch.alias("stretch")).agg(
        *[agg.alias(name) for name, agg in summary.items()])
    by_user = Window.partitionBy("user_id").orderBy("stretch")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_user))
    cut = parts.withColumn("starts", F.when(since <= F.lit(gap_us), 0).otherwise(1))
    sessions = cut.withColumn("session", F.sum("starts").over(by_user)).groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("actions").alias("actions"),
        F.sum("browsed").alias("browsed"), F.min("cart").alias("cart"), F.max("paid").alias("paid"))
    stage = (F.when(F.col("paid") > F.col("cart"), "paid").when(F.col("cart").isNotNull(), "cart")
             .when(F.col("browsed") > 0, "browse").otherwise("other"))
    return sessions.select("user_id", "session_start", "session_end", "actions", stage.alias("stage"))


# Check SQL (DuckDB) for the action jobs.
VALID_ACTIONS_SQL = r"""a_parts AS (SELECT seq, arrived_at, string_split(line, ',') AS f FROM action_lines),
acts AS (
  SELECT seq, arrived_at, f[1]::BIGINT AS user_id, f[2] AS action FROM a_parts
  WHERE len(f) >= 2 AND regexp_full_match(f[1], '-?\d+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
), r_parts AS (SELECT seq, string_split(line, ',') AS f FROM rule_lines),
rules AS (
  SELECT seq, f[1] AS first_action, f[2] AS second_action, lead(seq) OVER (ORDER BY seq) AS valid_until_seq
  FROM r_parts WHERE len(f) >= 2
), attached AS (
  SELECT a.*, r.seq AS rule_seq, r.first_action, r.second_action FROM acts a
  LEFT JOIN rules r ON a.seq > r.seq AND (r.valid_until_seq IS NULL OR a.seq < r.valid_until_seq)
), withprev AS (
  SELECT *, lag(action) OVER (PARTITION BY user_id ORDER BY seq) AS prev_action,
         lag(seq) OVER (PARTITION BY user_id ORDER BY seq) AS prev_seq FROM attached
), matched AS (
  SELECT seq, user_id, first_action, second_action, rule_seq FROM withprev
  WHERE prev_action IS NOT NULL AND rule_seq IS NOT NULL AND prev_action = first_action AND action = second_action
)"""

PARSE_ACTION_LINES_SQL = "WITH " + VALID_ACTIONS_SQL + "\nSELECT seq, user_id, action FROM acts"
PARSE_RULE_LINES_SQL = "WITH " + VALID_ACTIONS_SQL + "\nSELECT * FROM rules"
BROADCAST_RULE_JOIN_SQL = "WITH " + VALID_ACTIONS_SQL + """
SELECT seq, user_id, action, rule_seq, first_action, second_action FROM attached"""
ACTION_PATTERN_MATCH_SQL = "WITH " + VALID_ACTIONS_SQL + "\nSELECT * FROM matched"
SEQUENCE_MATCH_THREE_STEPS_SQL = "WITH " + VALID_ACTIONS_SQL + """,
s AS (SELECT user_id, seq, action, lag(action, 1) OVER w AS a1, lag(action, 2) OVER w AS a2, lag(seq, 2) OVER w AS s2
      FROM acts WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, s2 AS first_seq, seq AS last_seq FROM s
WHERE a2 = 'BrowseItem' AND a1 = 'CartAdd' AND action = 'PaymentDone'"""
READ_JOB_STATE_SQL = "WITH " + VALID_ACTIONS_SQL + """
SELECT user_id, arg_max(action, seq) AS last_action, max(seq) AS last_seq FROM acts GROUP BY user_id"""
ACTION_TRANSITION_COUNTS_SQL = "WITH " + VALID_ACTIONS_SQL + """
SELECT prev_action AS first_action, action AS second_action, count(*) AS pairs, count(DISTINCT user_id) AS users
FROM withprev WHERE prev_seq IS NOT NULL GROUP BY 1, 2"""
RULE_HIT_COUNTS_SQL = "WITH " + VALID_ACTIONS_SQL + """
SELECT r.seq AS rule_seq, r.first_action, r.second_action,
  (SELECT count(*) FROM attached a WHERE a.rule_seq = r.seq) AS actions_seen,
  (SELECT count(*) FROM matched m WHERE m.rule_seq = r.seq) AS matches,
  (SELECT count(DISTINCT user_id) FROM matched m WHERE m.rule_seq = r.seq) AS users
FROM rules r"""
INTERVAL_JOIN_CART_PAYMENT_SQL = "WITH " + VALID_ACTIONS_SQL + """
SELECT c.user_id, c.seq AS cart_seq, p.seq AS pay_seq,
       (epoch_us(p.arrived_at) - epoch_us(c.arrived_at)) / 1000000.0 AS gap_seconds
FROM acts c JOIN acts p ON c.user_id = p.user_id AND c.action = 'CartAdd' AND p.action = 'PaymentDone'
 AND p.arrived_at >= c.arrived_at AND p.arrived_at <= c.arrived_at + INTERVAL 30 MINUTE"""

USER_ACTION_SESSIONS_SQL = "WITH " + VALID_ACTIONS_SQL + """,
gaps AS (
  SELECT *, CASE WHEN arrived_at - lag(arrived_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM acts
  WINDOW w AS (PARTITION BY user_id ORDER BY arrived_at, seq)
), numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY arrived_at, seq) AS session FROM gaps)
SELECT user_id, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*) AS actions,
  CASE WHEN max((arrived_at, seq)) FILTER (WHERE action = 'PaymentDone') > min((arrived_at, seq)) FILTER (WHERE action = 'CartAdd')
       THEN 'paid' WHEN bool_or(action = 'CartAdd') THEN 'cart' WHEN bool_or(action = 'BrowseItem') THEN 'browse'
       ELSE 'other' END AS stage
FROM numbered GROUP BY user_id, session"""
