"""Laws between jobs, checked on the small captured tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.plans import actions, balances, meters, topics, visits, words


def test_late_and_on_time_rows_cover_every_valid_visit(spark, small):
    valid = visits.parse_visit_lines(spark, small).count()
    late = visits.visit_late_side_output(spark, small).count()
    batch = visits.visit_window_count_batch(spark, small)
    on_time_closed = visits.visit_window_count(spark, small).agg(F.sum("cnt")).first()[0] or 0
    on_time_open = batch.where(~F.col("closed")).agg(F.sum(F.col("cnt") - F.col("late_cnt"))).first()[0] or 0
    assert late + on_time_closed + on_time_open == valid
    statuses = visits.visit_allowed_lateness(spark, small).groupBy("status").count().collect()
    assert sum(r["count"] for r in statuses) == valid


def test_stage_counters_add_up(spark, small):
    c = {r["counter"]: r["rows"] for r in visits.stage_counters(spark, small).collect()}
    assert c["read"] == c["parsed"] + c["rejected"] and c["parsed"] == c["late"] + c["on_time"]
    hourly = visits.visit_late_rate_hourly(spark, small).agg(F.sum("lines"), F.sum("late")).first()
    assert hourly[0] == c["read"] and hourly[1] == c["late"]


def test_changelog_folds_to_totals(spark, small):
    changes = visits.name_count_changelog(spark, small)
    n, k = visits.parse_visit_lines(spark, small).count(), visits.visit_name_counts(spark, small).count()
    assert changes.count() == 2 * n - k
    folded = balances.materialize_changelog(spark, small)
    totals = balances.balance_name_totals_upsert(spark, small)
    assert folded.exceptAll(totals).count() == 0 and totals.exceptAll(folded).count() == 0
    last = balances.json_global_sum_changelog(spark, small).where("is_add").agg(F.max_by("amt", F.struct("offset")))
    assert balances.balance_global_sum(spark, small).first()["amt"] == \
        balances.json_balance_decode(spark, small).agg(F.sum("balance")).first()[0]
    assert last.count() == 1


def test_last_rolling_value_equals_grouped_aggregate(spark, small):
    rolled = meters.rolling_sum_readings(spark, small)
    last = rolled.groupBy("sensor_key").agg(F.max_by("running_sum", "seq").alias("v"))
    grouped = meters.present(spark, small).groupBy("sensor_key").agg(F.sum("reading").alias("v"))
    assert last.exceptAll(grouped).count() == 0
    top = meters.rolling_max_readings(spark, small).groupBy("sensor_key").agg(F.max_by("max_reading", "seq").alias("v"))
    grouped_max = meters.present(spark, small).groupBy("sensor_key").agg(F.max("reading").alias("v"))
    assert top.exceptAll(grouped_max).count() == 0


def test_word_counts_agree(spark, small):
    per_window = words.word_count_processing_time(spark, small).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    total = words.word_count_total(spark, small)
    assert per_window.exceptAll(total).count() == 0 and total.exceptAll(per_window).count() == 0


def test_topic_laws(spark, small):
    ok = balances.json_reject_report(spark, small).where("reason = 'ok'").agg(F.sum("records")).first()[0]
    assert ok == balances.json_balance_decode(spark, small).count()
    dedup = balances.balance_resend_dedup(spark, small).agg(F.count("*"), F.sum("resends")).first()
    distinct = spark.read.parquet(f"{small}/topic_records.parquet").where("topic = 'acct-balance-json'") \
        .select("partition", "offset").distinct().count()
    assert dedup[0] + dedup[1] == distinct
    progress = topics.topic_partition_progress(spark, small).agg(F.sum("records")).first()[0]
    assert progress == spark.read.parquet(f"{small}/topic_records.parquet") \
        .select("topic", "partition", "offset").distinct().count()


def test_action_laws(spark, small):
    parsed = actions.parse_action_lines(spark, small)
    pairs = actions.action_transition_counts(spark, small).agg(F.sum("pairs")).first()[0]
    assert pairs == parsed.count() - parsed.select("user_id").distinct().count()
    hits = actions.rule_hit_counts(spark, small).agg(F.sum("matches")).first()[0]
    assert hits == actions.action_pattern_match(spark, small).count()
