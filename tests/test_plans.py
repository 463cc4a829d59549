"""Physical plans: expression-only jobs stay in the JVM, scans never run facts in one task."""

from __future__ import annotations

import re

import pytest

from tidewater.plans import balances, meters, visits, words

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [visits.visit_window_count, visits.name_count_changelog, meters.rolling_min_by_readings,
                                 meters.count_window_average_ttl, words.word_count_processing_time,
                                 balances.json_name_sum_changelog, balances.balance_resend_dedup])
def test_expression_jobs_have_no_python(spark, small, job):
    plan = _plan(job(spark, small))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_large_scans_partition_facts_by_range(spark, small):
    spark.conf.set("spark.tidewater.scan.blockRows", "100")
    try:
        for df in (visits.visit_window_count(spark, small), balances.json_global_sum_changelog(spark, small)):
            plan = _plan(df)
            assert re.search(r"hashpartitioning\(__blk#\d+", plan)
        keyed = _plan(meters.rolling_sum_readings(spark, small))
        assert re.search(r"hashpartitioning\(__sk0#\d+L?, __sn0#\d+, __blk#\d+", keyed)
    finally:
        spark.conf.unset("spark.tidewater.scan.blockRows")


def test_pairs_shuffle_the_readings_once_at_every_size(spark, small):
    spark.conf.set("spark.tidewater.scan.blockRows", "100")
    try:
        for job in (meters.count_window_average, meters.count_window_average_ttl):
            plan = _plan(job(spark, small))
            # Only shuffles of whole readings carry each reading's place in the order; summaries are partly aggregated.
            shuffles = [line for line in re.split(r"\n(?=\s*[+:*(])", plan) if "Exchange hashpartitioning" in line]
            below = [plan.split(line, 1)[1].split("\n", 2)[1] for line in shuffles]
            assert len([line for line in below if "Aggregate" not in line and "Window" not in line]) == 1, plan
    finally:
        spark.conf.unset("spark.tidewater.scan.blockRows")


@pytest.mark.parametrize("job", [balances.materialize_changelog])
def test_messages_are_filtered_by_their_finished_reason(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if re.match(r"[\s:+-]*Filter ", line)]
    assert any("= ok" in line for line in filters)
    # A filter evaluates each part of its condition again wherever it is named.
    assert not [line for line in filters if "variant_get" in line]


def test_folded_changelog_sorts_each_record_once_and_takes_only_the_fields_it_needs(spark, small):
    plan = _plan(balances.materialize_changelog(spark, small))
    # Below the shuffle that brings repeats of a record together, records are only read.
    shuffle, scan = re.split(r"(?=Exchange hashpartitioning\(offset#)", plan)
    assert "Sort" not in scan
    taken = set(re.findall(r"(?<!try_)variant_get\(__v#\d+, \$\['(\w+)'\]", shuffle))
    assert taken == {"name", "balance"}
