"""Temporal table views of profile versions: snapshots, as-of joins and intervals."""

from __future__ import annotations

import datetime

from conftest import ts

T0 = ts("2026-05-08 00:00:00")


def _v(vid, acct, op, vf_min, rec_min=None, name="n"):
    vf = T0 + datetime.timedelta(minutes=vf_min)
    rec = T0 + datetime.timedelta(minutes=rec_min if rec_min is not None else vf_min)
    return (vid, acct, name, "gold", "east", op, vf, rec)


def _msg(offset, acct, minute, balance=1):
    value = f'{{"id":"{acct}","name":"m","balance":{balance}}}'.encode()
    return (acct.encode(), value, "acct-balance-json", 0, offset, T0 + datetime.timedelta(minutes=minute), 0)


def test_streamed_profile_merge_tolerates_late_changes_and_replays(spark):
    import tempfile

    from tidewater.sources.tables import schema_of
    from tidewater.streaming.merge import current_profiles_table, merge_batch

    path = tempfile.mkdtemp(prefix="profiles-")
    handle = merge_batch(path)
    schema = schema_of("account_versions")
    first = [_v(2, "a", "upsert", 10, name="new"), _v(7, "b", "delete", 10)]
    second = [_v(1, "a", "upsert", 0, rec_min=30, name="old"), _v(6, "b", "upsert", 0, rec_min=30),
              _v(9, "c", "upsert", 0), _v(9, "c", "upsert", 0)]
    handle(spark.createDataFrame(first, schema), 0)
    handle(spark.createDataFrame(second, schema), 1)
    handle(spark.createDataFrame(second, schema), 1)  # a replayed batch
    table = {r["account_id"]: (r["version_id"], r["name"]) for r in current_profiles_table(spark, path, 1).collect()}
    assert table == {"a": (2, "new"), "c": (9, "n")}
