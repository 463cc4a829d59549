"""Service enrichment with concurrent calls, against a made-up in-process service."""

from __future__ import annotations

import random
import time

from tidewater.operators.async_lookup import async_enrich

def test_ordered_and_unordered_enrichment(spark):
    # A made-up account service for the test: slow, and unaware of some ids.
    profiles = {str(i): {"tier": "gold" if i % 2 else "basic", "region": f"r{i % 3}"} for i in range(50)}

    def fake_service(account_id):
        time.sleep(random.random() / 200)
        return profiles.get(account_id)

    ids = [str(i) for i in range(0, 80)] + ["3", "3", None]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(ids)], "pos INT, id STRING").repartition(3)
    for ordered in (True, False):
        out = async_enrich(df, "id", fake_service, "tier STRING, region STRING", concurrency=8, ordered=ordered)
        rows = {r["pos"]: r for r in out.collect()}
        assert len(rows) == len(ids)
        for pos, k in enumerate(ids):
            expected = profiles.get(k) or {}
            assert rows[pos]["tier"] == expected.get("tier")
            assert rows[pos]["region"] == expected.get("region")
