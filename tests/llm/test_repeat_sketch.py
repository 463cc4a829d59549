"""The count sketch on more hashes than its smallest table has cells."""

from __future__ import annotations

import numpy as np

from tidewater.llm.repeat_sketch import level, repeat_levels


def test_most_single_hashes_stay_single_in_a_large_corpus(spark):
    # Numbers made up for the test; each text stands for as many hashes as it has characters.
    rows = spark.range(100).selectExpr("repeat('x', 4000 + 0 * int(id)) || id as text").repartition(3)

    def hashes_of(batches):
        for batch in batches:
            for text in batch["text"].to_pylist():
                random = np.random.default_rng(int(text.strip("x")))
                repeated = np.random.default_rng(1000).integers(0, 2**64, 50, np.uint64)
                yield np.concatenate([random.integers(0, 2**64, 4000, np.uint64), repeated])

    sketch = repeat_levels(rows, hashes_of, bytes_per_hash=1, level_bits=16).value
    single = np.concatenate([np.random.default_rng(i).integers(0, 2**64, 4000, np.uint64) for i in range(100)])
    repeated = np.random.default_rng(1000).integers(0, 2**64, 50, np.uint64)
    assert (level(sketch, single) == 0).mean() > 0.4
    assert (level(sketch, repeated) >= 4).all()
