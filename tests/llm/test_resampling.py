"""Importance resampling against a brute-force version."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from tidewater.llm import resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = WORD.findall(lower)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [crc32(run.encode()) % 10_000 for run in runs], len(words)


def brute_force(docs, target, percent):
    found = [(*row, *features(row[1])) for row in docs]
    corpus, wanted = Counter(b for row in found for b in row[2]), Counter(b for t in target for b in features(t)[0])
    everything, all_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * everything / ((corpus[b] + 1) * all_wanted)))
            for b in range(10_000)]
    rows = []
    for doc_id, _, buckets, words in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        noise = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        rows.append((doc_id, len(buckets), weight, score, words))
    able = sorted((row for row in rows if row[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = {id(row): i + 1 for i, row in enumerate(able[:len(able) * percent // 100])}
    return [(*row[:4], ranks.get(id(row))) for row in rows]


def listed(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("piece", [resampling.PIECE, 7])
def test_equals_brute_force(spark, odd_docs, odd_rows, monkeypatch, piece):
    if piece == 7:  # words and documents that span pieces keep their features
        texts = [(row[1] or "").encode() for row in odd_rows if len(row[1] or "") < 3000]
        whole = resampling.batch_features(texts)
        monkeypatch.setattr(resampling, "PIECE", piece)
        cut = resampling.batch_features(texts)
        assert sorted(zip(*map(list, whole[:2]))) == sorted(zip(*map(list, cut[:2])))
        assert whole[2].tolist() == cut[2].tolist() == [features(t.decode())[1] for t in texts]
        return
    target = [odd_rows[3][1], "É é words of the target", None, ""]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = resampling.resample(odd_docs, wanted, percent=50)
    assert set(odd_docs.columns) <= set(drawn.columns)
    got = drawn.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert listed(got) == listed(brute_force([row[:2] for row in odd_rows], target, 50))


def test_empty_tables(spark, no_docs, odd_docs):
    assert resampling.resample(no_docs, odd_docs).count() == 0
    drawn = resampling.resample(odd_docs, no_docs)
    assert drawn.count() == odd_docs.count()
    assert drawn.filter("rank is not null").count() == drawn.filter("n_words >= 20").count() // 4
