"""Line runs, shards and mixtures: the stated guarantees, on small made-up documents."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict

from tidewater.llm.line_dedup import GROUP, LONG_LINE, drop_repeated_lines
from tidewater.llm.mixing import leaf_budgets, mix_sources
from tidewater.llm.sharding import shard_documents


def without_repeats(texts: set[tuple]) -> dict[tuple, str]:
    """The text that is left of every document, by comparing all groups of lines."""
    first: dict[tuple, tuple] = {}
    places = defaultdict(list)
    for doc_id, text in texts:
        lines = text.split("\n")
        for i in range(len(lines)):
            for size in (1, GROUP):
                group = tuple(lines[i:i + size])
                if len(group) == size and (size > 1 or len(lines[i]) >= LONG_LINE):
                    places[doc_id, text].append((i, group))
                    first[group] = min(first.get(group, (doc_id, i)), (doc_id, i))
    left = {}
    for doc_id, text in texts:
        gone = {i + k for i, group in places[doc_id, text] if first[group] < (doc_id, i) for k in range(len(group))}
        left[doc_id, text] = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    return left


def test_equals_comparing_all_groups_of_lines(odd_docs, odd_rows):
    rows = drop_repeated_lines(odd_docs)
    assert set(rows.columns) == {*odd_docs.columns, "n_removed"}
    ids = Counter(doc_id for doc_id, _ in {row[:2] for row in odd_rows})
    texts = {row[:2] for row in odd_rows if None not in row[:2] and ids[row[0]] == 1}
    # The rows left out here (null ids, texts that share an id) hold no lines of others.
    expected = without_repeats(texts)
    got = {r.doc_id: r for r in rows.collect()}
    for (doc_id, text), left in expected.items():
        assert (got[doc_id].text, got[doc_id].n_lines) == (left, text.count("\n") + 1)
    assert sum(text != left for (_, text), left in expected.items()) >= 4
    assert rows.filter("text is null and n_lines = 0").count() == 1


def test_random_texts_of_few_lines(spark):
    rng = random.Random(4)
    pool = ["a", "b", "c", "d", "", "long " * 25]
    texts = {(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 14)))) for i in range(120)}
    rows = drop_repeated_lines(spark.createDataFrame(sorted(texts), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {doc_id: left for (doc_id, _), left in without_repeats(texts).items()}


def test_long_equal_texts_take_time_in_proportion_to_their_lines(spark):
    text = "\n".join(f"line {i}" for i in range(50_000))
    same = "\n".join(["again"] * 50_000)
    docs = spark.createDataFrame([(1, text), (2, text + "\nnew"), (3, same)], "doc_id long, text string")
    start = time.monotonic()
    rows = {r.doc_id: (len(r.text), r.n_removed) for r in drop_repeated_lines(docs).collect()}
    assert rows == {1: (len(text), 0), 2: (3, 50_000), 3: (5, 49_999)}
    assert time.monotonic() - start < 60


def test_repeats_within_one_document_leave_one_line(spark):
    docs = spark.createDataFrame([(1, "\n".join("aaaaaaaa")), (2, "\n".join("xyabcdefz")), (3, "\n".join("qabcdefr"))],
                                 "doc_id long, text string")
    rows = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert rows == {1: "a", 2: "\n".join("xyabcdefz"), 3: "q\nr"}


def test_long_lines_and_runs_of_three_are_found_alone(spark):
    long, other = ("a passage of many words on one line " * 4).strip(), "the second of two long lines " * 5
    short = [f"{k} and {k}" for k in range(60)]
    texts = [f"title\n{long}\nend", long, f"new\n{long}\nmore", f"x\n{other}\ny\n{other}", "title\nend",
             "\n".join(short), *("\n".join([f"p{k}", *short[k:k + 3], f"q{k}"]) for k in range(0, 57, 3))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(docs).collect()}
    assert [rows[i] for i in range(6)] == [(texts[0], 0), ("", 1), ("new\nmore", 1), (f"x\n{other}\ny", 1),
                                           (texts[4], 0), (texts[5], 0)]
    assert [rows[i] for i in range(6, len(texts))] == [(f"p{k}\nq{k}", 3) for k in range(0, 57, 3)]


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    # A third of the rows are copies of one text.
    docs = spark.createDataFrame([(i, "copy " * 20 if i % 3 == 0 else f"text {i} " * (i % 30)) for i in range(6000)],
                                 "doc_id long, text string")
    rows = shard_documents(docs, shards=8, tolerance=0.01).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r.size == len(r.text.encode()) + 1
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == 6000 and len(sizes) == 8
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_take_odd_rows_and_empty_tables(odd_docs, odd_rows, no_docs):
    rows = shard_documents(odd_docs, shards=3)
    assert rows.count() == len(odd_rows)
    assert rows.filter("key != 'kept as it is'").count() == 0
    assert shard_documents(no_docs).count() == 0 == drop_repeated_lines(no_docs).count()


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("web", "en", "web1", 10), ("web", "en", "web2", 1000), ("web", "de", "web1", 1000),
                                    ("news", "en", "news1", 100)], "domain string, lang string, source string, tokens long")
    budgets = {(r.lang, r.source): round(r.budget, 6) for r in leaf_budgets(leaves, 800, {}, 1).collect()}
    # News can give only 100 of its 400; web takes the rest, half for each language; web1 is short of 350 - 10.
    assert budgets == {("en", "news1"): 100, ("en", "web1"): 10, ("en", "web2"): 340, ("de", "web1"): 350}


def test_mixture_follows_budgets_and_the_seed(spark):
    docs = spark.createDataFrame([(i, "a b c d e", "en" if i % 10 else "de", "web1") for i in range(2000)],
                                 "doc_id long, text string, lang string, source string")
    rows = mix_sources(docs, budget=4000, max_epochs=3).collect()
    by_lang = Counter(r.lang for r in rows)
    assert by_lang == {"en": 400, "de": 400}
    assert max(Counter(r.doc_id for r in rows).values()) == 2
    assert sorted(rows) == sorted(mix_sources(docs.repartition(7), budget=4000, max_epochs=3).collect())
    assert sorted(rows) != sorted(mix_sources(docs, budget=4000, max_epochs=3, seed=1).collect())


def test_mixture_takes_odd_rows_and_empty_tables(odd_docs, odd_rows, no_docs):
    rows = mix_sources(odd_docs, budget=1e9, max_epochs=2)
    assert set(rows.columns) == set(odd_docs.columns)
    with_words = sum(bool((text or "").split()) for _, text, *_ in odd_rows)
    assert rows.count() >= 2 * with_words
    assert mix_sources(no_docs).count() == 0
