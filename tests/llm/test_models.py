"""Tokens against a round trip and the public tokenizer library; vectors by brute force; scores on held-out texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken

from tidewater.llm.byte_bpe import PATTERN, encode_texts, read_ranks
from tidewater.llm.embedding_dedup import link_vectors, matrix_of
from tidewater.llm.quality import score_quality
from tidewater.llm.toxicity import Decoder, score_toxicity, suspicious_pieces, trigram_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_match_the_tokenizer_library(spark, odd_docs, odd_rows, no_docs):
    ranks = {piece: i for i, piece in enumerate(read_ranks(RANKS))}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = [t for _, t, *_ in odd_rows] + ["<|endoftext|>", "abab" * 40, "日本語 😀 don't", " " * 500] + [
        "".join(chr(rng.randint(9, 0x2FFF)) for _ in range(50)) for _ in range(50)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in encode_texts(docs, RANKS).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert encode_texts(no_docs, RANKS).count() == 0


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 24))
    vectors = [(centres[i % 6] + rng.normal(size=24) * rng.choice([0.1, 0.25, 0.4])).tolist() for i in range(300)]
    vectors += [vectors[0]] * 40 + [[0.0] * 24, None, [float("nan")] * 24, [None, *[1.0] * 23], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, None if i % 50 == 7 else i % 2) for i, v in enumerate(vectors)]
    good = [(i, np.array(v), c) for i, v, c in rows
            if v and c is not None and None not in v and np.isfinite(v).all() and any(v)]
    links, smallest = Counter(), {i: i for i, *_ in rows}
    pairs = [(i, j) for i, a, c in good for j, b, d in good if i != j and c == d and len(a) == len(b)
             and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93]
    for i, _ in pairs:
        links[i] += 1
    while any(smallest[i] != smallest[j] for i, j in pairs):
        for i, j in pairs:
            smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(table).collect()}
    assert got == {i: (links[i], smallest[i], smallest[i] == i) for i, *_ in rows}
    assert link_vectors(table.limit(0)).count() == 0
    # Vectors are joined once, before the result's own plan begins.
    assert "point" not in link_vectors(table)._jdf.queryExecution().optimizedPlan().toString()


def test_vectors_become_a_matrix_without_python_numbers():
    stored = pa.array([[9.0, 9.0], [1.0, 2.0], [3.0, 4.0], [5.0, 6.0]])
    part = stored.slice(1, 2)
    assert matrix_of(part).tolist() == [[1.0, 2.0], [3.0, 4.0]]
    assert np.shares_memory(matrix_of(part), stored.values.to_numpy())
    assert matrix_of(pa.chunked_array([part, stored.slice(3)])).tolist() == [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]]


def made_up_labels(n: int, seed: int) -> list[tuple]:
    """Texts made up for the test: junk with signs against prose, and mild insults as toxic words."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = ["".join(rng.choice("aeionrst") for _ in range(rng.randint(2, 7))) for _ in range(60)]
        junk, toxic = i % 5 == 0, i % 4 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["dunce", "twit", "oaf"])
        out.append((i, (" | " if junk else " ").join(words), int(not junk), int(toxic)))
    return out


def test_scores_of_held_out_texts(spark, odd_docs, odd_rows, no_docs):
    columns = "doc_id long, text string, good int, toxic int"
    train, test = (spark.createDataFrame(made_up_labels(400, seed), columns) for seed in (1, 2))
    for label, score, least in (("good", score_quality, 0.5), ("toxic", score_toxicity, 0.3)):
        labelled = train.selectExpr("text", f"{label} as label")
        scored = score(test, labelled)
        assert scored.filter(f"(score >= {least}) != ({label} = 1)").count() <= 8
        odd = score(odd_docs, labelled)
        assert odd.count() == odd.filter("score between 0 and 1").count() == len(odd_rows)
        assert set(odd.columns) == set(odd_docs.columns)
        assert score(no_docs, labelled).count() == 0
        assert score(odd_docs, labelled.limit(0)).filter("score between 0 and 1").count() == len(odd_rows)


def test_disguised_words_are_restored(spark):
    docs = spark.createDataFrame([("the dunce met a clown and a moron",)] * 50, "text string")
    decoder = Decoder.of(trigram_counts(docs))
    assert [decoder.restore(w) for w in ("dunc3", "cl0wn", "m.o.r.o.n", "cloooown", "m0r0n")] \
        == ["dunce", "clown", "moron", "clown", "moron"]
    labelled = spark.createDataFrame([(f"plain text {i}" + " dunce" * (i % 3 == 0), int(i % 3 == 0)) for i in range(300)],
                                     "text string, label int")
    texts = spark.createDataFrame([("what a dunc3",), ("what a d u n c e",), ("what a day",)], "text string")
    scores = [r.score for r in score_toxicity(texts.coalesce(1), labelled).collect()]
    assert scores[0] > 0.3 and scores[1] > 0.3 and scores[2] < 0.3


def test_long_disguises_are_read_to_their_end(spark):
    # Disguised spellings made up for the test.
    docs = spark.createDataFrame([("the idiot met a clown",)] * 50, "text string")
    decoder = Decoder.of(trigram_counts(docs))
    assert decoder.restore("idi" + 40 * "o" + "t") == "idiot"
    assert decoder.restore(".".join("clown" * 12)) == "clown" * 12


def test_mixed_disguises_are_restored(spark):
    # Disguised spellings made up for the test.
    docs = spark.createDataFrame([("the stupid idiot is worthless and the clown is a moron",)] * 50, "text string")
    decoder = Decoder.of(trigram_counts(docs))
    for text, words in (("worthle$$", ["worthless"]), ("idi07", ["idiot"]), ("idio+", ["idiot"]), ("idi0t!", ["idiot"]),
                        ("i d i 0 t", ["idiot"]), ("i.d.i.0.t", ["idiot"]), ("s t u p i d i d i o t", ["stupid", "idiot"]),
                        ("idi" + 40 * "o" + "t", ["idiot"]), ("c l o w n " * 12 + "i d i o t", ["clown", "idiot"])):
        found = " ".join(decoder.readings(piece) for _, piece in suspicious_pieces(pa.array([text]))).split()
        assert set(words) <= set(found), (text, found)


def test_words_that_come_together_are_all_learned_from_few_labels(spark):
    # Made-up texts: nine mild insults in threes, and a harmless word that only copies of one of these texts share.
    rng = random.Random(6)
    insults = ["dunce", "twit", "oaf", "lout", "knave", "boor", "dolt", "cad", "prig"]

    def prose() -> str:
        return " ".join("".join(rng.choice("aeionrst") for _ in range(5)) for _ in range(20))

    rows = [(f"{prose()} {' '.join(rng.sample(insults, 3))}", 1) for _ in range(60)] + [(prose(), 0) for _ in range(540)]
    rows += [(f"harmless dunce {prose()}", 1) for _ in range(12)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    texts = spark.createDataFrame([(f"such {word}",) for word in [*insults, "harmless", "prose"]], "text string")
    scores = [r.score > 0.3 for r in score_toxicity(texts.coalesce(1), labelled).collect()]
    assert scores == [True] * 9 + [False] * 2
