"""The corpus pipeline from documents to token ids, on documents made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken

import corpus_pipeline
from tidewater.llm.byte_bpe import PATTERN, read_ranks


def made_up_corpus() -> tuple[list[tuple], list[tuple], dict[int, str]]:
    """Documents, labels, and the texts that should be left."""
    rng = random.Random(8)

    def sentence(n: int = 12) -> str:
        return " ".join("".join(rng.choice("aeionrstld") for _ in range(rng.randint(2, 8))) for _ in range(n)).capitalize() + "."

    texts = {i: "\n".join(sentence() for _ in range(6)) for i in range(200)}
    junk = {1000 + i: " | ".join(sentence(2) for _ in range(30)) for i in range(100)}
    left = dict(texts)
    near = texts[3].replace(texts[3].split()[-1], "changed.")
    passage = "\n".join(texts[4].split("\n")[:3])
    texts |= {300: texts[0], 301: near, 302: f"{passage}\n{sentence()}\n{sentence()}"}
    left[302] = "\n".join(texts[302].split("\n")[3:])  # the lines of document 4 go
    left[301] = near.split("\n")[-1]  # all but the changed line stand in document 3
    docs = [(i, text, "en", "web1", len(text)) for i, text in (texts | junk).items()]
    labels = [(i, int(i < 1000), 0) for i, *_ in docs]
    return docs, labels, left


def test_from_documents_to_tokens(spark, tmp_path):
    docs, labels, left = made_up_corpus()
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, special_tokens={},
                                mergeable_ranks={piece: i for i, piece in enumerate(read_ranks(path))})
    got = {r["doc_id"]: library.decode(np.frombuffer(r["ids"], "<u4").tolist()) for r in rows}
    assert len(got) == len(rows) and got == left


def test_each_stage_keeps_the_columns(spark, tmp_path):
    docs, labels, _ = made_up_corpus()
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, frame, str(tmp_path))
        assert kept.columns == frame.columns
        counts.append(kept.count())
    # Junk goes; a copy loses all its lines; exact and near copies leave one; one source is taken whole.
    assert counts == [203, 302, 301, 303]
