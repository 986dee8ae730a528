"""The whole pipeline on small tables made up here."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [a + b for a in ("ba", "co", "du", "fi", "go", "le", "mi", "no") for b in ("n", "rt", "ssa", "mbel", "ld", "no", "ver")]
SMALL = ["the", "of", "and", "to", "with", "that"]


def prose(rng: random.Random, lines: int) -> str:
    return "\n".join(" ".join(rng.choice(SMALL if i % 4 == 0 else WORDS) for i in range(14)) + "." for _ in range(lines))


def tables(spark, folder, documents, benchmark) -> str:
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(3)
    texts = [prose(rng, 12) for _ in range(30)]
    # Two questions, as line dedup leaves a repeated one in a single document.
    question, other = (" ".join(rng.choice(WORDS) for _ in range(25)) for _ in range(2))
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "s0", 1), (101, prose(rng, 12) + "\n" + question + ".", "en", "s1", 1),
             (102, prose(rng, 12) + "\n" + other, "en", "s1", 1), (103, "too short", "en", "s1", 1), (104, None, None, None, None), (105, "", "en", "s2", 0)]
    folder = tables(spark, tmp_path, rows, [(1, question), (2, None), (3, other)])
    kept = corpus_pipeline.run(spark, folder).collect()
    # Of the exact copy at most an emptied document is left, as its lines stay where they came first.
    assert kept and {r.doc_id for r in kept} <= set(range(30)) | {100}
    for line in texts[0].split("\n"):
        assert len({r.doc_id for r in kept if line in (r.text or "")}) <= 1


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [], [])).collect() == []
