"""The corpus pipeline, stage by stage, over made-up documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from made_up import made_up_words, odd_documents

SCHEMA = "doc_id long, text string, source string, n_chars long, score int"


def _folder(spark, path, docs, items):
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k < 100)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("bound", [None, 0])
def test_each_stage_takes_effect_and_leaves_clean_documents(spark, tmp_path, monkeypatch, bound):
    if bound is not None:  # the way taken when ids are too many to broadcast
        monkeypatch.setattr(corpus_pipeline.sized_broadcast, "__defaults__", (bound,))
    texts = {k: " ".join(made_up_words(120, k)) for k in range(100)}
    texts |= {k: " | ".join(w.upper() + "!!" for w in made_up_words(60, k)) for k in range(100, 200)}
    texts[201] = texts[1] + " more"
    passage, item = " ".join(made_up_words(70, 900)), " ".join(made_up_words(30, 901))
    texts[202], texts[203] = (f"{' '.join(made_up_words(80, k))} {passage} {' '.join(made_up_words(80, k + 10))}" for k in (910, 911))
    texts[204] = f"{' '.join(made_up_words(80, 930))} {item} {' '.join(made_up_words(80, 931))}"
    rows = [(k, t, "ab"[k % 2], len(t), 7) for k, t in texts.items()]
    folder = _folder(spark, tmp_path / "in", spark.createDataFrame([*rows, rows[5]], SCHEMA), [(1, item)])
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = set(range(100))
    for name, ids in (("quality", clean | {201, 202, 203, 204}), ("near_duplicates", clean | {202, 203, 204}),
                      ("repeated_passages", clean | {202, 203, 204}), ("benchmark_leaks", clean | {202, 203})):
        docs = corpus_pipeline.materialise(stages[name](spark, docs, folder), name)
        assert docs.columns == ["doc_id", "text", "source", "n_chars", "score"]
        kept = {r["doc_id"]: r for r in docs.collect()}
        assert set(kept) == ids, name
        assert all(kept[k]["text"] == texts[k] for k in clean)
    assert docs.count() == len(kept)
    assert passage in kept[202]["text"] and passage not in kept[203]["text"]
    assert kept[203]["n_chars"] == len(kept[203]["text"]) < len(texts[203]) - 300
    assert {r["doc_id"] for r in stages["source_mix"](spark, docs, folder).collect()} == set(kept)


def test_odd_and_empty_documents_pass(spark, tmp_path, odd_documents):
    folder = _folder(spark, tmp_path / "odd", odd_documents, [(1, None)])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} <= {1, 2, 3, 4, 5, 7, 8, None}
    folder = _folder(spark, tmp_path / "none", odd_documents.limit(0), [])
    assert corpus_pipeline.run(spark, folder).count() == 0
