"""Similarity groups, repeated passages and nearest neighbours against brute force."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F

from made_up import made_up_words, odd_documents
from scorekit.llm import repeated_passages as passages
from scorekit.llm.components import connected_components
from scorekit.llm.jaccard_join import jaccard_components, link_forest
from scorekit.llm.neighbours import nearest_neighbours
from scorekit.llm.repeated_passages import align, chain_matches, remove_passages, repeated_passages


def _components(ids, linked) -> dict:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


def test_groups_equal_brute_force(spark, odd_documents):
    rng = random.Random(2)
    texts = {}
    for group in range(12):
        base = made_up_words(rng.choice((4, 6, 30, 120, 300)), group)
        for _ in range(rng.choice((1, 2, 25, 60))):
            texts[len(texts)] = " ".join(_edited(base, rng.randint(0, max(1, len(base) // 40)), rng))
    sets = {}
    for k, text in texts.items():
        words = text.lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = jaccard_components(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == _components(texts, linked)
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {k: len(s) for k, s in sets.items()}
    odd = {(r["doc_id"], r["n_shingles"] > 0, r["component_id"]) for r in jaccard_components(odd_documents).collect()}
    assert odd == {(1, False, 1), (2, False, 2), (3, False, 3), (4, True, 4), (5, True, 5), (None, True, None), (7, True, 5), (8, True, 8)}


def test_search_links_a_large_group_once():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 60, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[10:], rng.integers(0, 1 << 60, 5, dtype=np.uint64)])) for _ in range(300)]
    forest = link_forest(sets, 80)
    assert len(forest) == 299 and {b for _, b in forest} | {0} == set(range(300))


def test_repeated_passages_and_their_removal(spark, odd_documents):
    rng = random.Random(5)
    exact, fuzzy = made_up_words(70, 1), made_up_words(120, 2)
    texts, want = {}, {}
    for k in range(30):
        own = made_up_words(100, 1000 + k)
        passage = exact if k < 12 else _edited(fuzzy, 3, rng) if k < 20 else made_up_words(45, 3) if k < 25 else []
        at = rng.randint(0, 100)
        texts[k] = "\n".join([" ".join(own[:at]), " ".join(passage), " ".join(own[at:])])
        if 0 < k < 12 or 12 < k < 20:
            want[k] = (at, at + len(passage))
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in texts.items()], "doc_id long, text string, start int")
    passages = repeated_passages(docs)
    found = {r["doc_id"]: (r["start"], r["end"]) for r in passages.collect()}
    assert found.keys() == want.keys()
    # An edit near the border of a fuzzy passage leaves the few words beyond it out.
    far = {k: max(abs(a - b) for a, b in zip(found[k], want[k])) for k in want}
    assert max(far[k] for k in range(1, 12)) <= 2 and max(far[k] for k in range(13, 20)) <= 10
    left = {r["doc_id"]: r for r in remove_passages(docs, passages).collect()}
    assert all(left[k]["text"] == texts[k] for k in texts if k not in want) and left[3]["start"] == len(texts[3])
    for k in range(1, 12):
        words = texts[k].split()
        assert left[k]["text"].split() == words[:found[k][0]] + words[found[k][1]:]
    assert {r["doc_id"] for r in repeated_passages(odd_documents).collect()} == {7}
    assert repeated_passages(docs.where("false")).count() == 0


def test_chains_stay_in_order_and_break_at_wide_gaps():
    at = np.array([0, 5, 10, 15, 400, 405, 12])
    other = np.array([100, 105, 110, 115, 20, 25, 3])
    assert (0, 23, 100, 123) in chain_matches(at, other) and (400, 413, 20, 33) in chain_matches(at, other)


def test_alignment_bridges_added_words():
    there = np.arange(200)
    here = np.concatenate([[900, 901], there[20:60], [902], there[60:110], [903] * 5])
    assert align(here, there, 18) == [(2, 93, 20, 90)]


def test_documents_that_share_several_passages(spark):
    texts, want = [], set()
    for pair, (passages, gap, other_gap) in enumerate([(2, 30, 30), (2, 40, 90), (3, 29, 29), (3, 35, 60)]):
        shared = [made_up_words(60, 100 * pair + k) for k in range(passages)]
        for copy, between in enumerate((other_gap, gap)):
            words = []
            for k, passage in enumerate(shared):
                words += passage + made_up_words(between, 5000 + 100 * pair + 10 * copy + k)
            texts.append((2 * pair + copy, " ".join(words)))
        want |= {(2 * pair + 1, k * (60 + gap)) for k in range(passages)}
    found = repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    # Two passages with few other words between them may count as one.
    assert {(doc, at) for doc, at in want for r in found
            if r["doc_id"] == doc and r["start"] <= at + 3 and r["end"] >= at + 57} == want
    assert all(r["similarity"] >= 0.8 for r in found)


def test_passages_that_earlier_documents_hold_in_pieces(spark):
    halves, sentences = made_up_words(60, 1), made_up_words(200, 2)
    own = [made_up_words(60, 100 + k) for k in range(40)]
    texts = [own[0] + halves[:30] + own[1], own[2] + halves[30:] + own[3]]
    texts += [own[4 + k] + sentences[20 * k:20 * k + 20] + own[15 + k] for k in range(10)]
    first = len(texts)
    texts += [own[30] + halves, own[31] + sentences]
    # More pieces stand between the two documents that hold the passages whole.
    texts += [halves[:30] + own[32], halves[30:] + own[33], *(sentences[20 * k:20 * k + 20] + own[25 + k] for k in range(5))]
    last = len(texts)
    texts += [halves + own[34], sentences + own[35]]
    found = repeated_passages(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")).collect()
    got = {(r["doc_id"], r["other_id"]): (r["start"], r["end"]) for r in found}
    assert got.keys() == {(last, first), (last + 1, first + 1)}
    assert got[last, first][0] <= 2 and 58 <= got[last, first][1] <= 63
    assert got[last + 1, first + 1][0] <= 2 and 198 <= got[last + 1, first + 1][1] <= 203


def test_a_short_passage_beside_a_long_one_is_found():
    there = np.arange(700)
    here = np.concatenate([there[:500], np.arange(900, 930), there[600:660]])
    assert align(here, there, 0) == [(0, 500, 0, 500), (530, 590, 600, 60)]


def test_neighbours_within_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 64))
    vectors[::3] = vectors[0] + 0.003 * rng.normal(size=(1000, 64))
    found = nearest_neighbours(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>"),
                               F.col("vec_id") % 30 == 0).toPandas()
    exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, rows in found.groupby("query_id"):
        near = exact @ exact[query]
        near[query] = -2
        hits += len(set(rows.vec_id) & set(np.argsort(-near)[:5]))
    assert hits >= 0.9 * 5 * 100, hits


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:140] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] + [1.0] * 15), (2150, [None] + [1.0] * 15), (None, [1.0] * 16)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).toPandas()
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query, rows in found.groupby("query_id"):
        near = np.round(exact @ exact[query], 12)
        near[query] = -2
        best = np.lexsort((np.arange(1500), -near))[:5]
        rows = rows.sort_values("rank")
        hits += len(set(rows.vec_id) & set(best))
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(rows.score, near[rows.vec_id], atol=1e-9)
    assert set(found.query_id) == set(range(0, 1500, 50)) and hits >= 0.95 * 5 * 30
    assert found[found.query_id == 100].sort_values("rank").vec_id.tolist() == [50, 101, 102, 103, 104]


def test_long_near_copies_are_aligned_in_order_and_fast():
    rng = np.random.default_rng(1)
    words = rng.zipf(1.3, 20_000).clip(0, 2000).astype(np.uint32)
    changed = np.insert(words, np.arange(0, len(words), 40), rng.integers(0, 2000, 500).astype(np.uint32))
    started = time.monotonic()
    turned = passages._turned(words, changed)
    assert time.monotonic() - started < 10
    found = turned >= 0
    assert found.mean() > 0.95
    assert (words[found] == changed[turned[found]]).all() and (np.diff(turned[found]) > 0).all()
