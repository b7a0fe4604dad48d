"""Classifiers on held-out rows and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
from made import prose

from custos.llm.embedding_pairs import near_duplicates
from custos.llm.quality import fit_quality, score_quality
from custos.llm.toxicity import score_toxicity


def test_quality_is_learned_and_covers_whole_texts(spark):
    # Made-up junk: signs after every word.
    rows = [(k, prose(80, k) if k % 2 else prose(80, k).replace(" ", "### "), k % 2) for k in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:200]] + [(900, None)], "doc_id bigint, label int")
    found = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(found) == 302 and all(0 <= s <= 1 for s in found.values())
    assert sum((found[k] > 0.5) == bool(y) for k, _, y in rows[200:]) >= 97
    assert fit_quality(docs, labels.limit(0)).score(b"x" * 3_000_000) == 0.5


def test_quality_is_learned_from_whole_texts(spark):
    # Made-up junk: signs after the words between bytes 600 and 1,700 of a long text.
    texts = [prose(1200, k)[:6000] for k in range(240)]
    rows = [(k, t if k % 2 else t[:600] + t[600:1700].replace(" ", "#") + t[1700:], k % 2) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    network = fit_quality(docs, spark.createDataFrame([(r[0], r[2]) for r in rows[:160]], "doc_id bigint, label int"))
    assert sum((network.score(t.encode()) > 0.5) == bool(y) for _, t, y in rows[160:]) >= 76


def test_toxicity_is_learned(spark):
    # Made-up insults stand for toxic words.
    rows = [(k, prose(60, k) + (" you are a grumbnok, grumbfel" if k % 3 == 0 else " fine"), int(k % 3 == 0)) for k in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:300]], "doc_id bigint, label int")
    found = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(found) == 401 and all(0 <= s <= 1 for s in found.values())
    assert sum((found[k] >= 0.3) == bool(y) for k, _, y in rows[300:]) >= 97
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_toxicity_is_learned_from_few_toxic_labels(spark):
    # Made-up insults stand for toxic words.
    rows = [(k, prose(60, k) + (" you are a grumbnok, grumbfel" if k % 10 == 0 else " fine"), int(k % 10 == 0)) for k in range(160)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:80]], "doc_id bigint, label int")
    found = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert all((found[k] >= 0.3) == bool(y) for k, _, y in rows[80:])
    assert {r.score for r in score_toxicity(docs, labels.where("label = 1")).collect()} == {1.0}


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:30] + 0.1 * draw.standard_normal((30, 16)), base[:20] + 0.2 * draw.standard_normal((20, 16)), base[:5]]).astype(np.float32)
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [None] * 16, 0), (205, [], 0)]
    frame = spark.createDataFrame([*rows, *odd, rows[0]], "vec_id bigint, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.arange(len(unit)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        root = np.minimum(root, np.where(linked, root, 999).min(axis=1))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(frame).collect()}
    assert linked.sum() > 20
    assert found == {k: (int(linked[k].sum()), int(root[k]), bool(root[k] == k)) for k in range(len(unit))} | {r[0]: (0, r[0], True) for r in odd}
