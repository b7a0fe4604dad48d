"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from custos.llm.spelling import count_words, group_variants, letter_runs

WORDS = "word string, n bigint"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    rows = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    words = {}
    for _ in range(120):  # made-up words over few letters, so that many are near each other
        word = "".join(draw.choices("abé", k=draw.choice([6, 6, 7, 8, 11])))
        words[word] = draw.choice([5, 6, 30, 30, 900])
        for _ in range(4):
            k = draw.randrange(len(word) + 1)
            other = word[:k] + draw.choice(["", "a", "ÿ"]) + word[k + draw.randrange(2) :]
            if len(other) >= 6:
                words.setdefault(other, draw.choice([5, 25, 150, 4000]))
    long = "ab" * 11  # words that share most of a long spelling
    words |= {long: 9, long[:-1]: 100, "x" + long[1:]: 9, long + long: 7}
    found = group_variants(spark.createDataFrame(list(words.items()), WORDS)).collect()
    assert len(found) == len(words)
    result = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}
    assert result == expected(words)
    assert any(root not in (form, w) for w, (form, root, *_) in result.items())  # some chains are longer than one step


def test_words_are_runs_of_letters(spark):
    rows = [(1, "Straße ÀÉÎÕÜÿ short Straße9STRAßE"), (2, None), (None, "straße"), (3, ""), (3, "x" * 5000), (3, "x" * 5000)]
    runs = letter_runs(spark.createDataFrame(rows, "doc_id int, text string"))
    counted = count_words(runs.withColumnRenamed("run", "word"), 2).collect()
    assert {(r.word, r.n) for r in counted} == {("straße", 4), ("x" * 5000, 2)}


def test_no_words_give_no_rows(spark):
    assert group_variants(spark.createDataFrame([], WORDS)).count() == 0
    assert group_variants(spark.createDataFrame([("lonely", 5, "clash")], f"{WORDS}, root string")).collect() == [("lonely", None, "lonely", 5, 0, None)]
