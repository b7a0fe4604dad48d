"""Phrase mining against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from custos.llm.phrases import PLACES, _frequent_hashes, top_phrases

SCHEMA = "doc_id bigint, lang string, text string, phrase string, words string"


def expected(rows, min_count, top):
    count, total = Counter(), Counter()
    for _, lang, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", *words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    frequent = {p: n for p, n in count.items() if n >= min_count}
    inside = {(p[0], *p[k : k + n]) for p, c in frequent.items() for n in range(2, len(p) - 1) for k in range(1, len(p) - n + 1) if count[(p[0], *p[k : k + n])] <= c}
    found = defaultdict(list)
    for (lang, *words), a in frequent.items():
        if len(words) > 1 and (lang, *words) not in inside:
            cuts = [(count[(lang, *words[:k])], count[(lang, *words[k:])]) for k in range(1, len(words))]
            scores = [1000 * a * total[lang] // (x * y) for x, y in cuts]
            best = scores.index(min(scores))
            found[lang].append((-scores[best], -a, " ".join(words).encode(), *cuts[best]))
    return {(lang, k, p.decode(), -a, x, y, total[lang], -s) for lang, rows in found.items() for k, (s, a, p, x, y) in enumerate(sorted(rows)[:top], 1)}


def test_phrases_equal_a_count_of_all(spark):
    draw = random.Random(8)
    rows = []
    for k in range(90):  # made-up texts over few words, with signs that part them
        words = draw.choices(["new", "York", "city", "é", "the", "x\0", "'", "ab"], [5, 5, 3, 2, 9, 1, 1, 4], k=40)
        rows.append((k, ["en", "de", None][k % 3], "".join(w + draw.choice([" ", "  ", "\t", " ", ", ", ".", "\r\n"]) for w in words), "clash", "clash"))
    rows += [(None, "en", "only here " * 30, None, None), (100, "en", None, None, None), (101, "fr", "", None, None), (102, "fr", " ... ", None, None), rows[0], rows[0]]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {tuple(r) for r in top_phrases(frame, min_count=12, top=40).collect()}
    assert found == expected(rows, 12, 40) and len(found) > 60
    assert top_phrases(frame.limit(0)).count() == 0
    assert top_phrases(frame, min_count=10**6).count() == 0


def test_rare_phrases_are_left_out_before_they_are_counted_by_their_words(spark):
    texts = [f"often again once{k} twice{k // 2}" for k in range(600)]  # made-up words of known frequency
    frame = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(3)
    every = np.full(PLACES // 64, 2**64 - 1, np.uint64)
    found = lambda least: int(np.bitwise_count(_frequent_hashes(frame, least, range(1, 3), every, None)).sum())
    assert found(2) == 3 + 300  # often, again, both together, and the words that occur twice
    assert found(600) == 3
