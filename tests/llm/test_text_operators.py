"""Jaccard join, decontamination, sharding and mixing against brute force."""

from __future__ import annotations

import pickle
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

from made import SCHEMA, documents, prose
from pyspark.sql import functions as F

from custos.llm.decontaminate import PassageSet, drop_contaminated, find_passages
from custos.llm.jaccard_join import keep_one_of_each_group, similar_documents
from custos.llm.mixing import mixed_documents, words_taken
from custos.llm.sharding import assign_shards, shard_starts


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def grams(text):
    w = words(text)
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_components_equal_brute_force(docs):
    sets = {r[0]: grams(r[1]) for r in documents()}
    component = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    found = similar_documents(docs).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(k, len(s), component[k]) for k, s in sets.items()}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k in sets if component[k] == k}


def test_passages_equal_brute_force(spark, docs):
    items = [("x", prose(60, 100)[:150]), ("y", "ONE two"), ("y", "ONE two"), ("z", None), (None, prose(3000, 1)[500:700]), ("w", "!!")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = {}
    for doc_id, text, *_ in documents():
        w, hit, ids = words(text, pattern), set(), set()
        for item_id, item in items:
            i = words(item, pattern)
            n = min(10, len(i))
            for k in range(len(w) - n + 1 if n else 0):
                if any(w[k : k + n] == i[j : j + n] for j in range(len(i) - n + 1)):
                    hit |= set(range(k, k + n))
                    ids |= {item_id} - {None}
        expected[doc_id] = (len(w), len(hit), sorted(ids))
    for slice_bytes in (10**6, 300):
        found = find_passages(docs, benchmark, slice_bytes).collect()
        assert len(found) == docs.count()
        assert {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in found} == expected
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, v in expected.items() if not v[1]}
    assert find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_a_passage_set_takes_a_few_times_its_texts():
    items = [(str(k), prose(400, k)) for k in range(2000)]
    size = sum(len(text) for _, text in items)
    assert len(pickle.dumps(PassageSet(items))) < 6 * size
    tracemalloc.start()
    known = PassageSet(items)
    assert tracemalloc.get_traced_memory()[0] < 6 * size
    tracemalloc.stop()
    assert known.scan(items[7][1].upper().encode())["item_ids"] == ["7"]


def fits(sizes, shards, capacity):
    used, load = 1, 0
    for s in sizes:
        used, load = (used, load + s) if load + s <= capacity else (used + 1, s)
    return used <= shards


def test_shards_have_the_smallest_possible_capacity(spark):
    for sizes in ([5, 1, 9, 2, 2, 7, 3, 30, 1, 1], [4] * 17, [1, 2]):
        frame = spark.createDataFrame(list(enumerate(sizes, 1)), "id int, bytes bigint")
        starts = shard_starts(frame, 4)
        loads = [sum(s for k, s in enumerate(sizes, 1) if a <= k < b) for a, b in zip(starts, [*starts[1:], 99], strict=True)]
        best = next(c for c in range(max(sizes), sum(sizes) + 1) if fits(sizes, 4, c))
        assert len(starts) <= 4 and sum(loads) == sum(sizes) and max(loads) <= best


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark, docs):
    rows = assign_shards(docs, 5).collect()
    assert len(rows) == docs.count()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len((r.text or "").encode()) + 8 and r.text_crc32 == zlib.crc32((r.text or "").encode())
        slots[r.shard].append(r.slot)
        shards[r.text or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(5))
    assert all(len(s) == 1 for s in shards.values())
    assert assign_shards(spark.createDataFrame([], SCHEMA), 5).count() == 0


def test_mix_reaches_the_targets(spark, docs):
    rows = words_taken(docs).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((k, len(words(t))) for k, t, *_ in documents())
    assert Counter(map(tuple, words_taken(docs).collect())) == Counter(map(tuple, rows))
    source = {r[0]: r[2] for r in documents()}
    total, taken = sum(r["size"] for r in rows), Counter()
    sizes = {source[r.doc_id]: r.source_size for r in rows}
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    wanted = {"a": 5, "b": 2, "c": 1, None: 5}
    full: set = set()
    while True:
        left = 1.5 * total - sum(2 * sizes[s] for s in full)
        weight = sum(w for s, w in wanted.items() if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * w / weight for s, w in wanted.items()}
        above = {s for s in wanted if target[s] > 2 * sizes[s]}
        if not above:
            break
        full |= above
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert all(abs(r.target - target[source[r.doc_id]]) < 1e-6 for r in rows)
    mixed = mixed_documents(docs.dropDuplicates(["doc_id"]))
    assert mixed.columns == docs.columns
    assert mixed.where(F.col("text").isNull()).count() == 0
    assert words_taken(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mix_holds_whole_documents(spark, docs):
    sizes = {"a": 1000, "b": 100, "c": 1000, "d": 1000}  # the share of c is 450 words
    texts = {s: prose(n, n + k) for k, (s, n) in enumerate(sizes.items())}
    single = spark.createDataFrame([(k, t, s) for k, (s, t) in enumerate(texts.items())], "doc_id int, text string, source string")
    mixed = Counter((r.source, r.text) for r in mixed_documents(single).collect())
    assert mixed == {(s, t): 1 if s == "c" else 2 for s, t in texts.items()}
    whole = {r[0]: r[1] for r in documents()}
    unique = docs.dropDuplicates(["doc_id"])
    found = mixed_documents(unique).collect()
    assert found and all(r.text == whole[r.doc_id] for r in found)
    words_of, target, longest = Counter(), {}, Counter()
    source = {r[0]: r[2] for r in documents()}
    for r in found:
        words_of[r.source] += len(words(r.text))
    for r in words_taken(unique).collect():
        target[source[r.doc_id]] = r.target
        longest[source[r.doc_id]] = max(longest[source[r.doc_id]], r["size"])
    assert all(abs(words_of[s] - t) <= longest[s] for s, t in target.items())
