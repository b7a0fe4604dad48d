"""Near-duplicate embeddings by collision counting.

Similar vectors have close projections on any line. Vectors are projected on many
random lines and sorted on each; a pair collides on a line when one lies in the
window around the other. Pairs with enough collisions are verified by cosine. The
count is set so that a pair just similar enough misses it once in a million.

One more line deals the vectors to tasks. On it, similar vectors are never
further apart than the width of a slab, so only neighbouring slabs are compared,
in blocks of bounded size.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from custos.llm.components import connected_components
from custos.llm.storage import stored
from custos.workspace import new_run_dir

COSINE = 0.98
LINES = 16
#: Half a window, in standard deviations of the difference that a pair of just that cosine has on a line.
WINDOW = 2.5
MISSED = 1e-6
BLOCK = 2_000
_QUERIES = 256
_DISTANCE = sqrt(2 - 2 * COSINE)
_BLOCK_PAIR = ["label", "dims", "slab", "part", "next_slab", "next_part"]


def collisions_needed() -> int:
    """The largest number of collisions that all but one in a million of the least similar pairs reach."""
    p = erf(WINDOW / sqrt(2))
    fewer = lambda n: sum(comb(LINES, k) * p**k * (1 - p) ** (LINES - k) for k in range(n))
    return max(n for n in range(1, LINES + 1) if fewer(n) <= MISSED or n == 1)


def _lines(dims: int) -> np.ndarray:
    """Unit vectors: the one that slabs are cut on, then those that collisions are counted on."""
    lines = np.random.default_rng(dims).standard_normal((LINES + 1, dims))
    return lines / np.linalg.norm(lines, axis=1, keepdims=True)


@F.arrow_udf(IntegerType())
def _slab(embedding: pa.Array) -> pa.Array:
    slabs = []
    for v in embedding:
        x = v.values.to_numpy().astype(np.float64)
        slabs.append(int(np.floor(_lines(len(x))[0] @ x / np.linalg.norm(x) / (_DISTANCE * 1.000001))))
    return pa.array(slabs, pa.int32())


def similar_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the similar pairs between two sets of unit vectors."""
    lines = _lines(a.shape[1])[1:].T
    pa_, pb = a @ lines, b @ lines
    half = min(_DISTANCE, WINDOW * _DISTANCE / sqrt(a.shape[1])) + 1e-9
    order = np.argsort(pb, axis=0)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for first in range(0, len(a), _QUERIES):
        queries = pa_[first : first + _QUERIES]
        counts = np.zeros(len(queries) * len(b), np.uint8)
        for k in range(LINES):
            line = pb[order[:, k], k]
            low = np.searchsorted(line, queries[:, k] - half)
            sizes = np.searchsorted(line, queries[:, k] + half, "right") - low
            before = np.cumsum(sizes) - sizes
            at = np.repeat(low - before, sizes) + np.arange(sizes.sum())
            counts[np.repeat(np.arange(len(queries)) * len(b), sizes) + order[at, k]] += 1
        i, j = np.divmod(np.flatnonzero(counts >= collisions_needed()), len(b))
        for k in range(0, len(i), 100_000):
            x, y = i[k : k + 100_000] + first, j[k : k + 100_000]
            near = np.einsum("ij,ij->i", a[x], b[y]) >= COSINE
            found.append((x[near], y[near]))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Links between the two blocks of a pair: per vector, how many vectors it links with, and its smallest partner by links."""
    side, ids, copies = (rows.column(c).to_numpy() for c in ("side", "vec_id", "copies"))
    x = rows.column("embedding").combine_chunks()
    x = x.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    if key[2:4] == key[4:6]:  # a block against itself
        right = left
        i, j = similar_pairs(x[left], x[left])
        i, j = i[i < j], j[i < j]
    else:
        i, j = similar_pairs(x[left], x[right])
    i, j = left[i], right[j]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = ids.copy()
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        if (new == root).all():
            break
        root = new
    linked = links > 0
    return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "root": root[linked]})


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every different row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors link when their labels and lengths are equal and their cosine is at
    least 0.98 in double precision. ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest id reachable by links and ``kept`` marks the
    vector that has it.

    Vectors that are null, empty, zero or hold null or non-finite numbers link with
    nothing, and so do those without a label or id. Repeated rows count once. Other
    columns are ignored.
    """
    folder = new_run_dir(vectors.sparkSession, "embedding-pairs")
    rows = vectors.select("vec_id", "label", "embedding").distinct()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("vec_id is not null and label is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumns({"slab": _slab("embedding"), "dims": F.size("embedding")}), f"{folder}/classes")

    slabs = classes.groupBy("label", "dims", "slab").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    near = slabs.withColumn("of", F.explode(F.array(F.col("slab") - 1, F.col("slab"), F.col("slab") + 1))).select(
        "label", "dims", F.col("of").alias("slab"), F.col("slab").alias("other"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other_part")
    )
    own = F.struct(F.col("slab").alias("slab"), F.col("part").alias("part"))
    other = F.struct(F.col("other").alias("slab"), F.col("other_part").alias("part"))
    dealt = (
        classes.join(slabs, ["label", "dims", "slab"]).withColumn("part", F.pmod(F.xxhash64("first_id"), "parts").cast("int")).drop("parts")
        .join(near, ["label", "dims", "slab"])
        .select(
            "label", "dims", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"),
            F.when(own <= other, 0).otherwise(1).alias("side"), F.col("first_id").alias("vec_id"), "copies", "embedding",
        )
        .select("label", "dims", F.col("low.slab").alias("slab"), F.col("low.part").alias("part"), F.col("high.slab").alias("next_slab"),
                F.col("high.part").alias("next_part"), "side", "vec_id", "copies", "embedding")
    )
    links = stored(dealt.groupBy(*_BLOCK_PAIR).applyInArrow(_compare, "vec_id bigint, links bigint, root bigint"), f"{folder}/links")
    components = connected_components(links, "vec_id", "root").withColumnRenamed("id", "first_id")
    counts = links.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    found = classes.select("label", "embedding", "first_id", "copies").join(counts, "first_id", "left").join(components, "first_id", "left")
    component = F.coalesce("component_id", "first_id", "vec_id")
    linked = usable.join(found, ["label", "embedding"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), component.alias("component_id")
    )
    alone = rows.where(~F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    every = linked.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return every.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
