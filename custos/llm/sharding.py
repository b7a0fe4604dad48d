"""Sharding by bytes: contiguous shards whose largest is as small as it can be.

Equal texts share a group and are never split. Groups are ordered by a hash of
their text, those that nearly fill a shard first; the smallest capacity at which
they still fit into the wanted number of shards is found by binary search, and
the order is cut within that capacity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custos.llm.packing import packed, row_columns

#: Atomic groups in the order that is cut. More make shards more even; equal texts always share one.
GROUPS = 65_536
#: Parts in which the rows of one group are numbered.
PARTS = 64

# One row: groups, an array of (id, bytes) in order. Bins needed when each holds at most {limit} bytes.
_BINS = """aggregate(groups, named_struct('n', 1, 'load', 0L), (s, g) -> if(s.load + g.bytes <= {limit},
    named_struct('n', s.n, 'load', s.load + g.bytes), named_struct('n', s.n + 1, 'load', g.bytes)), s -> s.n)"""

_CAPACITY = """aggregate(sequence(1, 63), named_struct('low', greatest(largest, ceil(total / {shards})), 'high', largest + ceil(total / {shards})),
    (r, i) -> if(r.low >= r.high, r, if({bins} <= {shards},
        named_struct('low', r.low, 'high', (r.low + r.high) div 2),
        named_struct('low', (r.low + r.high) div 2 + 1, 'high', r.high))), r -> r.low)"""

# Element r: the first group from which on everything fits into r shards.
_LATEST = """aggregate(reverse(groups), named_struct('load', 0L, 'at', 0, 'starts', cast(array() as array<int>)),
    (s, g) -> if(s.load + g.bytes <= capacity,
        named_struct('load', s.load + g.bytes, 'at', g.id, 'starts', s.starts),
        named_struct('load', g.bytes, 'at', g.id, 'starts', array_append(s.starts, s.at))), s -> s.starts)"""

# A shard ends when the next group exceeds the capacity, or when it has its even part of what is left and the rest still fits.
_STARTS = """aggregate(groups, named_struct('load', 0L, 'left', total, 'starts', array(0)),
    (s, g) -> if(size(s.starts) < {shards} and s.load > 0 and (s.load + g.bytes > capacity
            or (s.load + g.bytes / 2) * ({shards} - size(s.starts) + 1) > s.left
                and g.id >= coalesce(try_element_at(latest, {shards} - size(s.starts)), 0)),
        named_struct('load', g.bytes, 'left', s.left - s.load, 'starts', array_append(s.starts, g.id)),
        named_struct('load', s.load + g.bytes, 'left', s.left, 'starts', s.starts)), s -> s.starts)"""


def shard_starts(sizes: DataFrame, shards: int) -> list[int]:
    """First group of each shard, for ``sizes`` with one row ``(id, bytes)`` per atomic group.

    Fewer starts than ``shards`` come back where there are fewer groups.
    """
    return (
        sizes.agg(
            F.array_sort(F.collect_list(F.struct("id", "bytes"))).alias("groups"),
            F.coalesce(F.max("bytes"), F.lit(0)).alias("largest"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("total"),
        )
        .withColumn("capacity", F.expr(_CAPACITY.format(shards=shards, bins=_BINS.format(limit="(r.low + r.high) div 2"))))
        .withColumn("latest", F.expr(_LATEST))
        .select(F.expr(_STARTS.format(shards=shards)).alias("starts"))
        .first()
        .starts
    )


_RESULTS = ("size", "text_crc32", "shard", "slot")


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs`` plus ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``docs`` needs ``doc_id`` and ``text``. ``size`` is the text's UTF-8 bytes plus
    8, ``text_crc32`` its checksum, ``shard`` a number from 0 to ``shards`` - 1 and
    ``slot`` a gapless number within the shard. Shards get near equal bytes, as far
    as equal texts, which stay together, allow. The result depends only on the rows.

    A null text counts as empty. Repeated rows get a slot each. A table with few
    different texts leaves shards empty. Columns of ``docs`` that carry a result's
    name are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    rows = packed(docs, "doc_id", "text").withColumns(
        {
            "size": F.octet_length(text).cast("long") + 8,
            "text_crc32": F.crc32(text.cast("binary")),
            "_group": F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int"),
            "_part": F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"),
        }
    )
    total = Window.partitionBy()
    groups = rows.groupBy("_group").agg(F.sum("size").alias("bytes"))
    large = F.col("bytes") * (2 * shards) > F.sum("bytes").over(total)
    groups = groups.withColumn("large", large).select(
        "_group", "bytes", F.row_number().over(total.orderBy(F.desc("large"), "_group")).alias("id")
    )
    starts = F.array(*[F.lit(s) for s in shard_starts(groups.select("id", "bytes"), shards)])
    groups = groups.select("_group", (F.size(F.filter(starts, lambda s: F.col("id") >= s)) - 1).alias("_shard"))
    before = Window.partitionBy("_shard").orderBy("_group", "_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("_group", "_part").agg(F.count("*").alias("_rows")).join(groups, "_group")
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    )
    within = Window.partitionBy("_group", "_part").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("_number", F.row_number().over(within)).join(parts, ["_group", "_part"])
        .withColumns({"shard": F.col("_shard"), "slot": F.col("_offset") + F.col("_number") - 1})
        .select(*row_columns(docs, _RESULTS), *_RESULTS)
    )
