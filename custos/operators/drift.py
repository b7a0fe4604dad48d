"""How much the values of a delivered file differ from those of the sender's file before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custos.functions.parsing import parse_rating, parse_review_date
from custos.schema import BATCH_ID, RECEIVED_AT

#: Size of the quantile sketches, for ranks that are off by about 0.2 % at most.
SKETCH_SIZE = 2000
#: Quantiles of each file that are compared.
PLACES = 200
_MISSING = -(2**63)


def delivery_drift(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """``(batch_id, measure, previous_batch_id, distance)`` for every file that follows another of its sender.

    Measures are the ``rating``, the ``length`` of the text and the ``age`` of the review
    at its delivery. ``distance`` is the greatest difference between the two files'
    shares of rows at or below any value; a missing value ranks below all others.
    Files without an entry in ``batches`` count as those of one sender.

    Each file is summed up in one sketch per measure, whatever its size, so rows are
    read once and not sorted. Only the sketches' quantiles are compared, which keeps
    distances within 0.01 of the exact ones.
    """
    age = F.unix_micros(RECEIVED_AT) - F.unix_micros(parse_review_date("review_date"))
    measures = {"rating": parse_rating("review_rating"), "length": F.char_length("review_content"), "age": age}
    ranks = F.array(*[F.lit(k / PLACES) for k in range(1, PLACES + 1)])
    sketch = lambda m: F.kll_sketch_agg_bigint(F.coalesce(m.cast("long"), F.lit(_MISSING)), SKETCH_SIZE)
    quantiles = [F.kll_sketch_get_quantile_bigint(sketch(m), ranks).alias(name) for name, m in measures.items()]
    files = raw.groupBy(BATCH_ID).agg(F.min(RECEIVED_AT).alias("received"), *quantiles).checkpoint()

    by_sender = Window.partitionBy("sender").orderBy("received", BATCH_ID)
    follows = (
        files.select(BATCH_ID, "received").join(batches.select(BATCH_ID, "sender"), BATCH_ID, "left")
        .select(BATCH_ID, F.lag(BATCH_ID).over(by_sender).alias("previous_batch_id")).where("previous_batch_id is not null")
    )
    listed = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("values")) for name in measures]))
    now, before = files.select(BATCH_ID, listed), files.select(F.col(BATCH_ID).alias("previous_batch_id"), listed)
    pairs = follows.join(now, BATCH_ID).join(before.withColumnRenamed("values", "earlier"), ["previous_batch_id", "measure"])

    below = lambda values, x: F.size(F.filter(values, lambda v: v <= x))
    apart = F.transform(F.array_distinct(F.concat("values", "earlier")), lambda x: F.abs(below("values", x) - below("earlier", x)))
    return pairs.select(BATCH_ID, "measure", "previous_batch_id", (F.array_max(apart) / PLACES).alias("distance"))
