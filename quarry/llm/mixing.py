"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the words in proportion to its weight, but is never repeated
more than a maximum number of times (epochs). What a clamped source cannot take is shared
again among the others in proportion to their weights, until no target is above its cap.
Documents are then repeated a whole number of times, and a seeded part of them once more,
so that the words taken from a source come near its target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import comparable, read_table, set_aside, word_count
from quarry.operators.joins import broadcast_if_small, join_null_safe
from quarry.session import checkpoint_dir

#: Seeded slots per source and size class; whole slots are taken or left.
SLOTS = 256
#: Selection rows (source, size class) sent to all executors at most; above, Spark shuffles.
BROADCAST_ROWS = 200_000


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating, for sources in code point order, null last.

    Positions come from sorted ranges plus the row counts of earlier ranges, so that any
    number of sources can be ordered without gathering them in one task.
    """
    checkpoint_dir(sources.sparkSession)
    order = F.col("source").asc_nulls_last()
    ranged = (sources.select("source").distinct().repartitionByRange(order)
              .sortWithinPartitions(order)
              .select("source", F.spark_partition_id().alias("part"),
                      F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
              .checkpoint())
    counts = {r["part"]: r["count"] for r in ranged.groupBy("part").count().collect()}
    before, offsets = 0, []
    for part in sorted(counts):
        offsets += [F.lit(part), F.lit(before)]
        before += counts[part]
    if not offsets:
        return ranged.select("source", F.lit(1.0).alias("weight"))
    place = F.col("place") + F.create_map(*offsets)[F.col("part")]
    return ranged.select("source", (place % cycle + 1).cast("double").alias("weight"))


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target``: words for each row (source, source_size, weight); they sum to all words.

    Every round clamps the sources that their share would overfill and raises the level for
    the others. Only two sums per round reach the driver.
    """
    size, cap = F.col("source_size").cast("double"), F.col("source_size") * float(max_epochs)
    total = sources.agg(F.sum(size)).first()[0] or 0.0
    level = 0.0
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        clamped, weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)),
                                      F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not weight or (total - clamped) / weight <= level:
            break
        level = (total - clamped) / weight
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def choose_slots(slots: pd.DataFrame) -> pd.DataFrame:
    """For one source, the last slot of each size class that gets one more repetition.

    Classes go from long to short documents; what one class takes above or below its part is
    settled by the next, so the sum misses its goal by about one short document.
    """
    first = slots.iloc[0]
    left = float(slots["words"].sum())
    epochs = first["target"] / left if left else 0.0
    whole = int(epochs + 1e-9)
    want = max(first["target"] - whole * left, 0.0)
    made = []
    for size_class, part in sorted(slots.groupby("size_class"), key=lambda x: -x[0]):
        part = part.sort_values("slot")
        reached = np.concatenate([[0.0], part["words"].cumsum().to_numpy(float)])
        goal = want * reached[-1] / left if left else 0.0
        best = int(np.argmin(np.abs(reached - goal)))
        made.append((size_class, int(part["slot"].iloc[best - 1]) if best else -1))
        want, left = want - reached[best], left - reached[-1]
    out = pd.DataFrame(made, columns=["size_class", "last_slot"])
    return out.assign(source=first["source"], source_size=int(slots["words"].sum()),
                      target=float(first["target"]), whole=whole)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3.0,
                seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents (text, source).

    ``copies`` is how often the mix repeats the document: 0 to ``max_epochs`` times.
    ``weights`` has one positive ``weight`` per ``source``; without it, ``cyclic_weights``.
    A null text has no words and a null source is a source of its own. Documents with the same
    text are chosen one by one; only rows that are equal in all columns share one decision.
    Columns of ``docs`` with the added names are replaced; an empty table gives an empty result. The same rows and seed always give the same mix.
    """
    checkpoint_dir(docs.sparkSession)
    docs, own = set_aside(docs.drop("size", "source_size", "target", "copies"), "source", "text")
    size = word_count(F.col("text"))
    slot = F.pmod(F.xxhash64(F.lit(seed), *comparable(docs)), F.lit(SLOTS)).cast("int")
    sized = (docs.withColumn("size", size).withColumn("__slot", slot)
             .withColumn("__class", F.floor(F.log2(F.col("size") + 1)).cast("int")))
    slots = (sized.groupBy("source", F.col("__class").alias("size_class"), F.col("__slot").alias("slot"))
             .agg(F.sum("size").alias("words")).checkpoint())
    sources = slots.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = cyclic_weights(sources) if weights is None else weights
    sources = join_null_safe(sources, weights.select("source", "weight"), ["source"]).checkpoint()
    targets = fill_targets(sources, max_epochs).select("source", "target")
    chosen = (join_null_safe(slots, targets, ["source"]).groupBy("source")
              .applyInPandas(choose_slots, "size_class int, last_slot int, source string, "
                                           "source_size long, target double, whole int")
              .withColumnRenamed("size_class", "__class").checkpoint())
    mixed = join_null_safe(sized, broadcast_if_small(chosen, BROADCAST_ROWS), ["source", "__class"])
    copies = F.col("whole") + (F.col("__slot") <= F.col("last_slot")).cast("int")
    return (mixed.withColumn("copies", copies)
            .select(*own, "size", "source_size", "target", "copies"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighing 1, 2, 3, repeating."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"), "copies")
