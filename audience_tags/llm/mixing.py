"""Mixing sources to target weights by proportionate-fair scheduling.

The documents of a source form blocks. Block ``k`` of a source with weight
``w`` out of ``W`` may come no earlier than slot ``k*W/w`` and must come before
slot ``(k+1)*W/w``; taking the earliest deadline among the blocks that may come
keeps each source within one block of its target after any number of slots.
With whole weights this repeats after ``W`` slots, so one short cycle is laid
out in advance and Spark places every block by arithmetic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OTHER = "other"
# Slots in one cycle at most, which bounds the literal table in the plan.
LONGEST_CYCLE = 10_000
# Parts of a source that are numbered side by side.
PARTS = 4096


def fair_cycle(weights: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of each source in one cycle of ``sum(weights)`` slots."""
    total = sum(weights.values())
    if not all(isinstance(w, int) and w > 0 for w in weights.values()) or not 0 < total <= LONGEST_CYCLE:
        raise ValueError(f"weights must be positive integers with a sum of at most {LONGEST_CYCLE}")
    slots: dict[str, list[int]] = {source: [] for source in weights}
    for slot in range(total):
        released = [s for s, w in weights.items() if len(slots[s]) < w and len(slots[s]) * total // w <= slot]
        earliest = min(released, key=lambda s: -(-(len(slots[s]) + 1) * total // weights[s]))
        slots[earliest].append(slot)
    return slots


def _numbered(docs: DataFrame, stream: Column) -> DataFrame:
    """``stream`` and ``number``, from 0 within each stream, in an order that mixes
    its documents. Parts of a stream are numbered on their own and then shifted
    by the rows before them, so a large source is no single task."""
    # Maps can't be hashed, but their text can.
    hashed = [F.to_json(F.struct(f"`{c}`")) if "map<" in t else F.col(f"`{c}`") for c, t in docs.dtypes]
    rows = docs.select(F.struct("*").alias("doc"), stream.alias("stream"), F.xxhash64(*hashed).alias("h"))
    rows = rows.withColumn("part", F.pmod("h", F.lit(PARTS)))
    sizes = rows.groupBy("stream", "part").count()
    before = Window.partitionBy("stream").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("stream", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("stream", "part").orderBy("h")
    placed = rows.withColumn("place", F.row_number().over(within) - 1)
    return placed.join(shifts, ["stream", "part"]).select("doc", "stream", (F.col("shift") + F.col("place")).alias("number"))


def mix_sources(docs: DataFrame, weights: Mapping[str, int], source_col: str = "source", block_rows: int = 16) -> DataFrame:
    """Every document with its place in the mix: ``doc`` (struct of all columns),
    ``stream``, ``slot`` and ``position``. Ordered by ``position``, the blocks of
    ``block_rows`` documents follow the weights, with less than one block of
    deviation for each source at any slot.

    Sources without a weight, and documents without a source, share the stream
    ``other``, whose weight is that of ``'other'`` or else 1. No row is dropped
    or repeated: when a source has no more blocks, its slots stay empty and the
    others go on. Positions are unique and grow, with gaps where a last block is
    short or a source has ended. Repeated rows get a place each. An empty table
    gives an empty one.
    """
    weights = {OTHER: 1, **weights}
    cycle = fair_cycle(weights)
    total = sum(weights.values())
    named = F.col(source_col).isin(*[s for s in weights if s != OTHER])
    stream = F.when(named, F.col(source_col)).otherwise(F.lit(OTHER))
    slots = F.create_map(*[x for s, places in cycle.items() for x in (F.lit(s), F.array(*map(F.lit, places)))])
    block = F.floor(F.col("number") / block_rows)
    own = slots[F.col("stream")]
    rows = _numbered(docs, stream).withColumn("block", block)
    slot = F.floor(F.col("block") / F.size(own)) * total + F.get(own, (F.col("block") % F.size(own)).cast("int"))
    placed = rows.withColumn("slot", slot)
    return placed.select("doc", "stream", "slot", (F.col("slot") * block_rows + F.col("number") % block_rows).alias("position"))
