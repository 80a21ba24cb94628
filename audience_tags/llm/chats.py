"""Chat formatting from every speaker's perspective.

A dialogue of several parties trains one model for each of them: the speaker's
own turns become the assistant's, all others are named users, and the mask says
which characters the model should learn to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
END = "<|end|>\n"
# Turn numbers in one rendered part; a longer dialogue gives several.
PART_TURNS = 256


def _render(turns: Column, speaker: Column) -> Column:
    """``text`` and ``mask`` of sorted turns as ``speaker`` sees them."""

    def step(acc: Column, turn: Column) -> Column:
        own = turn["role"] == speaker
        head = (
            F.when(own, F.lit("<|assistant|>\n"))
            .when(turn["role"] == SYSTEM, F.lit("<|system|>\n"))
            .otherwise(F.concat(F.lit("<|user|>"), turn["role"], F.lit("\n")))
        )
        start = acc["at"] + F.length(head)
        end = start + F.length(turn["text"]) + len(END) - 1
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("at"),
            F.concat(acc["parts"], F.array(F.concat(head, turn["text"], F.lit(END)))).alias("parts"),
            F.when(own, F.concat(acc["mask"], span)).otherwise(acc["mask"]).alias("mask"),
        )

    start = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<string>").alias("parts"),
        F.array().cast("array<struct<start:int,end:int>>").alias("mask"),
    )
    return F.aggregate(
        turns, start, step, lambda acc: F.struct(F.array_join(acc["parts"], "").alias("text"), acc["mask"].alias("mask"))
    )


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Each dialogue once for each speaker: ``conv_id, speaker, part, text, mask``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. The
    role names the speaker; ``system`` turns are instructions, not a speaker, so
    a dialogue of nothing else has no perspective. ``mask`` lists the spans to
    learn, as code points with an exclusive end: the speaker's texts with their
    end marks. ``part`` counts stretches of ``PART_TURNS`` turn numbers, so that
    no row grows without bound.

    A null role reads as ``unnamed``, a null text as empty, a null turn comes
    first. Turns with one number, repeated rows among them, are all rendered,
    ordered by role and text. A turn without ``conv_id`` is a dialogue of its
    own. A text can't forge a mark: its ``<|`` is written ``< |``. An empty
    table gives an empty one.
    """
    clean = turns.select(
        "conv_id",
        F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("lone"),
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).alias("part"),
        F.col("turn").cast("long").alias("turn"),
        F.replace(F.coalesce("role", F.lit("unnamed")), F.lit("<|"), F.lit("< |")).alias("role"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    )
    key = ["conv_id", "lone"]
    parts = clean.groupBy(*key, "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    lone = F.filter(F.array(F.get("turns", F.lit(0))["role"]), lambda r: r != SYSTEM)
    alone = parts.where("conv_id is null").withColumn("speaker", F.explode(lone)).drop("lone")
    speakers = clean.where((F.col("role") != SYSTEM) & F.col("conv_id").isNotNull()).select("conv_id", F.col("role").alias("speaker")).distinct()
    shared = parts.drop("lone").join(speakers, "conv_id")
    seen = _render(F.col("turns"), F.col("speaker")).alias("seen")
    return shared.unionByName(alone).select("conv_id", "speaker", "part", seen).select("conv_id", "speaker", "part", "seen.*")
