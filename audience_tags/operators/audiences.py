"""Audiences compared by their users: how far they overlap, and who resembles them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.files import computed_once
from .tagging import broadcast_small_ones

# A user's ids are paired in blocks of at most this many.
BLOCK = 256


def id_pairs(sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``id_a, id_b`` for each two different ids of a row of ``uid, ids``, smaller first.
    ``ids`` are distinct.

    A set larger than a block is cut into blocks, whose pairs go to different tasks, so
    that no task gets all pairs of a very large set.
    """
    size = F.size("ids")
    small = sets.where(size <= block).select(F.col("ids").alias("left"), F.col("ids").alias("right"))
    starts = F.sequence(F.lit(1), size, F.lit(block))
    blocks = sets.where(size > block).select("uid", F.posexplode(F.transform(starts, lambda s: F.slice("ids", s, block))).alias("i", "left"))
    others = blocks.select("uid", F.col("i").alias("j"), F.col("left").alias("right"))
    large = blocks.join(others, "uid").repartition("uid", "i", "j").select("left", "right")
    pairs = small.unionByName(large).select(F.explode("left").alias("id_a"), "right")
    return pairs.select("id_a", F.explode("right").alias("id_b")).where("id_a < id_b")


def audience_overlap(sets: DataFrame) -> DataFrame:
    """How many users each two audiences share: ``id_a, id_b, users_a, users_b, shared,
    jaccard``. ``sets`` has one row ``uid, ids`` for each user. Audiences without a
    common user give no row. Pairs are counted in each task before they shuffle."""
    shared = id_pairs(sets).groupBy("id_a", "id_b").agg(F.count("*").alias("shared"))
    users = sets.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("users"))
    for side in ("a", "b"):
        shared = shared.join(users.toDF(f"id_{side}", f"users_{side}"), f"id_{side}")
    either = F.col("users_a") + F.col("users_b") - F.col("shared")
    return shared.select("id_a", "id_b", "users_a", "users_b", "shared", (F.col("shared") / either).alias("jaccard"))


def lookalikes(sets: DataFrame, audiences: DataFrame) -> DataFrame:
    """Users outside each audience by their likeness to its members: ``audience, uid,
    shared_tags, score``.

    ``sets`` has one row ``uid, ids`` for each user, ``audiences`` the distinct ids
    ``audience``; a user who has the id is a member. An audience is the vector of the
    shares of its members who have each other tag, a user the vector of their tags, and
    the score is the cosine of the two. Users who share no tag with it give no row.
    """
    tags = computed_once(sets.select("uid", F.size("ids").alias("n"), F.explode("ids").alias("tag")))
    (known,) = broadcast_small_ones([audiences])
    members = tags.join(known, F.col("tag") == F.col("audience")).select("uid", "audience")
    counts = tags.join(members, "uid").groupBy("audience", "tag").agg(F.count("*").alias("users"))
    # The audience's own id counts all its members. It marks members below, and has no share.
    own = F.col("tag") == F.col("audience")
    counts = computed_once(counts)
    sizes = counts.where(own).select("audience", F.col("users").alias("members"))
    shares = counts.join(sizes, "audience").select("audience", "tag", F.when(~own, F.col("users") / F.col("members")).alias("share"))
    lengths = shares.groupBy("audience").agg(F.sqrt(F.sum(F.col("share") * F.col("share"))).alias("length"))
    (shares,) = broadcast_small_ones([computed_once(shares.join(lengths, "audience"))])
    scored = tags.join(shares, "tag").groupBy("uid", "audience").agg(
        F.count("share").alias("shared_tags"),
        (F.sum("share") / F.max("length") / F.sqrt(F.max("n"))).alias("score"),
        F.count_if(F.col("share").isNull()).alias("member"),
    )
    return scored.where("member = 0").select("audience", "uid", "shared_tags", F.least("score", F.lit(1.0)).alias("score"))
