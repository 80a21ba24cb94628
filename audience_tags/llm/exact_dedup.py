"""Exact deduplication by merging sorted runs of digests in a tree.

Each partition of the input reduces its texts to a run: one row per distinct
digest with the best identifier and a count. Runs then meet in rounds, several
at a time, until one is left; each merge keeps one row per digest, so the data
shrinks on the way up and no task ever sees all copies of a text. The way back
is as even: winners go to the runs first, and from each run to its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.files import scratch_root
from .text import text_of

# Runs merged into one in each round: 2**RADIX_BITS.
RADIX_BITS = 5


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its identifier, a place that tells equal rows
    apart, the run it belongs to, and the text's digest and length."""
    text = text_of(text_col)
    return docs.select(
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("place"),
        F.spark_partition_id().alias("run"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
    )


def _best(keep: str, row: Column) -> Column:
    return F.max(row) if keep == "largest" else F.min(row)


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Which document stays for each: ``id, keep_id, group_size, kept, digest``.

    One row per input row, dropped ones too. Texts are copies if their SHA-256
    digests and their lengths agree; a null text counts as empty, so null and
    empty texts form one group. The row with the ``'smallest'`` or
    ``'largest'`` identifier stays. Rows without an identifier stay only in a
    group that has none; of repeated rows exactly one stays. An empty table
    gives an empty one, and other columns are ignored.

    Digests are kept by ``checkpoint`` in the session's checkpoint folder, as
    the run and place of a row must not change when a lost task runs again.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', got {keep!r}")
    scratch_root(docs.sparkSession)
    rows = _digests(docs, id_col, text_col).checkpoint()
    text_key = ["digest", "n_bytes"]
    # Missing identifiers order last for either choice.
    missing = F.col("id").isNull() if keep == "smallest" else F.col("id").isNotNull()
    rank = F.struct(missing.alias("missing"), "id", "place")
    runs = rows.groupBy("run", *text_key).agg(_best(keep, rank).alias("best"), F.count("*").alias("copies"))
    merged, last_run = runs, rows.rdd.getNumPartitions() - 1
    while True:
        merged = (
            merged.withColumn("run", F.shiftright("run", RADIX_BITS))
            .groupBy("run", *text_key)
            .agg(_best(keep, F.col("best")).alias("best"), F.sum("copies").alias("copies"))
        )
        last_run >>= RADIX_BITS
        if last_run <= 0:
            break
    winners = runs.select("run", *text_key).join(merged.drop("run"), text_key)
    return rows.join(winners, ["run", *text_key]).select(
        "id",
        F.col("best.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("place") == F.col("best.place")).alias("kept"),
        "digest",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The documents that :func:`group_copies` keeps, with all their columns."""
    stays = group_copies(docs, id_col, text_col, keep).where("kept").select("id", "digest")
    found = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.unhex(F.sha2(text_of(text_col), 256)).alias("digest"))
    same = found["id"].eqNullSafe(stays["id"]) & (found["digest"] == stays["digest"])
    return found.join(stays, same, "left_semi").dropDuplicates(["id", "digest"]).select("doc.*")
