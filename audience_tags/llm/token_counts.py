"""Token totals for every context limit, from an exact histogram of lengths.

Documents are counted by their encoded length once. Sums over the histogram
then answer what any limit keeps, without reading a text again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .skew import fixed
from .text import text_of
from .workers import share_package

# How the byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of Unicode. The pattern tries a run of it at every length, so long runs are
# taken out first.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = 10_000
# Lengths summed in one task.
PART = 4096


def count_tokens(text: str, encoding) -> int:
    """How many tokens a text has. Of a run of white space, the last character belongs
    to what follows and the others are one piece."""
    if len(text) < LONG_RUN:
        return len(encoding.encode_ordinary(text))
    total, carried = 0, ""
    parts = re.split(rf"(?<![{WHITE}])([{WHITE}]{{{LONG_RUN},}}+)", text)
    for k, part in enumerate(parts):
        if k % 2:
            carried = part[-1] if parts[k + 1] else ""
            total += len(encoding._encode_single_piece(part[: len(part) - len(carried)]))
        else:
            total += len(encoding.encode_ordinary(carried + part))
    return total


def token_lengths(docs: DataFrame, ranks_file: str, text_col: str = "text") -> DataFrame:
    """``n_tokens`` of each text under the vocabulary of a ``.tiktoken`` rank file.
    A null text is empty and has no tokens. Repeated rows count alike, an empty table
    gives an empty one, and other columns are left out."""
    share_package(docs.sparkSession)
    lines = Path(ranks_file).read_bytes().splitlines()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            counts = [count_tokens(text.as_py(), encoding) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], names=["n_tokens"])

    return docs.select(text_of(text_col).alias("text")).mapInArrow(count, "n_tokens long")


def context_limits(lengths: DataFrame) -> DataFrame:
    """What each context limit means, one row for each length that occurs:

    ``n_tokens`` (the limit), ``n_docs`` of just this length, ``docs_longer``,
    ``quantile`` (share of documents that fit), ``tokens_fitting`` (tokens of
    the documents that fit) and ``tokens_truncated`` (tokens left when every
    document is cut at the limit). A limit between two rows keeps the documents
    of the lower one. Empty input gives no rows.

    The histogram is kept, so that texts are encoded once. Its lengths are summed in parts, which are then shifted by the parts around them.
    """
    histogram = fixed(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    histogram = histogram.withColumn("part", F.floor(F.col("n_tokens") / PART)).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    parts = histogram.groupBy("part").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    shifts = parts.select(
        "part",
        F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("tokens_before"),
    )
    own = Window.partitionBy("part").orderBy("n_tokens")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    above = own.rowsBetween(1, Window.unboundedFollowing)
    longer = F.col("docs_after") + F.coalesce(F.sum("n_docs").over(above), F.lit(0))
    fitting = F.col("docs_before") + F.sum("n_docs").over(so_far)
    tokens = F.col("tokens_before") + F.sum("tokens").over(so_far)
    return histogram.join(shifts, "part").select(
        "n_tokens",
        "n_docs",
        longer.alias("docs_longer"),
        (fitting / (fitting + longer)).alias("quantile"),
        tokens.alias("tokens_fitting"),
        (tokens + F.col("n_tokens") * longer).alias("tokens_truncated"),
    )
