"""The text operators applied to the tables of a folder.

Each function takes the session and the folder that holds ``documents.parquet``
and its companions, works on the whole table, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bpe import decode_ids, encode_texts
from .chats import rotate_perspectives
from .exact_dedup import group_copies
from .line_dedup import remove_recurring_lines
from .mixing import mix_sources
from .near_dedup import group_near_copies
from .passage_dedup import remove_repeated_passages
from .personal_data import find_personal_data, written
from .quality import judge_quality
from .token_counts import context_limits, token_lengths
from .toxicity import fit_toxicity, score_toxicity


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measures, whether it fails the base check, and whether it is kept."""
    q = F.col("quality")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken"]
    return judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")).select(
        "doc_id", *[q[n].alias(n) for n in names]
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the copy with the largest doc_id that stays for its group."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return group_copies(docs, keep="largest").select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    coded = decode_ids(coded.drop("text"), path)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the smallest doc_id that links of similar shingle sets reach."""
    found = group_near_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


# One source holds over a third of the documents and gets a quarter of the mix;
# the others share the rest evenly.
MIX = {"src0": 24} | {f"src{n}": 4 for n in range(1, 20)}


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's slot and position in a mix that follows the target weights."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), MIX)
    return mixed.select("doc.doc_id", "doc.source", "stream", "slot", "position")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of each document's e-mail addresses, IP addresses, card
    and phone numbers, and of the account numbers found besides."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    counts = [
        F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    base = F.sha2(written(F.filter(spans, lambda s: s["base"])), 256).alias("base_sha256")
    scores = F.transform(spans, lambda s: s["score"]).alias("scores")
    return found.select("doc_id", *counts, base, written(spans).alias("spans"), scores)


def token_limits(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Documents and tokens that each context limit keeps, one row for each length.

    The vocabulary defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return context_limits(token_lengths(read_table(spark, tables_dir, "documents"), path))


def rotated_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation rendered once for each of its speakers."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to repeated passages, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines each document loses because their template recurs across documents,
    and a digest of the rest."""
    found = remove_recurring_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_dropped = F.size("dropped").cast("long").alias("n_dropped")
    return found.select(F.col("id").alias("doc_id"), "n_lines", n_dropped, "dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score. A fifth of all documents is held out: their labels
    are never read, so they can measure the scores."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs.join(labels, "doc_id"))).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
