"""A training corpus in five stages: quality rules, exact deduplication, near
deduplication, mixing of sources, and BPE encoding.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept. ``run`` writes each result as Parquet in the
session's shared folder and reads it again, so a lost executor costs one stage.

Documents have ``doc_id``, ``text``, ``lang`` and ``source``. Their other columns, whatever
their names, reach the result unchanged, save for those named ``mix_position``,
``n_tokens`` and ``token_ids``, which the last two stages replace. Repeated rows count as
exact copies, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_tags.llm.bpe import encode_texts
from audience_tags.llm.exact_dedup import drop_copies
from audience_tags.llm.mixing import mix_sources
from audience_tags.llm.near_dedup import drop_near_copies
from audience_tags.llm.quality import judge_quality
from audience_tags.llm.queries import MIX
from audience_tags.sources.files import new_run_dir
from audience_tags.sources.tables import read_table


# Each document's place in the mix.
PLACE = "mix_position"


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that no quality rule rejects."""
    whole = docs.select(F.struct("*").alias("doc"), "text", "lang")
    return judge_quality(whole).where("quality.kept").select("doc.*")


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, the one with the largest doc_id."""
    return drop_copies(docs, keep="largest")


def near_dedup_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return drop_near_copies(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their ``mix_position`` in a mix that follows the target weights.

    The place is a column because files don't keep the order of rows when read."""
    return mix_sources(docs.drop(PLACE), MIX).select("doc.*", F.col("position").alias(PLACE))


def encoding_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids with their count, in the order of the mix."""
    coded = encode_texts(docs.orderBy(PLACE), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    n_tokens = (F.octet_length("token_ids") / 4).cast("long")
    return coded.drop("text").withColumn("n_tokens", n_tokens)


STAGES = [
    ("quality rules", quality_stage),
    ("exact deduplication", exact_dedup_stage),
    ("near deduplication", near_dedup_stage),
    ("mixing", mixing_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder of tables, ordered by ``mix_position``."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy(PLACE)
