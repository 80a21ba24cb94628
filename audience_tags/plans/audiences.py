"""Reports on audiences, from the tags of all stored profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audiences as A
from ..sources.files import computed_once
from . import inputs
from .whole import merged_tag_ids


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users each two audiences share, so that a campaign doesn't pay twice for them."""
    return A.audience_overlap(computed_once(merged_tag_ids(spark, tables_dir)))


def lookalike_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users outside each private audience, scored by how closely their tags resemble its members'."""
    audiences = inputs.rule_table(spark, tables_dir).select(F.col("rule_id").alias("audience")).distinct()
    return A.lookalikes(merged_tag_ids(spark, tables_dir), audiences)
