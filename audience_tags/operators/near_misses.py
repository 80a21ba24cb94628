"""Page titles that miss a dictionary key only by case, spacing or Unicode form."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def plain_form(text: Column) -> Column:
    """``text`` in composed form (NFC), then lower case, without white space at its ends
    and with one space for each inner run of it. Spark has no function for NFC, so this
    one runs in Python, a batch of texts at a time."""
    spaces = f"[{WHITE_SPACE}]+"

    @F.pandas_udf("string")
    def composed(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower().str.replace(spaces, " ", regex=True).str.strip(" ")

    return composed(text)


def dictionary_near_misses(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Titles that equal no key but are near one: ``title, keys, events, users``.

    ``events`` has ``uid, title``, ``dictionary`` one row for each ``key``. Events are
    counted by title first, so each distinct title is brought to its plain form once.
    Texts of only white space are near nothing.
    """
    counted = events.groupBy("title", "uid").agg(F.count("*").alias("events"))
    titles = counted.groupBy("title").agg(F.sum("events").alias("events"), F.count("*").alias("users"))
    keys = dictionary.select("key").distinct()
    missed = titles.join(keys, F.col("title") == F.col("key"), "left_anti").withColumn("form", plain_form(F.col("title")))
    near = keys.withColumn("form", plain_form(F.col("key"))).where("form <> ''").groupBy("form").agg(F.array_sort(F.collect_set("key")).alias("keys"))
    return missed.join(near, "form").select("title", "keys", "events", "users")
