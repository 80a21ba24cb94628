"""What users search for, read from the addresses of the pages they open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .near_misses import plain_form


def decoded_term(term: Column) -> Column:
    """A value of a URL's query as text: ``+`` is a space, and ``%`` with two hex digits a byte
    of UTF-8. If one of these is broken, only ``+`` is turned.

    Decoding puts U+FFFD in place of bytes that are no UTF-8, which shows when there are more
    of them than the term itself holds.
    """
    decoded = F.try_url_decode(term)
    broken = term.rlike("%(?![0-9A-Fa-f]{2})")
    whole = F.regexp_count(decoded, F.lit("\ufffd")) == F.regexp_count(term, F.lit("\ufffd|(?i:%EF%BF%BD)"))
    return F.when(~broken & whole, decoded).otherwise(F.replace(term, F.lit("+"), F.lit(" ")))


def query_values(url: Column, name: str) -> Column:
    """All values of the parameter ``name`` in a URL's query, still encoded."""
    query = F.regexp_extract(url, r"\A[^#?]*\?([^#]*)", 1)
    parts = F.filter(F.split(query, "&"), lambda part: F.startswith(part, F.lit(f"{name}=")))
    return F.transform(parts, lambda part: F.substr(part, F.lit(len(name) + 2)))


def search_terms(events: DataFrame, dictionary: DataFrame, name: str = "q") -> DataFrame:
    """The searched terms: ``term, events, users, sites, tags``.

    ``events`` has ``uid, sid, url``, ``dictionary`` one row ``key, tags`` for each key. Terms
    are compared in their plain form, so case and spacing don't matter; ``tags`` counts the
    dictionary's tags for that form, 0 where it has none yet.

    Events are counted by their terms, user and site first, so that each of these is brought
    to its plain form once. An event that holds a term twice counts once.
    """
    terms = F.array_distinct(F.transform(query_values(F.col("url"), name), decoded_term)).alias("terms")
    key = ["terms", "uid", "sid"]
    counted = events.select(terms, "uid", "sid").where(F.size("terms") > 0).groupBy(*key).agg(F.count("*").alias("n"))
    formed = counted.select(*key, "n", F.explode("terms").alias("term")).withColumn("term", plain_form(F.col("term")))
    once = formed.where("term <> ''").groupBy(*key, "term").agg(F.first("n").alias("n"))
    found = once.groupBy("term").agg(
        F.sum("n").alias("events"), F.count_distinct("uid").alias("users"), F.count_distinct("sid").alias("sites")
    )
    tagged = dictionary.select(plain_form(F.col("key")).alias("term"), F.explode("tags").alias("tag"))
    tags = tagged.groupBy("term").agg(F.count_distinct("tag").alias("tags"))
    return found.join(tags, "term", "left").select("term", "events", "users", "sites", F.coalesce("tags", F.lit(0)).cast("bigint").alias("tags"))
