"""Reports on the traffic of the event log: returning users, robots and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import traffic as T
from ..operators.event_store import distinct_events, utc_day
from ..operators.events import EVENT_FIELDS, extract_event_fields
from ..operators.search_terms import search_terms
from . import inputs


def _fields(*names: str) -> dict[str, tuple[str, str]]:
    return {name: EVENT_FIELDS[name] for name in names}


def user_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each site, and for all together, how many of the users first seen on a day come
    back on later days. Events count under the UTC day they happened."""
    events = extract_event_fields(inputs.event_log(spark, tables_dir), _fields("uid", "sid", "server_time"))
    return T.user_retention(events.select("sid", "uid", utc_day(F.col("server_time")).alias("event_day")))


def invalid_traffic_report(spark: SparkSession, tables_dir: str, span: int = 60) -> DataFrame:
    """Each user's fastest clicking and longest day, so that robots can be kept out of
    profiles. Events logged twice count once."""
    return T.click_rates(distinct_events(inputs.event_log(spark, tables_dir), _fields("uid", "server_time")), span)


def search_term_report(spark: SparkSession, tables_dir: str, name: str = "q") -> DataFrame:
    """What users search for on the sites, and how many dictionary tags each term has."""
    events = extract_event_fields(inputs.event_log(spark, tables_dir), _fields("uid", "sid", "url"))
    return search_terms(events, inputs.dictionary(spark, tables_dir), name)
