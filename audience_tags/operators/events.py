"""Turning raw event-log lines into typed events.

Each line is parsed once into a variant (see ``with_strict_json``); every field
is then read by its JSON type from that variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import (
    integer_value,
    json_path,
    json_string_or_null,
    string_value,
    variant_fields,
    with_strict_json,
)

# Output column -> (path in the event object, JSON type read there).
EVENT_FIELDS: dict[str, tuple[str, str]] = {
    "version": ("version", "string"),
    "type": ("type", "integer"),
    "uid": ("uid", "string"),
    "is_new": ("isNew", "integer"),
    "sid": ("sid", "string"),
    "session_id": ("sessionid", "string"),
    "server_time": ("serverTime", "integer"),
    "url": ("url", "string"),
    "user_agent": ("userAgent", "string"),
    "ip": ("ip", "string"),
    "tid": ("others.tid", "string"),
    "ms": ("others.ms", "string"),
    "ref": ("others.ref", "string"),
    "title": ("others.title", "string"),
    "bfs": ("others.bfs", "string"),
}


def _typed(value: Column, kind: str) -> Column:
    if kind == "string":
        return string_value(value)
    if kind == "integer":
        return integer_value(value)
    raise ValueError(f"unknown field type {kind!r}")


def parse_event_lines(log: DataFrame) -> DataFrame:
    """``day_id, line, event``: non-empty lines with their parsed event object.

    ``event`` is NULL for a line that is not exactly one JSON object without
    repeated keys. Empty lines are left out here.
    """
    non_empty = log.where(F.length("line") > 0)
    return with_strict_json(non_empty, "line", "event", "day_id")


def extract_event_fields(
    log: DataFrame, fields: dict[str, tuple[str, str]] | None = None, keep: tuple[str, ...] = ("day_id",)
) -> DataFrame:
    """Typed events of a log: one row per valid line, ``keep`` (of ``day_id`` and
    ``line``) then ``fields``.

    Strings default to ``''`` when the value at the path is not a JSON string;
    integers are NULL unless the value is a JSON integer within 64 bits.
    Paths have one or two keys. All top-level keys are read by one cast of the
    event, and all keys under one parent by one more cast, each in its own
    projection; columns a later step does not use are pruned.
    """
    fields = EVENT_FIELDS if fields is None else fields
    paths = {name: path.split(".") for name, (path, _) in fields.items()}
    if any(len(p) > 2 for p in paths.values()):
        raise ValueError("event field paths have one or two keys")
    top = list(dict.fromkeys(p[0] for p in paths.values()))
    parents = list(dict.fromkeys(p[0] for p in paths.values() if len(p) == 2))
    events = parse_event_lines(log).where(F.col("event").isNotNull())
    level1 = events.select(*keep, variant_fields(F.col("event"), top).alias("_top"))
    level2 = level1.select(
        *keep,
        "_top",
        *[
            variant_fields(F.col("_top")[parent], list(dict.fromkeys(p[1] for p in paths.values() if len(p) == 2 and p[0] == parent))).alias(f"_sub{i}")
            for i, parent in enumerate(parents)
        ],
    )

    def value(path: list[str]) -> Column:
        if len(path) == 1:
            return F.col("_top")[path[0]]
        return F.col(f"_sub{parents.index(path[0])}")[path[1]]

    return level2.select(
        *keep, *[_typed(value(paths[name]), kind).alias(name) for name, (_, kind) in fields.items()]
    )


def bad_event_lines(log: DataFrame) -> DataFrame:
    """Non-empty lines that are not one valid event object, copied unchanged."""
    return parse_event_lines(log).where(F.col("event").isNull()).select("day_id", "line")


def events_with_string_field(log: DataFrame, path: str = "uid") -> DataFrame:
    """Valid event lines holding a JSON string (``''`` included) at ``path``."""
    parsed = parse_event_lines(log).where(F.col("event").isNotNull())
    return parsed.where(json_string_or_null(F.col("event"), json_path(path)).isNotNull()).select(
        "day_id", "line"
    )


def explode_json_array(events: DataFrame, column: str, path: str, element_type: str = "string", name: str = "value") -> DataFrame:
    """One row per element of the JSON array at ``path`` of the variant
    ``column`` (for example the parsed ``event``), as ``element_type``.

    Elements of another JSON type are NULL (a string array read as bigint
    gives NULLs); a missing or non-array value gives no row.
    """
    items = F.try_variant_get(F.col(column), json_path(path), "array<variant>")
    element = F.col(name)
    if element_type == "string":
        typed = F.when(F.schema_of_variant(element) == "STRING", F.try_variant_get(element, "$", "string"))
    elif element_type == "bigint":
        typed = F.when(F.schema_of_variant(element) == "BIGINT", F.try_variant_get(element, "$", "bigint"))
    else:
        typed = F.try_variant_get(element, "$", element_type)
    keep = [c for c in events.columns if c != name]
    return events.select(*keep, F.explode(items).alias(name)).withColumn(name, typed)
