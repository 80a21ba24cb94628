"""SQL text shared by the DuckDB statements that state what some jobs return.

The statements themselves are constants beside each job (``*_SQL`` in
``plans.daily``, ``plans.whole`` and ``plans.export``); they run over views
named after the input tables and serve as independent checks of the Spark
plans. These helpers spell out expressions DuckDB lacks.
"""

from __future__ import annotations

from ..functions.codes import BASE62_ALPHABET

CRLF = "chr(13) || chr(10)"


def crc32_sql(k: str) -> str:
    """CRC-32 (IEEE) of an ASCII string column, bit by bit (DuckDB has no crc32)."""
    return (
        "xor(list_reduce(list_prepend(4294967295::BIGINT, flatten(list_transform(range(length("
        + k
        + ")), lambda i: list_transform(range(8), lambda j: ((ascii("
        + k
        + "[i + 1]) >> j) & 1)::BIGINT)))), lambda c, b: xor(c >> 1, (xor(c, b) & 1) * 3988292384)), 4294967295)"
    )


def base62_sql(x: str, alphabet: str = BASE62_ALPHABET) -> str:
    """Base-62 text of a positive integer column, without leading zero digits."""
    parts = []
    for power in [62**p for p in range(5, 0, -1)]:
        parts.append(
            f"CASE WHEN {x} >= {power} THEN substr('{alphabet}', CAST(({x} // {power}) % 62 AS INTEGER) + 1, 1) ELSE '' END"
        )
    parts.append(f"substr('{alphabet}', CAST({x} % 62 AS INTEGER) + 1, 1)")
    return "(" + " || ".join(parts) + ")"


def setex_sql(key: str, ttl: str, value: str) -> str:
    """The RESP ``SETEX`` frame of three columns, parts joined by CR LF."""
    ttl_text = f"CAST({ttl} AS VARCHAR)"
    parts = ["'*4'", "'$5'", "'setex'"]
    for p in (key, ttl_text, value):
        parts += [f"'$' || CAST(strlen({p}) AS VARCHAR)", p]
    return f"concat_ws({CRLF}, " + ", ".join(parts) + ")"


def command_columns_sql() -> str:
    """Select list turning ``key, ttl, value`` into the rendered command columns."""
    return (
        f"key, CAST(ttl AS BIGINT) AS ttl, value, CAST({crc32_sql('key')} % 10 AS INTEGER) AS partition_id, "
        f"{setex_sql('key', 'ttl', 'value')} AS kv"
    )


VALID_TAG_TOKENS_SQL = """
    SELECT uid, updtime, day_id, token,
           CASE WHEN regexp_matches(token, '^[+-]?[0-9]+(\\.[0-9]*)?$')
                 AND TRY_CAST(regexp_extract(token, '^[+-]?[0-9]+') AS HUGEINT) BETWEEN 1 AND 2147483647
                THEN CAST(TRY_CAST(regexp_extract(token, '^[+-]?[0-9]+') AS HUGEINT) AS INTEGER) END AS tag
    FROM (SELECT uid, updtime, day_id, unnest(string_split(tags, ',')) AS token
          FROM pc_tags WHERE uid <> '' AND tags <> '')
"""
