"""Personal data in texts: patterns propose spans, validators confirm them, and
context words nearby adjust their score. Built-in expressions only.

A pattern's matches and the gaps between them give the places of all matches by
adding lengths. Possessive quantifiers keep matching linear on long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import let, text_of

LOCAL = "[A-Za-z0-9._%+-]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Characters before and after a span in which context words count.
NEARBY = 40
# Neighbouring matches that context may reach across: none has fewer than 5 characters.
ACROSS = NEARBY // 5 + 1


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """14 to 19 digits that pass the Luhn check."""
    return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))


def _is_account(value: Column) -> Column:
    """An international account number whose remainder modulo 97 is 1: its first
    four characters go to the end, and letters count as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


@dataclass(frozen=True)
class Kind:
    """``score`` is that of a confirmed span; a context word nearby adds 0.3."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    context: str
    score: float
    base: bool = True


# A match may start where a run starts or where the match before it ended; starting
# later in a run that failed would fail again.
KINDS = (
    Kind(
        "email",
        rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True),
        "mail|contact|write",
        0.7,
    ),
    Kind(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda v: v.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}\z"),
        "ip|host|server|address",
        0.5,
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, "card|visa|credit|karte|carte|tarjeta", 0.7),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: F.length(_digits(v)).between(10, 15),
        "phone|telephone|telefon|call|mobile|tel|fax",
        0.6,
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _is_account,
        "iban|account|bank|konto|compte|cuenta",
        0.7,
        base=False,
    ),
)


def _running_sums(numbers: Column) -> Column:
    """The sum of each number and all before it. Each step adds the sums twice as far
    back as the step before did, so a long array takes few steps."""

    def add(sums: Column, step: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(sums, lambda s, i: s + F.coalesce(F.get(sums, i - back), F.lit(0)))

    return F.aggregate(F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))) - 1), numbers, add)


def _has_context(words: str, found: Column, gaps: Column, i: Column) -> Column:
    """Whether one of ``words``, or its plural, stands whole near match ``i``. Other
    matches count as text."""

    def text(first: Column, last: Column, piece: Callable[[Column], Column]) -> Column:
        return F.array_join(F.flatten(F.transform(F.sequence(first, last), piece)), "")

    before = text(i - ACROSS, i, lambda j: F.array(F.get(found, j - 1), F.get(gaps, j)))
    after = text(i + 1, i + 1 + ACROSS, lambda j: F.array(F.get(gaps, j), F.get(found, j)))
    # One more character on each side tells whether the outermost word is whole.
    reach = F.lit(NEARBY + 1)
    near = F.concat(F.right(F.concat(F.lit(" "), before), reach), F.lit(" "), F.left(F.concat(after, F.lit(" ")), reach))
    return F.lower(near).rlike(rf"[^\p{{L}}\p{{N}}](?:{words})(?:e?s)?[^\p{{L}}\p{{N}}]")


def _spans(text: Column, number: int, kind: Kind) -> Column:
    """Confirmed spans of one kind: ``start, number, end, kind, base, score``."""

    def place(found: Column, gaps: Column) -> Column:
        def span(ends: Column, i: Column) -> Column:
            score = F.when(_has_context(kind.context, found, gaps, i), kind.score + 0.3).otherwise(kind.score)
            return F.struct(
                (F.get(ends, i) - F.length(F.get(found, i))).alias("start"), F.lit(number).alias("number"), F.get(ends, i).alias("end"),
                F.lit(kind.name).alias("kind"), F.lit(kind.base).alias("base"), score.cast("double").alias("score"),
            )

        confirmed = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: kind.confirm(F.get(found, i)))
        sizes = F.transform(found, lambda f, i: F.length(F.get(gaps, i)) + F.length(f))
        return let(let(sizes, _running_sums), lambda ends: F.transform(confirmed, lambda i: span(ends, i)))

    none = F.array().cast("array<struct<start:int,number:int,end:int,kind:string,base:boolean,score:double>>")
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return let(
        matches,
        lambda found: F.when(F.size(found) > 0, let(F.split(text, kind.pattern, -1), lambda gaps: place(found, gaps))).otherwise(none),
    )


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: the confirmed spans of each text in order, as
    an array of ``start, number, end, kind, base, score``. Places count code
    points from 0 and ``end`` is exclusive; ``number`` is the kind's place in
    ``KINDS``, by which spans with one start are ordered.

    Matches of one kind don't overlap; those of different kinds may. A null or
    empty text has no spans. Repeated rows get equal spans, an empty table gives
    an empty one, and a column named ``personal_data`` is replaced.
    """
    text = text_of(text_col)
    spans = F.array_sort(F.concat(*[_spans(text, n, kind) for n, kind in enumerate(KINDS)]))
    return docs.withColumn("personal_data", spans)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
