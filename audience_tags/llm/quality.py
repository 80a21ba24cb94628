"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression on the text, so a document is judged
where it is read: no shuffle, no Python, no second pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import let, text_of, words_of

SYMBOLS = "[#*$%&|<>]"
WINDOW = 3
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")

# Frequent function words by language.
STOP_WORDS = {
    "en": ("the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "it", "for", "was", "on", "are", "a"),
    "de": ("der", "die", "das", "und", "ist", "nicht", "mit", "ein", "eine", "zu", "von", "den"),
    "fr": ("le", "la", "les", "et", "des", "est", "un", "une", "que", "pour", "dans", "du", "de"),
    "es": ("el", "los", "las", "y", "en", "es", "por", "con", "para", "del", "una"),
}
ALL_STOP_WORDS = sorted({word for words in STOP_WORDS.values() for word in words})


@dataclass(frozen=True)
class Rule:
    """A document breaks the rule if ``part`` for each 100 of ``whole`` is below
    ``low`` or above ``high``. With nothing to divide by, it doesn't. A rule with
    ``languages`` judges only documents in one of them."""

    name: str
    part: str
    whole: str
    low: float | None = None
    high: float | None = None
    languages: tuple[str, ...] | None = None


RULES = (
    Rule("word_length", "word_chars", "n_words", low=200, high=1500),
    Rule("symbols", "n_symbols", "n_words", high=10),
    Rule("stop_words", "n_stop_words", "n_words", low=2, languages=tuple(STOP_WORDS)),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=50),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Most texts repeat no window, which the count of distinct hashes tells.
    For the others the hashes are sorted with their places, so equal ones
    become neighbours and the cost stays near linear for very long texts.
    """

    def repeated_at(w: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(w, k)["h"] == x["h"], F.lit(False))
        found = F.filter(w, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(acc: Column, i: Column) -> Column:
        n = acc["n"] + i + WINDOW - F.greatest(i, acc["end"])
        return F.struct(n.alias("n"), (i + WINDOW).alias("end"))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        total = F.aggregate(let(placed, repeated_at), start, covered, lambda acc: acc["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total)

    places = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) > WINDOW, let(hashes, count)).otherwise(0)


def _measures(text: Column) -> Column:
    def measure(words: Column, lines: Column) -> Column:
        n_lines = F.size(lines).cast("long")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*ALL_STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words_of(text), lambda words: let(lines, lambda found: measure(words, found)))


def _breaks(rule: Rule, measures: Column, language: Column) -> Column:
    value = F.try_divide(100 * measures[rule.part], measures[rule.whole])
    low = value < rule.low if rule.low is not None else F.lit(False)
    high = value > rule.high if rule.high is not None else F.lit(False)
    judged = language.isin(*rule.languages) if rule.languages is not None else F.lit(True)
    return F.coalesce((low | high) & judged, F.lit(False))


def judge_quality(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """``docs`` with a struct column ``quality``: the measures and the verdict.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an
    earlier one), ``n_repeat_words``, ``n_stop_words``, ``base_failed`` (too
    short, or too many repeated words), ``broken`` (names of the rules that
    the text breaks) and ``kept`` (neither).

    ``lang_col`` holds language codes such as ``en`` or ``en-GB``. Where it is null or
    missing, or the language has no list of stop words, their share isn't judged.

    A null or empty text has no words and fails the base check. Repeated rows
    are judged alike, an empty table gives an empty one, and other columns
    stay as they are, except that a column named ``quality`` is replaced.
    """

    known = F.col(lang_col).cast("string") if lang_col in docs.columns else F.lit(None).cast("string")
    language = F.lower(F.substring_index(known, "-", 1))

    def verdict(m: Column) -> Column:
        base_failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
        broken = F.array_compact(F.array(*[F.when(_breaks(r, m, language), F.lit(r.name)) for r in rules], F.lit(None).cast("string")))
        return F.struct(
            *[m[n].alias(n) for n in MEASURES],
            base_failed.alias("base_failed"),
            broken.alias("broken"),
            (~base_failed & (F.size(broken) == 0)).alias("kept"),
        )

    return docs.withColumn("quality", let(_measures(text_of(text_col)), verdict))
