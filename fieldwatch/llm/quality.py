"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in column expression over the row's own text, so the rules run
inside the scan, without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.llm.words import WHITE, let, word_list

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "with",
              "der", "die", "das", "und", "ist", "nicht", "mit", "von",
              "le", "la", "les", "des", "et", "un", "une", "que",
              "el", "los", "las", "de", "en", "y", "con", "por")


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure`` lies between ``low`` and ``high``, both included."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("n_words", 50, None),
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", None, 0.3),
    Rule("stop_words", 1, None),
    Rule("dup_line_share", None, 0.5),
    Rule("capital_share", None, 0.5),
    Rule("repeat_word_share", None, 0.5),
)


def repeated_window_words(words: Column) -> Column:
    """Words inside runs of three that occur at least twice in the list, first ones included."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda s: F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])),
            lambda x: x["i"]))
        # A run covers three words, or fewer if the next repeated run starts inside it.
        return let(F.sort_array(repeated), lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    runs = let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2))))
    return let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measures(text: Column) -> Column:
    """Counts of one text as a struct; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    filled_lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    capitals = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))
    letters = F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", ""))
    return let(word_list(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.translate(text, WHITE, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        let(filled_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(words).cast("bigint").alias("n_repeat_words"),
        let(filled_lines, F.size).cast("bigint").alias("n_lines"),
        F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))).alias("stop_words"),
        capitals.alias("capitals"), letters.alias("letters")))


def ratios(m: Column) -> dict[str, Column]:
    """What the rules look at, from the counts of ``measures``; 0 where there is nothing to divide by."""
    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))

    return {"n_words": m["n_words"], "stop_words": m["stop_words"],
            "mean_word_chars": ratio("word_chars", "n_words"),
            "symbols_per_word": ratio("n_symbols", "n_words"),
            "dup_line_share": ratio("n_dup_lines", "n_lines"),
            "capital_share": ratio("capitals", "letters"),
            "repeat_word_share": ratio("n_repeat_words", "n_words")}


def passes(values: dict[str, Column], rules: tuple[Rule, ...]) -> Column:
    """All rules as one condition."""
    passed = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            passed = passed & (values[rule.measure] >= F.lit(rule.low))
        if rule.high is not None:
            passed = passed & (values[rule.measure] <= F.lit(rule.high))
    return passed


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict for every document of ``docs`` (doc_id, text); other columns are ignored.

    Returns doc_id, the counts of ``measures`` and kept.  A null text counts as empty and fails any rule that
    asks for words.  Repeated rows are judged one by one; an empty table gives no rows.
    """
    measured = docs.select("doc_id", measures(F.col("text")).alias("m"))
    return measured.select("doc_id", "m.*", passes(ratios(F.col("m")), rules).alias("kept"))
