"""Heuristic quality rules over whole texts, compiled from one table into built-in Spark functions.

Each rule bounds one measure of a text.  ``measures`` computes them in the JVM without user
functions, and ``verdict`` turns the rule table into one boolean expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not this are at from or have an they which you "
    "le la les de des du et un une que qui dans pour par sur pas au en est "
    "der die das und den von zu mit sich auf für ist im dem nicht ein eine als auch "
    "el los las del se por con no una su para al lo como y"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high``; a missing bound does not count."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None

    def passed(self) -> Column:
        ok = F.lit(True)
        if self.low is not None:
            ok = ok & (F.col(self.measure) >= self.low)
        if self.high is not None:
            ok = ok & (F.col(self.measure) <= self.high)
        return ok


# What every text must pass: enough words, and not mostly repeated phrases.
BASE_RULES = (
    Rule("long enough", "n_words", low=50),
    Rule("few repeated phrases", "repeat_share", high=0.5),
)
# Running text has short words, few symbols, some function words and lines that differ.
RULES = (
    *BASE_RULES,
    Rule("words of usual length", "mean_word_chars", low=2, high=20),
    Rule("few symbols", "symbol_share", high=0.1),
    Rule("some function words", "stop_share", low=0.05),
    Rule("few repeated lines", "dup_line_share", high=0.5),
)


def measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every text; a null text counts as empty, and rows and columns stay as they are.

    Added columns: ``n_words``, ``word_chars`` (their code points), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier line), ``n_repeat_words``
    (words in 3-word windows that occur twice or more in the text), ``n_stop_words`` and the
    shares the rules use.  Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, WHITE_SPACE), lambda word: word != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = df.withColumns({"_words": words, "_lines": lines})
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)))
    counted = split.withColumns({
        "_windows": windows,
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda word: F.lower(word).isin(STOP_WORDS))).cast("long"),
    }).drop("_words", "_lines")
    all_differ = F.size(F.array_distinct("_windows")) == F.size("_windows")
    repeated = counted.withColumn("n_repeat_words", F.when(all_differ, F.lit(0)).otherwise(covered_words("_windows")).cast("long"))
    return repeated.drop("_windows").withColumns({
        "repeat_share": share("n_repeat_words", "n_words"),
        "mean_word_chars": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "stop_share": share("n_stop_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
    })


def share(part: str, whole: str) -> Column:
    """``part / whole``, and 0 where there is no whole."""
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def covered_words(windows: str) -> Column:
    """Words under any window whose hash occurs more than once.

    Sorting the windows by hash puts equal ones side by side; the places of those with an equal
    neighbour are then read in order, each adding the words that the one before does not cover.
    """
    placed = F.array_sort(F.transform(windows, lambda hashed, i: F.struct(hashed.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.array(placed), F.lit(0),
        lambda _, ordered: F.aggregate(
            F.array_sort(F.transform(
                F.filter(ordered, lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"])),
                lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda done, i: F.struct((done["n"] + F.least(F.lit(WINDOW), i - done["last"])).alias("n"), i.alias("last")),
            lambda done: done["n"]))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression: true where the measures pass every rule."""
    passed = F.lit(True)
    for rule in rules:
        passed = passed & rule.passed()
    return passed


def judge(df: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every row; null and empty texts fail for want of words."""
    return measures(df, text).withColumns({"base_failed": ~verdict(BASE_RULES), "kept": verdict(rules)})


def good_texts(df: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows that pass every rule, with their columns as they are.

    The row number keeps Spark from moving the filter below the measures, where it would work out
    every measure again for each rule.
    """
    judged = judge(df.select(F.struct("*").alias("_all"), F.col(text).alias("_text")), rules, "_text")
    numbered = judged.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where(F.col("kept") & (F.col("_row") >= 0)).select("_all.*")
