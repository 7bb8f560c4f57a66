"""Rule-based quality filter, compiled from a table of thresholds into one projection."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewise.llm.shared import WHITE_SPACE


class Rule(NamedTuple):
    """A document fails unless least <= measure <= most; None leaves a side open."""
    measure: str
    least: float | None
    most: float | None


#: Frequent words of some languages; running text holds several.
STOP_WORDS = ("the of and to in is that for with was are by be as it on der die das und mit von den ist im auf für "
              "le la les de des et en du un une que est dans par pour el los las y con del por se su al").split()

BASE_RULES = (Rule("n_words", 50, None), Rule("repeat_share", None, 0.5))
RULES = (
    Rule("mean_word_length", 2, 15),
    Rule("symbols_per_word", None, 0.3),
    Rule("stop_words", 2, None),
    Rule("repeated_line_share", None, 0.5),
    Rule("bullet_line_share", None, 0.9),
    Rule("ellipsis_line_share", None, 0.3),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words inside windows of consecutive words that occur twice or more.

    Sorting the hashed windows brings equal ones together; the sorted places of
    those that repeat then add the words that they cover anew.
    """
    shifted = lambda w: [F.slice(w, k + 1, F.greatest(F.lit(0), F.size(w) - (window - 1))) for k in range(window)]
    hashed = lambda w: F.sort_array(F.transform(
        F.arrays_zip(*[x.alias(f"w{k}") for k, x in enumerate(shifted(w))]),
        lambda x, place: F.struct(F.xxhash64(x).alias("hash"), place.alias("place"))))
    again = lambda all_: F.sort_array(F.transform(F.filter(all_, lambda x, k: (
        F.coalesce(F.get(all_, k - 1)["hash"] == x["hash"], F.lit(False))
        | F.coalesce(F.get(all_, k + 1)["hash"] == x["hash"], F.lit(False)))), lambda x: x["place"]))
    start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
    covered = lambda places: F.aggregate(places, start, lambda s, p: F.struct(
        p.alias("last"), (s["n"] + F.least(F.lit(window), p - s["last"])).alias("n")))["n"]
    return _let(words, lambda w: _let(hashed(w), lambda all_: covered(again(all_))))


def repeated_short_words(words: Column, longest: int = 4) -> Column:
    """How often a short word comes again: the stop words of any language do, whether listed or not."""
    short = F.filter(words, lambda w: F.char_length(w) <= longest)
    return _let(short, lambda s: F.size(s) - F.size(F.array_distinct(s)))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measures that rules name, over the whole text; a null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    chars = F.char_length(text)
    bare = lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    return (
        docs.select(
            "doc_id", F.array_remove(F.split(spaced, " "), "").alias("words"),
            F.filter(F.split(text, "\n"), lambda line: bare(line) != "").alias("lines"),
            F.char_length(F.replace(spaced, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
            (chars - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"))
        .select(
            "doc_id", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
            (F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))) + repeated_short_words(F.col("words")))
            .alias("stop_words"),
            F.size(F.filter("lines", lambda line: bare(line).rlike(r"^[-*•]"))).alias("bullets"),
            F.size(F.filter("lines", lambda line: bare(line).rlike(r"(\.\.\.|…)$"))).alias("ellipses"))
        .withColumns({
            "repeat_share": share(F.col("n_repeat_words"), F.col("n_words")),
            "mean_word_length": share(F.col("word_chars"), F.col("n_words")),
            "symbols_per_word": share(F.col("n_symbols"), F.col("n_words")),
            "repeated_line_share": share(F.col("n_dup_lines"), F.col("n_lines")),
            "bullet_line_share": share(F.col("bullets"), F.col("n_lines")),
            "ellipsis_line_share": share(F.col("ellipses"), F.col("n_lines"))})
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition for a table of rules."""
    found = F.lit(True)
    for name, least, most in rules:
        if least is not None:
            found &= F.col(name) >= least
        if most is not None:
            found &= F.col(name) <= most
    return found


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """All measures of each row of ``docs`` with base_failed and kept, which needs both tables to pass."""
    return measure(docs).withColumn("base_failed", ~passes(base)).withColumn("kept", ~F.col("base_failed") & passes(rules))
