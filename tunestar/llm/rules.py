"""Quality rules for documents: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text. All measures and verdicts are expressions
of the same projection, so a table is judged in one pass, without a shuffle and
without user functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.texts import bind, words

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "the be to of and that have with for is in it on as was are this by from or at "
    "le la les de des du et un une que qui en est pour dans par sur au avec "
    "der die das und von zu den mit ist ein eine dem sich des nicht auf als auch "
    "el los las del y que una por con para su se al es no como"
).split()

#: (name, measure, least, most); a bound of None is open.
RULES = (
    ("word_length", "mean_word_length", 2.0, 14.0),
    ("symbols", "symbol_ratio", None, 0.1),
    ("stop_words", "stop_words", 2.0, None),
    ("repeated_lines", "repeated_line_ratio", None, 0.3),
)


def repeated_words(word_list: Column, window: int = 3) -> Column:
    """Number of words inside runs of `window` words that occur twice or more in the list."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(rows: Column) -> Column:
            return F.filter(rows, lambda x, j: x["h"].eqNullSafe(F.get(rows, j - 1)["h"]) | x["h"].eqNullSafe(F.get(rows, j + 1)["h"]))

        total = F.aggregate(
            F.sort_array(F.transform(bind(placed, twice), lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
            lambda seen, i: F.struct((seen["n"] + F.least(F.lit(window), i - seen["last"])).alias("n"), i.alias("last")),
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(total["n"])

    def of(w: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])
        )
        return F.when(F.size(w) < window, F.lit(0)).otherwise(bind(runs, covered))

    return of(word_list)


def measures(text: Column) -> Column:
    """Struct of the counts and ratios that rules are made of; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"),
            F.size(F.array_intersect(w, F.array(*[F.lit(s) for s in STOP_WORDS]))).alias("stop_words"),
        )

    repeats = bind(lines, lambda all_: F.struct(F.size(all_).alias("n"), (F.size(all_) - F.size(F.array_distinct(all_))).alias("again")))
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    return F.struct(bind(words(text), of_words).alias("w"), repeats.alias("lines"), symbols.cast("bigint").alias("n_symbols"))


def verdicts(rules: Sequence[tuple] = RULES) -> Column:
    """Names of the rules that a row of measures breaks."""

    def broken(measure: str, least: float | None, most: float | None) -> Column:
        low = F.col(measure) < least if least is not None else F.lit(False)
        return low | (F.col(measure) > most if most is not None else F.lit(False))

    return F.array_compact(F.array(*[F.when(broken(m, low, high), F.lit(name)) for name, m, low, high in rules]))


def judged(
    documents: DataFrame, rules: Sequence[tuple] = RULES, min_words: int = 50, most_repeated: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, counts, base_failed, kept, broken_rules) for every row.

    A text with fewer than `min_words` words, or with more than the share
    `most_repeated` of its words in repeated runs of three, fails before any rule.
    NULL texts count as empty and fail. Repeated rows are judged alike; other
    columns are not read.
    """
    m = documents.select(F.col(id_col).alias("id"), measures(F.col(text_col)).alias("m"))
    counts = m.select(
        "id", "m.w.*", "m.n_symbols", F.col("m.lines.again").cast("bigint").alias("n_dup_lines"),
        F.try_divide("m.w.word_chars", "m.w.n_words").alias("mean_word_length"),
        F.try_divide("m.n_symbols", "m.w.word_chars").alias("symbol_ratio"),
        F.try_divide("m.lines.again", "m.lines.n").alias("repeated_line_ratio"),
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return counts.withColumns({"base_failed": failed, "broken_rules": verdicts(rules)}).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules",
    )
