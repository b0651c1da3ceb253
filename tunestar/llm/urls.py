"""Verdicts on web addresses by pattern rules.

Most rules have nothing to do with a given address, so none is tried on all of them.
Every rule is filed under one of its literal words, the one that the addresses contain
least often. The words of an address fetch the rules filed under them, and only those
run their regular expressions. The filed rules are part of the projection, so judging
shuffles nothing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = "[a-z0-9]+"
_EDGE = "(?:(?<![A-Za-z0-9])(?=[A-Za-z0-9])|(?<=[A-Za-z0-9])(?![A-Za-z0-9]))"


@dataclass(frozen=True)
class Rule:
    """A pattern and what it says about the addresses it fits.

    `||host/path` fits a host and all its subdomains when the address goes on with
    the path. Any other pattern is looked for anywhere behind the scheme, without regard
    to the case of A-Z; in it `^` is the edge of a word and `*` any characters.
    """

    pattern: str
    verdict: str = "block"

    @property
    def site(self) -> str | None:
        """Host and path of a rule for a site, else None."""
        return self.pattern[2:] if self.pattern.startswith("||") else None

    def regex(self) -> str:
        if self.site is None:
            parts = {"^": _EDGE, "*": ".*"}
            return "(?si)" + "".join(parts.get(c) or _literal(c) for c in self.pattern)
        host, slash, path = self.site.partition("/")
        return f"(?s)^(?:[^/?#]*\\.)?{_literal(host.lower())}(?![^/?#]){_literal(slash + path)}"

    def words(self) -> list[str]:
        """Words that every address has which the pattern fits."""
        text = self.pattern.lower()
        if self.site is not None:
            text = "^" + text[2:] + ("" if "/" in text else "^")
        # A run at the end of a pattern or beside a `*` may be a part of a longer word.
        return [m.group() for m in re.finditer(_WORD, text) if text[m.start() - 1 : m.start()] not in ("", "*")
                and text[m.end() : m.end() + 1] not in ("", "*")]


def _literal(text: str) -> str:
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)


#: Words in an address that mark gambling, pill, adult, spam and advertising sites.
WORD_RULES = [Rule(f"^{words}^") for words in (
    "ads-track", "adult-x", "bet-now", "buy-viagra", "casino", "cheap-meds", "cheap-pills", "click-farm", "free-bets",
    "free-casino", "link-farm", "online-casino", "porn", "slots", "spam", "xxx",
)]


def host_and_path(url: Column) -> tuple[Column, Column, Column]:
    """Host in lower case, path, and the whole address behind the scheme; empty without a `://`."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    behind = F.regexp_extract(rest, "(?s)^[^/?#]*(.*)$", 1)
    return host, F.regexp_extract(behind, "^[^?#]*", 0), F.concat(host, behind)


def _words(address: Column) -> Column:
    return F.regexp_extract_all(F.translate(address, ascii_uppercase, ascii_lowercase), F.lit(_WORD), 0)


def filed(rules: Sequence[Rule], addresses: DataFrame) -> list[tuple[str | None, Rule]]:
    """Every rule with its word that is rarest in the column `address`; None if it has no word.

    Counts cover all addresses, and only words of rules reach the driver.
    """
    wanted = sorted({word for rule in rules for word in rule.words()})
    found = addresses.select(F.explode(_words(F.col("address"))).alias("word")).where(F.col("word").isin(wanted))
    counts = {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [(min(rule.words(), key=lambda w: (counts.get(w, 0), w), default=None), rule) for rule in rules]


def _entry(word: str | None, rule: Rule) -> Column:
    return F.struct(
        F.lit(word).cast("string").alias("word"), F.lit(rule.regex()).alias("regex"),
        F.lit(rule.site is not None).alias("site"), F.lit(len(rule.pattern)).alias("length"),
        F.lit(rule.site or rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"),
    )


def judged(
    pages: DataFrame, rules: Sequence[Rule] = tuple(WORD_RULES), otherwise: str = "allow",
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """(id, host, path, rule, pattern, verdict) for every row.

    A rule for a site goes before any other pattern, and of several that fit the longest
    decides (of equally long ones the last in the alphabet). `rule` or `pattern` names it;
    both are NULL where no rule fits and the verdict is `otherwise`. A NULL address and one
    without `://` have an empty host and path. Repeated rows are judged alike, an empty table
    gives no rows, and columns other than the two named aren't read. The rules become part
    of the plan.
    """
    host, path, address = host_and_path(F.coalesce(F.col(url_col), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), address.alias("address"))
    entries = [(word, _entry(word, rule)) for word, rule in filed(rules, rows)]
    nothing = F.filter(F.array(_entry(None, Rule("^"))), lambda rule: F.lit(False))
    always = F.array(*[e for word, e in entries if word is None]) if any(w is None for w, _ in entries) else nothing
    by_word: dict[str, list[Column]] = {}
    for word, entry in entries:
        if word is not None:
            by_word.setdefault(word, []).append(entry)
    # A list of drawers, found by the hash of a word, takes the same time however many rules there are.
    drawers: list[list[Column]] = [[] for _ in range(2 * len(by_word) + 1)]
    spark = pages.sparkSession
    places = spark.createDataFrame([(w,) for w in by_word], "word string").select("word", _drawer(F.col("word"), len(drawers)))
    for word, place in places.collect():
        drawers[place] += by_word[word]
    cabinet = F.array(*[F.array(*drawer) if drawer else nothing for drawer in drawers])

    def fetched(word: Column) -> Column:
        return F.filter(F.get(cabinet, _drawer(word, len(drawers))), lambda rule: rule["word"] == word)

    candidates = F.concat(always, F.flatten(F.transform(F.array_distinct(_words(F.col("address"))), fetched)))
    fitting = F.filter(candidates, lambda rule: F.regexp_like(F.col("address"), rule["regex"]))
    best = F.array_max(F.transform(fitting, lambda rule: F.struct(*[rule[c].alias(c) for c in ("site", "length", "pattern", "verdict")])))
    return rows.withColumn("best", best).select(
        F.col("id").alias(id_col), "host", "path", F.when(F.col("best.site"), F.col("best.pattern")).alias("rule"),
        F.when(~F.col("best.site"), F.col("best.pattern")).alias("pattern"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def _drawer(word: Column, drawers: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(drawers)).cast("int").alias("drawer")
