"""Rule-based quality filtering with a ledger of rule failures.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule; a policy is a named, versioned set of rules.
Applying another policy, or asking what a policy would keep without one of its
rules, reads the bits only and never the texts again.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import with_computed

MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
            "n_repeat_words long, n_upper_words long, n_exclamations long, n_insults long, n_insult_words long")

SYMBOLS = "#*$%&|<>"

#: English insults.
INSULTS = ("clown", "coward", "disgusting", "dumb", "filth", "garbage", "idiot", "imbecile", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
_INSULT = {word: re.compile(rf"\b{word}s?\b") for word in INSULTS}

#: German, French and Spanish insults, with the endings that they take.
_FOREIGN = {
    "(?:e|en|er|es|s)?": ("abschaum", "arschloch", "drecksack", "dummkopf", "erbärmlich", "schwachkopf", "trottel", "ungeziefer", "vollidiot", "widerlich"),
    "(?:e|s|es)?": ("abruti", "connard", "crétin", "débile", "minable", "ordure", "pathétique", "raclure", "salaud"),
    "(?:a|o|as|os|e|es)?": ("asqueros", "escoria", "estúpid", "gilipollas", "idiota", "imbécil", "patétic", "repugnante"),
}
_COUNTED = _INSULT | {word: re.compile(rf"\b{word}{endings}\b") for endings, words in _FOREIGN.items() for word in words}


def _c(name: str) -> Column:
    return F.col(name)


#: Rule name -> condition under which a document fails it.  A rule's position is its bit: append, never reorder.
RULES = {
    "too_short": lambda: _c("n_words") < 50,
    "repeated_phrases": lambda: 100 * _c("n_repeat_words") > 50 * _c("n_words"),
    "symbols": lambda: 10 * _c("n_symbols") > _c("n_words"),
    "repeated_lines": lambda: 2 * _c("n_dup_lines") > _c("n_lines"),
    "shouting": lambda: 10 * _c("n_upper_words") > 3 * _c("n_words"),
    "exclamations": lambda: 10 * _c("n_exclamations") > 3 * _c("n_words"),
    "word_length": lambda: ~_c("word_chars").between(2.5 * _c("n_words"), 12 * _c("n_words")),
    "insults": lambda: _c("n_insults") >= 3,
    "abuse": lambda: 100 * _c("n_insult_words") > _c("n_words"),
}

#: Policy -> its rules.  A changed policy gets a new version, so that earlier decisions can be repeated.
POLICIES = {
    "base": ("too_short", "repeated_phrases"),
    "web-v1": ("too_short", "repeated_phrases", "symbols", "repeated_lines", "shouting"),
    "web-v2": ("too_short", "repeated_phrases", "symbols", "repeated_lines", "shouting", "exclamations", "word_length", "insults"),
    "web-v3": tuple(rule for rule in RULES if rule != "insults"),
}


def repeated_words(words: list) -> int:
    """Words inside a three-word window that occurs twice or more in ``words``, its first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def _measure(texts: list) -> list:
    rows = []
    for text in texts:
        text = text or ""
        words = text.encode("utf-8", "surrogatepass").split()  # splits at ASCII white space only
        lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        low = text.lower()
        insults = {word: len(_COUNTED[word].findall(low)) for word in _COUNTED if word in low}
        rows.append((
            len(words),
            len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
            sum(map(text.count, SYMBOLS)),
            len(lines),
            len(lines) - len(set(lines)),
            repeated_words(words),
            sum(map(bytes.isupper, words)),
            text.count("!"),
            sum(insults.get(word, 0) > 0 for word in INSULTS),
            sum(insults.values()),
        ))
    return list(zip(*rows)) if rows else [[]] * 10


def ledger(docs: DataFrame, text: str = "text", keep: list | None = None) -> DataFrame:
    """``docs`` with the measurements and ``failures``, the bits of the rules each document fails.

    A null text is an empty one.  White space is the six ASCII characters; a
    word is a run of anything else.  Repeated rows are judged each on its own;
    columns that carry a measurement's name are replaced.
    """
    measured = with_computed(docs, [text], _measure, MEASURES, keep)
    bits = F.lit(0).cast("long")
    for bit, fails in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(fails(), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failures", bits)


def mask(policy: str) -> int:
    """The bits of the policy's rules."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row passes the policy."""
    return _c("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy decides: one row per rule, from the ledger's bits alone.

    ``failed``: documents that fail the rule; ``only_this``: documents that the
    policy would keep if it did not have the rule.
    """
    patterns = entries.groupBy(_c("failures").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = [F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).alias("bit"))
             for bit, rule in enumerate(RULES) if rule in POLICIES[policy]]
    each = patterns.select("bits", "count", F.explode(F.array(*rules)).alias("r")).select("bits", "count", "r.*")
    failed = F.when(_c("bits").bitwiseAND(_c("bit")) != 0, _c("count")).otherwise(0)
    only = F.when(_c("bits") == _c("bit"), _c("count")).otherwise(0)
    return each.groupBy("rule").agg(F.sum(failed).alias("failed"), F.sum(only).alias("only_this")).orderBy("rule")


def keep_good(docs: DataFrame, policy: str = "web-v3") -> DataFrame:
    """The documents that pass the policy, with their own columns."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    renamed = docs.select(F.struct(*columns).alias("_row"), F.col("text").alias("_text"))
    return ledger(renamed, "_text", ["_row"]).where(passes(policy)).select("_row.*")
