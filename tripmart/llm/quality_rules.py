"""Quality filtering by weak supervision, in DataFrame functions only.

Each rule votes a document good or bad or abstains. Expectation-maximisation over
the counts of vote patterns estimates how far each rule can be trusted, and the
posterior probability of good quality decides, so no single rule can reject.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import written

_WHITE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
_NO_LETTERS = " \t\n\x0b\f\r0123456789!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _length_without(column: Column, characters: str) -> Column:
    return F.char_length(F.translate(column, characters, ""))


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols and repetitions of whole texts.

    Returns one row per document row: doc_id, n_words, word_chars (code points in
    words), n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in runs of five that occur twice or more), n_upper (A-Z),
    n_marks (exclamation marks), n_letters (neither white space, digits nor ASCII punctuation),
    n_symbol_runs and n_distinct (distinct words). Null text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = docs.select("doc_id", text.alias("text"))
    words = F.filter(F.split("text", _WHITE), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\f\r", "")) != "")
    counted = base.select(
        "doc_id", F.transform(words, lambda w: F.xxhash64(w)).alias("w"), F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
        _length_without(F.col("text"), " \t\n\x0b\f\r").cast("long").alias("word_chars"),
        F.char_length("text").alias("chars"), _length_without(F.col("text"), SYMBOLS).alias("no_symbols"),
        _length_without(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("no_upper"),
        _length_without(F.col("text"), "!").alias("no_marks"),
        _length_without(F.col("text"), _NO_LETTERS).cast("long").alias("n_letters"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]+")).cast("long").alias("n_symbol_runs"))
    run = F.transform(F.sequence(F.lit(0), F.size("w") - 5), lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(5)]))
    runs = counted.select("*", F.when(F.size("w") >= 5, run).otherwise(F.array().cast("array<long>")).alias("runs"))
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = F.size(F.array_distinct("runs")) < F.size("runs")
    ordered = runs.select("*", F.when(again, placed).alias("placed"))
    twice = F.filter("placed", lambda x, i: F.coalesce(x["h"] == F.get("placed", i + 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("placed", i - 1)["h"], F.lit(False)))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-5).alias("last")),
                          lambda a, s: F.struct((a["n"] + F.least(F.lit(5), s - a["last"])).alias("n"), s.alias("last")))["n"]
    return ordered.select(
        "doc_id", F.size("w").cast("long").alias("n_words"), "word_chars",
        (F.col("chars") - F.col("no_symbols")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        (F.col("chars") - F.col("no_upper")).cast("long").alias("n_upper"),
        (F.col("chars") - F.col("no_marks")).cast("long").alias("n_marks"), "n_letters", "n_symbol_runs",
        F.size(F.array_distinct("w")).cast("long").alias("n_distinct"))


def _vote(bad: Column, good: Column) -> Column:
    """0 for bad, 2 for good, 1 for an abstention."""
    return F.when(bad, 0).when(good, 2).otherwise(1)


def rule_votes() -> dict[str, Column]:
    """The rules over :func:`text_counts`. Two or three look at each kind of defect, so that they can confirm each other."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    size, letters, upper = (F.col(c) / w for c, w in (("word_chars", words), ("n_letters", chars), ("n_upper", chars)))
    symbols, runs, marks = (F.col(c) / words for c in ("n_symbols", "n_symbol_runs", "n_marks"))
    repeats, distinct = F.col("n_repeat_words") / words, F.col("n_distinct") / words
    return {
        "length": _vote(F.col("n_words") < 20, F.col("n_words") >= 50),
        "word_size": _vote((size < 2.5) | (size > 9), size.between(3.5, 7)),
        "symbols": _vote(symbols > 0.15, symbols < 0.02),
        "symbol_runs": _vote(runs > 0.1, runs < 0.02),
        "letters": _vote(letters < 0.85, letters > 0.93),
        "lines": _vote(F.col("n_dup_lines") >= 5, F.col("n_dup_lines") == 0),
        "repeats": _vote(repeats > 0.15, repeats < 0.05),
        "upper_case": _vote(upper > 0.25, upper < 0.1),
        "exclamations": _vote(marks > 0.2, marks < 0.02),
        "variety": _vote((distinct < 0.15) & (F.col("n_words") >= 20), distinct > 0.3),
    }


def fit_votes(patterns: list[tuple[list[int], int]], rounds: int = 200) -> tuple[float, list[list[float]]]:
    """(prior log odds, log odds of each vote of each rule) by expectation-maximisation.

    ``patterns`` has each combination of votes with its number of documents. A rule's
    accuracy is estimated for either class from the documents on which it votes;
    abstentions say nothing. It starts from the share of bad votes, and imagined
    votes that are four times as often right as wrong keep rare votes in bounds.
    """
    total = sum(n for _, n in patterns)
    rules = len(patterns[0][0]) if total else 0
    good = [0.9 if votes.count(0) == 0 else 0.5 if votes.count(0) == 1 else 0.1 for votes, _ in patterns]
    prior, odds = 0.0, [[0.0] * 3 for _ in range(rules)]
    for _ in range(rounds if total else 0):
        mass = sum(p * n for p, (_, n) in zip(good, patterns, strict=True))
        prior = math.log((mass + 1) / (total - mass + 1))
        for r in range(rules):
            right, wrong = [2.0, 0.0, 8.0], [8.0, 0.0, 2.0]
            for p, (votes, n) in zip(good, patterns, strict=True):
                right[votes[r]] += p * n
                wrong[votes[r]] += (1 - p) * n
            yes, no = right[0] + right[2], wrong[0] + wrong[2]
            odds[r] = [math.log(right[v] / yes) - math.log(wrong[v] / no) if v != 1 else 0.0 for v in range(3)]
        sums = [prior + sum(odds[r][v] for r, v in enumerate(votes)) for votes, _ in patterns]
        new = [1 / (1 + math.exp(-max(-500.0, min(500.0, s)))) for s in sums]
        change, good = max(abs(a - b) for a, b in zip(new, good, strict=True)), new
        if change < 1e-6:
            break
    return prior, odds


def judged(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """:func:`text_counts` with the votes' posterior ``quality`` and the verdict ``kept``.

    ``docs`` has doc_id and text; other columns are ignored. Texts of fewer than ten
    words, or with more than a fifth of their words in repeated runs, fail outright
    (``base_failed``). An empty table stays empty. Repeated rows are judged alike.
    """
    votes = rule_votes()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = written(text_counts(docs).withColumn("votes", F.array(*votes.values())).withColumn("base_failed", failed),
                      "text-counts")
    patterns = counted.where("not base_failed").groupBy("votes").count().collect()  # at most 3 ** rules, few occur
    prior, odds = fit_votes(sorted((list(r.votes), r["count"]) for r in patterns))
    score = F.lit(prior)
    for r, each in enumerate(odds):
        score = score + F.get(F.array(*map(F.lit, each)), F.get("votes", F.lit(r)))
    return (counted.withColumn("quality", 1 / (1 + F.exp(-score)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_probability)))
