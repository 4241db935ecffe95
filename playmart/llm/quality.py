"""Quality rules whose cut-offs are certified not to reject good documents.

A document fails outright if it is very short or mostly repeats itself.  Beyond that, a
rule rejects documents whose measure lies above a cut-off.  Labelled documents decide, for
each stratum, which cut-offs may be used: a cut-off counts as safe if an exact binomial
test, corrected for the strata and rules tested, shows that it rejects at most a stated share of
good documents.  Among the safe ones the lowest is used; without one, the rule stays off.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\x0c\r"
_WINDOW = 8

#: Measures that a rule may cut, as permille of the document, and the cut-offs tried.
RULES = {
    "symbol_share": "1000 * n_symbols / (word_chars + 1)",
    "dup_line_share": "1000 * n_dup_lines / (n_lines + 1)",
    "repeat_share": "1000 * n_repeat_words / (n_words + 1)",
    "word_length": "100 * word_chars / (n_words + 1)",
}
CUTOFFS = {
    "symbol_share": [5, 10, 20, 30, 50, 80, 120, 200, 300],
    "dup_line_share": [50, 100, 150, 200, 300, 400, 500, 700],
    "repeat_share": [20, 50, 100, 150, 200, 250],
    "word_length": [800, 900, 1000, 1200, 1500, 2000],
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once even where lambdas refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _covered(hashes: Column) -> Column:
    """Words inside the windows whose hash occurs more than once."""
    ranked = F.array_sort(F.transform(hashes, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

    def repeated(r: Column) -> Column:
        same = F.zip_with(r, F.slice(r, 2, F.size(r)), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
        return _let(same, lambda s: F.array_sort(F.filter(
            F.transform(r, lambda x, i: F.when(F.get(s, i) | F.coalesce(F.get(s, i - 1), F.lit(False)), x["i"])), lambda i: i.isNotNull())))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        _let(ranked, repeated), start,
        lambda s, i: F.struct((i + _WINDOW).alias("end"), (s["n"] + i + _WINDOW - F.greatest(s["end"], i)).alias("n")),
        lambda s: s["n"])


def _n_repeat_words(words: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the text."""
    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(w) - _WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, _WINDOW)))
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0))

    return F.when(F.size(words) > _WINDOW, _let(words, count)).otherwise(0).cast("bigint")


def measure(docs: DataFrame) -> DataFrame:
    """The counts that the rules use, for each row; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, _BLANKS, "") != "")
    counted = docs.withColumns({"__words": words, "__lines": lines}).withColumns({
        "n_words": F.size("__words").cast("bigint"),
        "word_chars": F.aggregate("__words", F.lit(0).cast("bigint"), lambda s, w: s + F.char_length(w)),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, _SYMBOLS, ""))).cast("bigint"),
        "n_lines": F.size("__lines").cast("bigint"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
        "n_repeat_words": _n_repeat_words(F.col("__words")),
    })
    return counted.drop("__words", "__lines").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` trials of chance ``p``, summed from k down in logs."""
    from math import log
    ratio = log(1 - p) - log(p)

    def log_choose(n: Column, k: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1).cast("bigint"), k), F.lit(0.0), lambda s, i: s + F.log((n - k + i) / i))

    top = F.when(k > 0, log_choose(n, k)).otherwise(0.0) + k * log(p) + (n - k) * log(1 - p)
    # Each term going down is the last one times i (1 - p) / ((n - i + 1) p).
    start = F.struct(F.lit(0.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(s: Column, j: Column) -> Column:
        i = k - j + 1
        term = s["term"] + F.log(i / (n - i + 1)) + ratio
        return F.struct(term.alias("term"), (s["sum"] + F.exp(term)).alias("sum"))

    total = F.when(k > 0, F.aggregate(F.sequence(F.lit(1).cast("bigint"), k), start, add, lambda s: s["sum"])).otherwise(1.0)
    return F.least(F.lit(1.0), F.exp(top + F.log(total)))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", max_risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, rule, cutoff): the lowest safe cut-off of each rule in each stratum.

    With probability ``1 - error`` no rule rejects more than ``max_risk`` of a stratum's
    good documents.  ``labels`` has ``doc_id`` and ``quality`` (1: good); rows without an id
    or a label don't count.

    Bad documents choose what is tested, and only good ones test it, so none need be held
    out.  The strata share ``error`` evenly, and the rules of a stratum by the bad documents
    they can reject.  The cut-offs of one rule need no further share: a lower one rejects
    all that a higher one does, so they count as tested from the highest down to the first
    that fails.
    """
    marked = (labels.filter("quality is not null").select("doc_id", "quality").distinct()
              .join(measured.filter("not base_failed"), "doc_id"))
    tried = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(float(c)).alias("cutoff"), (F.expr(RULES[r]) > c).alias("rejects"))
                      for r in RULES for c in CUTOFFS[r]])
    counts = (marked.select(F.col(stratum).alias("stratum"), "quality", F.explode(tried).alias("t"))
              .groupBy("stratum", F.col("t.rule").alias("rule"), F.col("t.cutoff").alias("cutoff"))
              .agg(F.count_if(F.expr("quality = 0 and t.rejects")).alias("bad_hit"),
                   F.count_if(F.expr("quality = 1")).alias("good"),
                   F.count_if(F.expr("quality = 1 and t.rejects")).alias("good_hit")))
    proposed = counts.filter("bad_hit > 0")
    by_rule = proposed.groupBy("stratum", "rule").agg(F.max("bad_hit").alias("hits"), F.collect_list(F.struct("cutoff", "good", "good_hit")).alias("cuts"))
    by_stratum = by_rule.groupBy("stratum").agg(F.sum("hits").alias("all_hits"), F.collect_list(F.struct("rule", "hits", "cuts")).alias("rules"))
    strata = by_stratum.agg(F.count("*").alias("strata"))
    tests = (by_stratum.join(F.broadcast(strata)).select("stratum", "strata", "all_hits", F.inline("rules"))
             .select("stratum", "rule", (error * F.col("hits") / F.col("all_hits") / F.col("strata")).alias("share"), F.inline("cuts")))
    safe = tests.filter(
        # A tail can only be small if fewer are rejected than expected.
        F.when(F.col("good_hit") < max_risk * F.col("good"), binomial_tail(F.col("good_hit"), F.col("good"), max_risk))
        .otherwise(1.0) <= F.col("share"))
    return safe.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``kept``: false where the base rules or a certified cut-off reject the document."""
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("__cuts"))
    joined = measured.join(by_stratum.withColumnRenamed("stratum", "__stratum"), F.col(stratum).eqNullSafe(F.col("__stratum")), "left")
    rejects = [F.coalesce(F.expr(RULES[r]) > F.col("__cuts")[r], F.lit(False)) for r in RULES]
    verdict = ~F.col("base_failed")
    for r in rejects:
        verdict = verdict & ~r
    return joined.withColumn("kept", verdict).drop("__cuts", "__stratum")
