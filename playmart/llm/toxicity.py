"""Toxicity scores from a weighted lexicon, matched in one pass over each text.

The lexicon holds words and beginnings of words that are far more frequent in toxic
documents than in others, each with the logarithm of that ratio as its weight.  Both texts
and lexicon are folded first: case, letters of other alphabets that look like Latin ones,
and digits that stand for letters.  An Aho-Corasick automaton finds the longest entries.
Exception phrases, in which such a word is harmless, are longer entries of weight zero.
The sum of weights, taken relative to the length of the text, becomes a probability through
a logistic curve.  Lexicon, exceptions and curve are learnt from labelled documents.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.storage import stored

# Small Cyrillic and Greek letters and the Latin letters they look like.
_LOOKALIKES = str.maketrans("авекмнорстухѕіјһԁԛԝ" + "αεικνορτυχγ", "abekmhopctyxsijhdqw" + "aeikvoptuxy")
# Digits and signs that stand for letters inside a word.
_SUBSTITUTES = str.maketrans("0134578@$", "oieastbas")
_SUBSTITUTE = re.compile(r"[0134578@$]+")
_GREEK_OR_CYRILLIC = re.compile("[\u0370-\u052f]")
_WORD = re.compile(r"[^\W_]+")
_START, _END = "\x01", "\x02"
_SHORTEST, _LONGEST = 3, 7  # letters of a beginning


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: entry to weight, exceptions included; ``curve``: coefficients of the logistic curve."""

    weights: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = ()


def _letters(found: re.Match) -> str:
    """Letters for digits next to a letter; numbers stay."""
    beside = found.string[max(0, found.start() - 1): found.start()] + found.string[found.end(): found.end() + 1]
    return found[0].translate(_SUBSTITUTES) if any(map(str.isalpha, beside)) else found[0]


def folded_words(text: str | None) -> list[str]:
    """The words of a text in small Latin letters where they look like such; a null text has none."""
    text = unicodedata.normalize("NFKC", text or "").casefold()
    if _GREEK_OR_CYRILLIC.search(text):
        text = text.translate(_LOOKALIKES)
    return _WORD.findall(_SUBSTITUTE.sub(_letters, text))


def _automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in weights.items():
        found.add_word(entry, weight)
    found.make_automaton()
    return found


def _marked(words: list[str]) -> str:
    return _START + (_END + _START).join(words) + _END


def _weigh(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, int]:
    """Sum of the weights of the longest entries in a text, and its number of words."""
    words = folded_words(text)
    return (sum(w for _, w in automaton.iter_long(_marked(words))) if words and len(automaton) else 0.0), len(words)


def _measures(weighed: np.ndarray) -> np.ndarray:
    """Columns of the logistic curve for rows of (sum of weights, words)."""
    total, words = weighed[:, 0], weighed[:, 1]
    return np.stack([np.ones(len(total)), total / np.sqrt(words + 20), np.log1p(100 * total / (words + 20)), np.log1p(words) / 4], 1)


def _fit_curve(measures: np.ndarray, toxic: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Logistic regression by Newton steps; the ridge keeps it finite where classes part cleanly."""
    w = np.zeros(measures.shape[1])
    for _ in range(50):
        p = _chance(measures, w)
        step = np.linalg.solve((measures.T * (p * (1 - p))) @ measures + ridge * np.eye(len(w)), measures.T @ (toxic - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(float(x) for x in w)


def _chance(measures: np.ndarray, curve) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(measures @ np.asarray(curve), -30, 30)))


def _entries(words: list[str]) -> Counter:
    """Whole words and beginnings of words, with their number in the text."""
    found = Counter()
    for word, n in Counter(words).items():
        for size in range(_SHORTEST, min(len(word), _LONGEST) + 1):
            found[_START + word[:size]] += n
        found[_START + word + _END] += n
    return found


def _count(examples: DataFrame, entries_of) -> DataFrame:
    """(entry, docs0, docs1, times0, times1): documents and occurrences, clean and toxic."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, times = (Counter(), Counter()), (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                found = entries_of(folded_words(text.as_py()))
                docs[toxic].update(found.keys())
                times[toxic].update(found)
            keys = list(docs[0].keys() | docs[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string())] + [pa.array([c[k] for k in keys], pa.int64()) for c in (*docs, *times)],
                ["entry", "docs0", "docs1", "times0", "times1"])

    counted = examples.select("text", "toxic").mapInArrow(count, "entry string, docs0 long, docs1 long, times0 long, times1 long")
    return counted.groupBy("entry").agg(*[F.sum(c).alias(c) for c in ("docs0", "docs1", "times0", "times1")])


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = 8_000, max_entries: int = 5_000, min_docs: int = 3) -> ToxicityModel:
    """Fit a model on documents with a label ``toxic`` of 0 or 1; other labels don't count.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.  At most
    ``max_examples`` documents (those with the lowest id hashes) are used, and at most ``max_entries``
    entries and as many exceptions kept, so that what reaches the driver stays small.  An entry
    must occur in ``min_docs`` toxic documents.  Without examples every text scores 0.
    """
    marked = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = marked.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = stored(docs.select("doc_id", "text").join(chosen, "doc_id").repartition("doc_id"), "toxicity_examples")
    size = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not size:
        return ToxicityModel()
    clean, toxic = size.get(0, 0), size.get(1, 0)

    def with_total(words: list[str]) -> Counter:
        found = _entries(words)
        found[""] = len(words)
        return found

    counts = stored(_count(examples, with_total), "toxicity_entries")
    total = counts.filter("entry = ''").first()
    share = (total["times1"] + 1) / (total["times0"] + total["times1"] + 2)
    rate = (F.col("times1") + 0.5) / (total["times1"] + 1) / ((F.col("times0") + 0.5) / (total["times0"] + 1))
    expected = (F.col("times0") + F.col("times1")) * share
    typical = counts.filter(
        (F.col("entry") != "") & (F.col("docs1") >= min_docs) & (rate > 2.5)
        & (F.pow(F.col("times1") - expected, 2) > 12 * expected)
        & (F.col("docs1") * (clean + 1) > 3 * F.col("docs0") * (toxic + 1)))
    weights = {r["entry"]: r["weight"] for r in
               typical.select("entry", F.log(rate).alias("weight")).orderBy(F.desc("weight"), "entry").limit(max_entries).collect()}
    if weights:
        known, sizes = frozenset(weights), range(_SHORTEST + 1, _LONGEST + 2)

        def phrases(words: list[str]) -> Counter:
            """Pairs of neighbouring words of which one matches the lexicon."""
            marked = {w: _marked([w]) for w in set(words)}
            hits = {w for w, m in marked.items() if m in known or any(m[:n] in known for n in sizes)}
            return Counter(_marked([a, b]) for a, b in zip(words, words[1:], strict=False) if a in hits or b in hits)

        harmless = _count(examples, phrases).filter(
            (F.col("docs0") >= min_docs) & (F.col("docs0") * (toxic + 1) >= F.col("docs1") * (clean + 1)))
        exceptions = harmless.orderBy(F.desc("docs0"), "entry").limit(max_entries).collect()
        weights |= {r["entry"]: 0.0 for r in exceptions}
    weighed = np.array([(r["total"], r["words"], r["toxic"]) for r in _weighed(examples, weights).collect()], float)
    return ToxicityModel(weights, _fit_curve(_measures(weighed), weighed[:, 2]))


def _weighed(examples: DataFrame, weights: dict[str, float]) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(weights)
        for batch in batches:
            found = [_weigh(automaton, t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.int64()), batch["toxic"]],
                ["total", "words", "toxic"])

    return examples.select("text", "toxic").mapInArrow(weigh, "total double, words long, toxic int")


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for each row of ``docs``: from 0 to 1, higher where toxic is likelier.

    Null and empty texts score what an empty text does.  Repeated rows each give a row, and
    columns other than ``doc_id`` and ``text`` are not read.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(model.weights)
        for batch in batches:
            weighed = np.array([_weigh(automaton, t.as_py()) for t in batch["text"]], float).reshape(-1, 2)
            chance = _chance(_measures(weighed), model.curve) if model.curve else np.zeros(len(weighed))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chance)], ["doc_id", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {ids}, score double")
