"""Phrases, hard negatives and toxicity scores, over small rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import negatives, phrases, toxicity


# ------------------------------------------------------------------ phrases
def _plain_collocations(docs, top, min_count):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i: i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    out = {}
    for (lang, *words), a in frequent.items():
        if len(words) == 2 and any(100 * b >= 50 * a for (other, *w), b in frequent.items()
                                   if other == lang and len(w) == 3 and words in (w[:2], w[1:])):
            continue
        cuts = [(10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return {(lang, n + 1, p.decode(), -a, left, right, totals[lang], -score)
            for lang, rows in out.items() for n, (score, a, p, left, right) in enumerate(sorted(rows)[:top])}


def _made_up_texts():
    rng = random.Random(5)
    words = ["Hot", "dog", "new", "york", "city", "é", "a\x00b", "dog.", "new,york", "\t", "x\x0by", "ein", "of", "of", "of"]
    docs = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choice(words) for _ in range(rng.randrange(60)))) for _ in range(150)]
    return docs + [("en", None), ("en", ""), ("en", " \n\t. "), ("de", "Hot dog " * 2000), ("en", "of" * 5000), ("fr", "one"), ("", "new york " * 20)]


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_plain_counting(spark, top):
    docs = _made_up_texts()
    frame = spark.createDataFrame(docs, "lang string, text string").withColumn("phrase", F.lit("clashing name"))
    got = {tuple(r) for r in phrases.collocations(frame, top=top).collect()}
    assert got == _plain_collocations(docs, top, 10)


def test_counts_survive_bursts_and_spills(spark):
    docs = _made_up_texts()
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    roomy, tight = (
        {(r["lang"], tuple(r["words"] or ()), r["times"]) for r in
         phrases.phrase_counts(frame, min_count=2, max_keys=keys, part_bytes=20_000).filter("words is not null").collect()}
        for keys in (1 << 20, 50))
    assert roomy == tight and len(roomy) > 500


def test_a_trie_counts_what_it_is_given():
    rng = np.random.default_rng(3)
    trie, plain = phrases.HatTrie(burst=20), Counter()
    for _ in range(30):
        keys = np.sort(rng.integers(1, 9, 200) << 42 | rng.integers(0, 5, 200) << 21 | rng.integers(0, 4, 200))
        trie.add(keys)
        plain.update(keys.tolist())
    assert trie.size == len(plain) == sum(map(len, trie.leaves)) and max(map(len, trie.leaves)) <= 20
    some, rest = trie.spill(40), trie.spill(0)
    assert len(some[0]) >= len(plain) - 40 and np.all(np.diff(some[0]) > 0)
    assert dict(zip(np.concatenate([some[0], rest[0]]).tolist(), np.concatenate([some[1], rest[1]]).tolist(), strict=True)) == plain


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


# ---------------------------------------------------------- hard negatives
def _plain_negatives(rows):
    def score(a, b):
        return sum(x * y for x, y in zip(a, b, strict=True))
    out = set()
    for anchor, label, v in (r for r in rows if r[0] % 100 == 0):
        ranked = sorted((-score(v, w), i, other) for i, other, w in rows if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(i, s) for s, i, other in ranked if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(anchor, positive, n + 1, i, -p, -s) for n, (i, s) in enumerate(near[:5])}
    return out


@pytest.mark.parametrize("scale", [1, 1e6])
def test_hard_negatives_equal_brute_force(spark, scale):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 0, 1, 2]), [rng.uniform(-1, 1) * scale for _ in range(11)]) for i in range(350)]
    rows += [(i, i % 3, rows[100][2]) for i in range(350, 380)]  # ties
    odd = [(900, 1, None), (901, 1, [1.0, None]), (1000, 1, [float("nan")] * 11), (1100, 1, [float("-inf")] * 11),
           (None, 1, [1.0] * 11), (1200, None, [1.0] * 11), rows[200], rows[7]]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id bigint, label int, embedding array<double>, v int")
    vectors = negatives.labelled_vectors(frame, F.col("label"))
    got = [tuple(r) for r in negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0, candidate_rows=90, anchor_rows=2).collect()]
    want = _plain_negatives([(i, label, [int(x * 256 // 1) for x in v]) for i, label, v in rows])
    assert len(got) == len(set(got)) and set(got) == want and want


def test_no_vectors_have_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert negatives.hard_negatives(negatives.labelled_vectors(empty, F.col("label")), F.col("vec_id") % 100 == 0).collect() == []


# ---------------------------------------------------------------- toxicity
def _made_up_remarks(n, seed):
    """Harmless invented words; every fifth remark also holds an invented insult."""
    rng = random.Random(seed)
    syllables = ["ba", "lo", "mi", "ter", "sun", "ka", "ro"]
    remarks = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 200))]
        if i % 5 == 0:
            for _ in range(rng.randrange(2, 5)):
                words.insert(rng.randrange(len(words)), rng.choice(["zonkhead", "Z0nkhead", "zоnkheads", "vurpish"]))
        elif i % 5 == 1:
            words[2:2] = ["vurpish", "cat"]
        remarks.append((i, " ".join(words), int(i % 5 == 0)))
    return remarks


def test_held_out_remarks_are_told_apart(spark):
    seen, unseen = _made_up_remarks(600, 1), _made_up_remarks(300, 2)
    frame = spark.createDataFrame(seen, "doc_id bigint, text string, toxic int")
    model = toxicity.learn(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    scored = toxicity.score(spark.createDataFrame(unseen, "doc_id bigint, text string, score int"), model).collect()
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in scored)
    assert len(scored) == 300 and right >= 294


def test_folding_sees_through_disguises():
    assert toxicity.folded_words("1D10T idіоt $tupid 2024 ｉｄｉｏｔ") == ["idiot", "idiot", "stupid", "2024", "idiot"]


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "x"), (3, "word " * 100_000)], "doc_id bigint, text string")
    nothing = toxicity.learn(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [r["score"] for r in toxicity.score(docs, nothing).collect()] == [0.0] * 5
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, None), (None, 1), (3, 7), (2, 1)], "doc_id bigint, toxic int")
    scores = toxicity.score(docs, toxicity.learn(docs, labels)).collect()
    assert len(scores) == 5 and all(0 <= r["score"] <= 1 for r in scores)
