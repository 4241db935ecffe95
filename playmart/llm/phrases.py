"""Phrases whose words occur together far more often than their parts would suggest.

Each task counts all short word sequences of its texts in a HAT-trie: a trie over word ids
whose leaves are hash tables.  A leaf that grows too large bursts into leaves for narrower
ranges of leading words.  When the trie is full, its largest subtrees leave it as sorted
runs.  The runs are dealt to partitions by the words of a phrase, the last one included, so
that no frequent beginning fills a task, and each partition merges its runs into totals.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.packed import grow, runs, shrink
from playmart.llm.storage import stored, text_bytes
from playmart.llm.words import mix, text_bytes_of, text_slices

#: Characters that end a piece of text; no phrase crosses them.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BITS = 21  # of a word id in a phrase's key; three words fill 63 bits
_MAX_WORDS = 3
_TABLE = np.zeros(256, np.uint8)  # 0: part of a word, 1: blank, 2: break
_TABLE[list(b" \t")] = 1
_TABLE[list(_BREAKS)] = 2
_RUN = "part int, lang string, words binary, keys binary, times binary"


class HatTrie:
    """Counts of integer keys whose leading bits are word ids.

    The leaves are hash tables over ranges of keys, in key order.  ``add`` lets a leaf of more
    than ``burst`` keys burst in two, between two leading words if it holds several, otherwise
    between two second or third words.
    """

    def __init__(self, burst: int = 1 << 15) -> None:
        self.burst, self.size = burst, 0
        self.starts, self.leaves = [0], [Counter()]

    def add(self, keys: np.ndarray) -> None:
        """Count ``keys``, which must be sorted."""
        edges = np.append(np.searchsorted(keys, self.starts), len(keys))
        for i in range(len(self.leaves) - 1, -1, -1):
            if edges[i] < edges[i + 1]:
                self._put(i, keys[edges[i]: edges[i + 1]])

    def _put(self, i: int, keys: np.ndarray) -> None:
        """Count sorted keys in leaf ``i``; too many burst it before they are counted."""
        if len(keys) > self.burst and keys[0] < keys[-1]:
            cut = self._burst(i, keys)
            at = np.searchsorted(keys, cut)
            self._put(i + 1, keys[at:])
            self._put(i, keys[:at])
            return
        leaf = self.leaves[i]
        self.size -= len(leaf)
        leaf.update(keys.tolist())
        self.size += len(leaf)
        if len(leaf) > self.burst:
            self._burst(i, np.sort(np.fromiter(leaf, np.int64, len(leaf))))

    def _burst(self, i: int, keys: np.ndarray) -> int:
        """Split leaf ``i`` near the middle of some sorted ``keys`` in its range; the upper half's first key."""
        middle = len(keys) // 2
        if keys[middle] == keys[0]:
            middle = int(np.searchsorted(keys, keys[0], "right"))
        for word in range(_MAX_WORDS - 1, -1, -1):
            # Between leading words if possible, otherwise between later ones.
            cut = int(keys[middle]) >> (_BITS * word) << (_BITS * word)
            if cut > keys[0]:
                break
        leaf = self.leaves[i]
        self.leaves[i: i + 1] = [Counter({k: n for k, n in leaf.items() if k < cut}), Counter({k: n for k, n in leaf.items() if k >= cut})]
        self.starts.insert(i + 1, cut)
        return cut

    def spill(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Empty the largest leaves until at most ``keep`` keys are left; their keys in order, and counts."""
        taken = []
        for i in sorted(range(len(self.leaves)), key=lambda i: -len(self.leaves[i])):
            if self.size <= keep:
                break
            taken.append(i)
            self.size -= len(self.leaves[i])
        keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in sorted(taken):
            leaf, self.leaves[i] = self.leaves[i], Counter()
            found, n = np.fromiter(leaf.keys(), np.int64, len(leaf)), np.fromiter(leaf.values(), np.int64, len(leaf))
            order = np.argsort(found)
            keys.append(found[order])
            times.append(n[order])
        return np.concatenate(keys), np.concatenate(times)


class _Words(dict):
    """Ids of words in order of appearance, from 1, and a hash of each; id 0 is no word."""

    def __init__(self) -> None:
        self.bytes, self.hashes = 0, array("L", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self) + 1
        self.bytes += len(word)
        self.hashes.append(zlib.crc32(word))
        return n


def _slice_words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, small letters for A-Z, and the number of the piece that each is in."""
    data, offsets = text_bytes_of(column)
    kind = _TABLE[data]
    solid = kind == 0
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    breaks = kind == 2
    piece = np.cumsum(breaks, dtype=np.int64)[starts] + np.searchsorted(offsets, starts, "right")
    letters = data[solid]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
    at = np.append(np.cumsum(solid, dtype=np.int64)[starts] - 1, len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(letters)])
    return words.dictionary_encode(), piece


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language, in slices of bounded size."""
    for start, stop in text_slices(batch["text"]):
        part = batch.slice(start, stop - start)
        coded = part["lang"].dictionary_encode()
        for code, lang in enumerate(coded.dictionary.to_pylist()):
            yield lang, part["text"].filter(pa.array(coded.indices.to_numpy() == code))


def _keys(ids: np.ndarray, piece: np.ndarray, longest: int) -> np.ndarray:
    """Sorted keys of all sequences of up to ``longest`` words within a piece."""
    out, key, inside = [ids << (_BITS * (_MAX_WORDS - 1))], ids << (_BITS * (_MAX_WORDS - 1)), np.ones(len(ids), bool)
    for n in range(1, longest):
        inside = inside[:-1] & (piece[n:] == piece[:-n])
        key = key[:-1] | ids[n:] << (_BITS * (_MAX_WORDS - 1 - n))
        out.append(key[inside])
    return np.sort(np.concatenate(out))


def _columns(keys: np.ndarray) -> np.ndarray:
    """The first, second and third word ids of all keys, 0 where they have fewer words."""
    return np.stack([(keys >> (_BITS * (_MAX_WORDS - 1 - n)) & ((1 << _BITS) - 1)).astype(np.int32) for n in range(_MAX_WORDS)])


def _deal(lang: str, keys: np.ndarray, times: np.ndarray, words: list[bytes], hashes: np.ndarray, parts: int) -> Iterator[tuple]:
    """A run for each partition: its words, and the keys over their places there, in order."""
    place = _columns(keys)
    # The hash only deals phrases to partitions, where their words are compared.
    part = hashes[place[0]]
    for column in place[1:]:
        part = part * np.uint64(0x9E3779B97F4A7C15) + hashes[column]
    part = (mix(part) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    new = np.zeros(len(words), np.int64)
    for start, stop in zip(*runs(part[order]), strict=True):
        rows = order[start:stop]
        at = place[:, rows]
        own = np.sort(at, axis=None)
        own = own[runs(own)[0]]
        own = own[own > 0]
        new[own] = np.arange(1, len(own) + 1)
        key = sum(new[column] << (_BITS * (_MAX_WORDS - 1 - n)) for n, column in enumerate(at))
        yield (int(part[rows[0]]), lang, pa.compress(b"\n".join([words[i] for i in own.tolist()]), "zstd", asbytes=True),
               shrink(key), shrink(times[rows]))


def _words_of(run: bytes) -> list[bytes]:
    return pa.decompress(run, zstandard.frame_content_size(run), "zstd", asbytes=True).split(b"\n")


def phrase_counts(docs: DataFrame, longest: int = 3, min_count: int = 10, max_keys: int = 1 << 20, part_bytes: int = 16 << 20) -> DataFrame:
    """(lang, words, times): sequences of up to ``longest`` (at most 3) words that occur ``min_count`` times.

    Rows without ``words`` hold word occurrences of any frequency; their sum is the size of
    a language.  ``max_keys`` bounds the different sequences that a task holds at once.
    """
    if not 1 <= longest <= _MAX_WORDS:
        raise ValueError(f"phrases can have 1 to {_MAX_WORDS} words")
    parts = 1 + text_bytes(docs) // part_bytes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tries = _Words(), {}

        def total() -> int:
            return sum(t.size for t in tries.values())

        def spilled(share: float) -> Iterator[pa.RecordBatch]:
            """The largest subtrees as runs, until ``share`` of the keys is left."""
            listed, hashes = [b"", *words], np.array(words.hashes, np.uint64)
            for lang, trie in tries.items():
                keys, times = trie.spill(int(trie.size * share))
                if len(keys):
                    rows = list(_deal(lang, keys, times, listed, hashes, parts))
                    kinds = (pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                     ["part", "lang", "words", "keys", "times"])

        for batch in batches:
            for lang, texts in _by_lang(batch):
                found, piece = _slice_words(texts)
                if not len(found):
                    continue
                if len(words) + len(found.dictionary) >= 1 << _BITS or words.bytes > 64 << 20 or len(words) > max_keys:
                    yield from spilled(0)
                    words, tries = _Words(), {}
                ids = np.fromiter(map(words.__getitem__, found.dictionary.to_pylist()), np.int64, len(found.dictionary))
                tries.setdefault(lang, HatTrie()).add(_keys(ids[found.indices.to_numpy()], piece, longest))
                if total() > max_keys:
                    yield from spilled(0.5)
        yield from spilled(0)

    def merge(table: pa.Table) -> pa.Table:
        """Total counts of a partition's phrases, from runs of one language."""
        texts = [_words_of(w) for w in table["words"].to_pylist()]
        sizes = [len(t) for t in texts]
        coded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
        places = np.split(coded.indices.to_numpy().astype(np.int64) + 1, np.cumsum(sizes)[:-1])
        columns = np.concatenate([np.append(0, ids)[_columns(grow(k, np.int64))] for ids, k in zip(places, table["keys"].to_pylist(), strict=True)], 1)
        times = np.concatenate([grow(t, np.int64) for t in table["times"].to_pylist()])
        total = int(times[columns[1] == 0].sum())
        key, base = columns[0], len(coded.dictionary) + 1
        for column in columns[1:]:
            if int(key.max()) >= 2**62 // base:
                key = np.unique(key, return_inverse=True)[1]
            key = key * base + column
        order = np.argsort(key)
        first, _ = runs(key[order])
        sums = np.add.reduceat(times[order], first)
        often = np.flatnonzero(sums >= min_count)
        names = [b""] + coded.dictionary.to_pylist()
        phrases = [[names[i].decode() for i in row if i] for row in columns[:, order[first[often]]].T.tolist()]
        lang = table["lang"][0].as_py()
        return pa.table({"lang": pa.array([lang] * (len(often) + 1), pa.string()), "words": pa.array(phrases + [None], pa.list_(pa.string())),
                         "times": pa.array(np.append(sums[often], total), pa.int64())})

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    return texts.mapInArrow(count, _RUN).groupBy("part", "lang").applyInArrow(merge, "lang string, words array<string>, times bigint")


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 10, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, whose parts most often occur together.

    ``docs`` has ``lang`` and ``text``; a null ``lang`` counts as ``und``, a null text as empty.
    With ``a`` occurrences of a phrase and ``l`` and ``r`` of its parts before and after a cut, its
    score is a*a/(l*r) in millionths, rounded down, at the cut where that is lowest.  Phrases
    that occur fewer than ``min_count`` times are left out, and so are those of which at least
    ``covered_percent`` lie within one longer phrase.  ``n`` is the number of words of the language.
    """
    counts = stored(phrase_counts(docs, _MAX_WORDS, min_count), "phrase_counts")
    totals = counts.filter("words is null").groupBy("lang").agg(F.sum("times").alias("n"))
    known = counts.filter("words is not null").select("lang", "words", F.array_join("words", " ").alias("phrase"), F.col("times").alias("a"))
    phrases = known.filter(F.size("words") > 1)

    def part(name: str, times: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(name), F.col("a").alias(times))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    # Counts of up to 14 digits keep all products within 38.
    score = F.expr("1000000 * cast(a as decimal(14)) * cast(a as decimal(14)) div (cast(l as decimal(14)) * cast(r as decimal(14)))")
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("lowest")))
    # A sequence is at least as frequent as any longer one around it, so those with one word more decide.
    longer = (phrases.filter(F.size("words") > 2)
              .select("lang", "a", F.explode(F.array(*[F.slice("words", F.lit(i), F.size("words") - 1) for i in (1, 2)])).alias("inner"))
              .groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("a").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"))
