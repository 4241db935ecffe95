"""Near-miss matching against brute force; approximate queries against exact values."""

from __future__ import annotations

import math
import unicodedata

from playmart import jobs
from playmart.sources import staged as st


def _loose(s):
    return None if s is None else unicodedata.normalize("NFC", s).strip().casefold()


def test_near_miss_matches_brute_force(spark, sf01):
    events = st.staged_events(spark, sf01).collect()
    songs = st.staged_songs(spark, sf01).collect()
    exact = {(s.title, s.artist_name, s.duration) for s in songs}
    loose = [(_loose(s.title), _loose(s.artist_name), s.duration) for s in songs if s.duration is not None]
    want = {}
    for e in events:
        if e.page != "NextSong":
            continue
        k = (e.song, e.artist, e.length)
        if None not in k and k in exact:
            continue
        ls, la = _loose(e.song), _loose(e.artist)
        if ls is None or la is None or e.length is None:
            continue
        if any(ls == t and la == a and abs(e.length - d) <= 0.01 for t, a, d in loose):
            want[k] = want.get(k, 0) + 1
    got = {(r.song, r.artist, r.length): r.events for r in jobs.near_miss_song_matches(spark, sf01).collect()}
    assert got == want
    assert got, "the test data plants near misses"


def test_approx_distinct_listeners_within_five_percent(spark, sf01):
    from pyspark.sql import functions as F
    from playmart.functions.time import millis_to_date
    ev = st.staged_events(spark, sf01)
    exact = {
        r.day: r.n for r in ev.where((F.col("page") == "NextSong") & F.col("userid").isNotNull() & F.col("ts").isNotNull())
        .groupBy(millis_to_date("ts").alias("day")).agg(F.countDistinct("userid").alias("n")).collect()
    }
    got = {r.day: r.approx_listeners for r in jobs.approx_distinct_listeners_daily(spark, sf01).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_heavy_hitters(spark, sf01):
    from playmart.plans import analytics, star
    ev, so = st.staged_events(spark, sf01), st.staged_songs(spark, sf01)
    counts = {r.title: r.play_count for r in analytics.top_songs_counts(star.songplay_rows(ev, so), so).collect()}
    total = sum(counts.values())
    got = {r.title: r.est_play_count for r in jobs.approx_top_songs(spark, sf01).collect()}
    for title, n in counts.items():
        if n >= 0.01 * total:
            assert title in got
        if n < 0.005 * total:
            assert title not in got
    for title, est in got.items():
        assert abs(est - counts[title]) <= 0.001 * total


def _rank_ok(values, q, v):
    """The value's rank range covers the exact rank of quantile q within 1% of n."""
    xs = sorted(values)
    n = len(xs)
    lo = sum(1 for x in xs if x < v)
    hi = sum(1 for x in xs if x <= v)
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_quantiles_within_one_percent_of_rank(spark, sf01):
    from pyspark.sql import functions as F
    ev = st.staged_events(spark, sf01)
    lengths = [r.length for r in ev.where((F.col("page") == "NextSong") & F.col("length").isNotNull()).collect()]
    got = {r.quantile: r.value for r in jobs.approx_play_length_quantiles(spark, sf01).collect()}
    assert sorted(got) == [0.25, 0.5, 0.75, 0.99]
    for q, v in got.items():
        assert _rank_ok(lengths, q, v)
    sessions = [r.events for r in jobs.session_summary(spark, sf01).collect()]
    got = {r.quantile: r.value for r in jobs.approx_session_length_quantiles(spark, sf01).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        assert not math.isnan(v) and _rank_ok(sessions, q, v)
