"""JSON staging against a brute-force Python loader, plus a JSON round trip."""

from __future__ import annotations

import json
import tempfile

import pytest

from playmart.plans import loading
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.sources import staged as st
from tests import json_bruteforce as ref


def _event_fields(paths_rows):
    kinds = {f.name: f.dataType.simpleString() for f in STAGING_EVENTS.schema.fields}
    fields = []
    for pos, _, path in sorted(paths_rows):
        col = STAGING_EVENTS.columns[pos - 1]
        fields.append((col, path[3:-2], kinds[col], STAGING_EVENTS.width_of(col)))
    return fields


def _song_fields():
    return [(f.name, f.name, f.dataType.simpleString(), STAGING_SONGS.width_of(f.name))
            for f in STAGING_SONGS.schema.fields]


def _spark_rows(parsed, keys, spec):
    return sorted(
        tuple(r[k] for k in keys) + (r.reason,) + tuple(None if r.reason else r[c] for c in spec.columns)
        for r in parsed.collect()
    )


def _python_rows(records, keys, text, fields, spec):
    out = []
    for r in records:
        row, reason = ref.stage(r[text], fields)
        if reason == "blank":
            continue
        out.append(tuple(r[k] for k in keys) + (reason,) + tuple((row or {}).get(c) for c in spec.columns))
    return sorted(out)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_log_lines_match_python(spark, which):
    from tests.conftest import data_dir
    folder = data_dir(which)
    lines, paths = st.log_lines(spark, folder), st.event_paths(spark, folder)
    parsed = loading.parse_log_lines(lines, paths)
    fields = _event_fields([tuple(r) for r in paths.collect()])
    want = _python_rows(lines.collect(), ["path", "line_no"], "line", fields, STAGING_EVENTS)
    assert _spark_rows(parsed, ["path", "line_no"], STAGING_EVENTS) == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_song_docs_match_python(spark, which):
    from tests.conftest import data_dir
    docs = st.song_docs(spark, data_dir(which))
    parsed = loading.parse_song_docs(docs)
    want = _python_rows(docs.collect(), ["path"], "body", _song_fields(), STAGING_SONGS)
    assert _spark_rows(parsed, ["path"], STAGING_SONGS) == want


def test_conversion_rules(spark):
    # Made-up records exercising each conversion rule.
    records = [
        ("a", '{"song_id":"S","duration":"12.5","year":"1991","num_songs":2.0}'),
        ("b", '{"song_id":"S","year":1.5}'),
        ("c", '{"song_id":"S","year":true}'),
        ("d", '{"song_id":"S","year":""}'),
        ("e", '{"song_id":"S","num_songs":3000000000}'),
        ("f", '  {"song_id":"S"}\n\n'),
        ("g", '{"song_id":"S"'),
        ("h", '[1, 2]'),
        ("i", '{"song_id":"S","title":"Jalape\\u00f1o"}'),
        ("j", '{"song_id":"S","duration":1e400}'),
        ("k", '{"SONG_ID":"S"}'),
        ("l", '{"song_id":"S"} {"title":"t"}'),
        ("m", '{"song_id":"S"},{"title":"t"}'),
        ("n", '{"song_id":"S"}]}'),
    ]
    docs = spark.createDataFrame(records, "path string, body string")
    got = {r.path: r for r in loading.parse_song_docs(docs).collect()}
    assert got["a"].reason is None and got["a"].duration == 12.5 and got["a"].year == 1991 and got["a"].num_songs == 2
    assert got["b"].reason == "type"
    assert got["c"].reason == "type"
    assert got["d"].reason is None and got["d"].year is None
    assert got["e"].reason == "type"
    assert got["f"].reason is None and got["f"].song_id == "S"
    assert got["g"].reason == "malformed"
    assert got["h"].reason == "malformed"
    assert got["i"].title == "Jalapeño"
    assert got["j"].reason == "type"
    assert got["k"].reason is None and got["k"].song_id is None
    assert got["l"].reason == got["m"].reason == got["n"].reason == "malformed"


def test_late_lines_are_good_lines_filed_later(spark, sf01):
    good, _ = loading.stage_log_lines(st.log_lines(spark, sf01), st.event_paths(spark, sf01),
                                      tempfile.mkdtemp(prefix="playmart-parse-") + "/parsed")
    late = loading.late_log_lines(good).collect()
    assert late
    for r in late:
        assert r.days_late == (r.file_date - r.event_date).days > 0


def test_late_lines_match_python(spark, sf01):
    import datetime as dt
    import re
    lines, paths = st.log_lines(spark, sf01), st.event_paths(spark, sf01)
    fields = _event_fields([tuple(r) for r in paths.collect()])
    want = []
    for r in lines.collect():
        row, reason = ref.stage(r.line, fields)
        if reason is not None or row["ts"] is None:
            continue
        event_date = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(row["ts"] / 1000))).date()
        file_date = dt.date.fromisoformat(re.search(r"\d{4}-\d{2}-\d{2}", r.path).group(0))
        if event_date < file_date:
            want.append((r.path, r.line_no, event_date, file_date, (file_date - event_date).days))
    from playmart import jobs
    got = sorted(tuple(r) for r in jobs.late_log_lines(spark, sf01).collect())
    assert got == sorted(want)
    assert want
