"""Refreshed and corrected tables against a full load of the same files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart import jobs
from playmart.plans import pipeline, refresh
from playmart.schemas import SONGPLAYS
from playmart.session import DataQualityError
from playmart.sources.tables import Warehouse
from tests.conftest import rows_of


def _contents(wh):
    """All rows of all tables, fact ids aside."""
    return {spec.name: rows_of(wh.read(spec.name).drop("songplay_id")) for spec in pipeline.ETL_TABLES + pipeline.QUARANTINES}


def _full_load(spark, raw):
    wh = jobs.new_warehouse(spark, "full")
    pipeline.run_etl(wh, raw)
    return wh


def _ids(wh):
    return {tuple(r)[1:]: r["songplay_id"] for r in wh.read(SONGPLAYS.name).collect()}


def _early(raw, docs_before="song_data/I"):
    return pipeline.RawInputs(pipeline.log_files_up_to(raw.lines, "2018-12-31"), raw.paths, raw.docs.where(F.col("path") < docs_before))


@pytest.fixture(scope="module")
def full(spark, sf001):
    return _contents(_full_load(spark, jobs._raw(spark, sf001)))


def test_new_files_reach_all_tables_once(spark, sf001, full):
    raw = jobs._raw(spark, sf001)
    wh = _full_load(spark, _early(raw))
    before = _ids(wh)
    refresh.take_in_new_files(wh, raw)
    assert _contents(wh) == full
    after = _ids(wh)
    assert before.items() <= after.items() and len(after) > len(before)
    assert sorted(after.values()) == list(range(1, len(after) + 1))
    refresh.take_in_new_files(wh, raw)
    assert _ids(wh) == after


def test_a_stopped_refresh_is_completed_or_repeated(spark, sf001, full, monkeypatch):
    raw = jobs._raw(spark, sf001)
    wh = _full_load(spark, _early(raw))
    before = _contents(wh)

    def stop(*args):
        raise pipeline.StopRequested("stopped")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "release", stop)
        with pytest.raises(pipeline.StopRequested):
            refresh.take_in_new_files(wh, raw)
    assert _contents(wh) == before
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "forget_batches", lambda self, name, batches: stop() if name == "users" and batches else None)
        with pytest.raises(pipeline.StopRequested):
            refresh.take_in_new_files(wh, raw)
    refresh.take_in_new_files(wh, raw)
    assert _contents(wh) == full


def test_a_missing_name_stops_the_refresh(spark, sf001):
    raw = jobs._raw(spark, sf001)
    wh = _full_load(spark, _early(raw))
    before = _contents(wh)
    # A made-up event of a new user without a first name.
    line = '{"userId":"987654","lastName":"X","level":"free","page":"Home","ts":1546400000000}'
    lines = raw.lines.unionByName(spark.createDataFrame([("log_data/2019/01/2019-01-02-events-999.json", 1, line)], raw.lines.schema))
    with pytest.raises(DataQualityError, match="first_name"):
        refresh.take_in_new_files(wh, pipeline.RawInputs(lines, raw.paths, raw.docs))
    assert _contents(wh) == before


def test_corrected_files_replace_what_they_gave(spark, sf001):
    raw = jobs._raw(spark, sf001)
    wh = _full_load(spark, _early(raw))
    refresh.take_in_new_files(wh, raw)
    before = _ids(wh)
    wrong = F.col("path").contains("2018-12-")
    corrected = raw.lines.where(wrong & (F.col("line_no") % 2 == 0))
    now = pipeline.RawInputs(raw.lines.where(~wrong).unionByName(corrected), raw.paths, raw.docs)
    want = _contents(_full_load(spark, now))
    for _ in range(2):  # repeating it changes nothing
        refresh.reload_log_files(wh, raw.lines.where(wrong), corrected, raw.paths)
        assert _contents(wh) == want
        after = _ids(wh)
        assert len(after) < len(before) and all(before[k] == v for k, v in after.items() if k in before)


def _stored_users(wh):
    """User ids in any file below the warehouse and the scratch folders of this session."""
    import glob
    import os

    import pyarrow.parquet as pq
    found = set()
    for path in glob.glob(os.path.join(os.path.dirname(wh.root.replace("file:", "")), "**", "*.parquet"), recursive=True):
        file = pq.ParquetFile(path)
        for name in {"userid", "user_id"} & set(file.schema_arrow.names):
            found |= set(file.read([name])[name].to_pylist())
    return found


def test_erased_users_leave_no_trace(spark, sf001, tmp_path, monkeypatch):
    from playmart import session
    monkeypatch.setattr(session, "checkpoint_dir", lambda spark: str(tmp_path))
    wh = jobs._filled_warehouse(spark, sf001, "erase")
    events = jobs._events(spark, sf001)
    erased = events.where("page = 'Cancellation Confirmation' and userid is not null").select("userid").distinct()
    gone = {r[0] for r in erased.collect()} or {events.where("userid is not null").first()["userid"]}
    ids = _ids(wh)
    refresh.erase_users(wh, spark.createDataFrame([(u,) for u in gone], "userid int"))
    assert gone and not gone & _stored_users(wh)
    left = events.where(F.col("userid").isNull() | ~F.col("userid").isin(*gone))
    fresh = jobs.new_warehouse(spark, "left")
    pipeline.build_star(fresh, left, jobs._songs(spark, sf001))
    assert rows_of(wh.read("staging_events")) == rows_of(left)
    for spec in pipeline.STAR_ORDER:
        assert rows_of(wh.read(spec.name).drop("songplay_id")) == rows_of(fresh.read(spec.name).drop("songplay_id")), spec.name
    assert _ids(wh).items() <= ids.items()


def test_a_clean_up_keeps_current_tables(spark, sf001, full):
    rows = {r["table_name"]: r for r in jobs.clean_up_storage(spark, sf001).collect()}
    assert all(r["row_count"] == len(full[name]) for name, r in rows.items())
    assert all(r["deleted_files"] > 0 for r in rows.values())
    raw = jobs._raw(spark, sf001)
    wh = _full_load(spark, _early(raw))
    refresh.clean_up(wh)
    refresh.take_in_new_files(wh, raw)
    refresh.clean_up(wh)
    assert _contents(wh) == full
    assert {r["deleted_files"] for r in refresh.clean_up(wh).collect()} == {0}
