"""Every job with a DuckDB statement of its result, at sf0.01."""

from __future__ import annotations

import pytest

from playmart import jobs
from playmart.plans import star
from tests.conftest import assert_numbered_rows, assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (jobs.fact_songplays, star.SONGPLAY_ROWS_SQL),
    (jobs.write_bucketed, star.SONGPLAY_ROWS_SQL),
], ids=["fact_songplays", "write_bucketed"])
def test_numbered_facts_match_sql(spark, sf01, job, sql):
    assert_numbered_rows(job(spark, sf01), sf01, sql)


def test_titled_facts_match_sql(spark, sf01):
    titled = jobs.join_fact_dimension(spark, sf01)
    assert_same_rows(titled.select("song_id", "title"), sf01, jobs.TITLED_PLAYS_SQL)
    assert titled.select("songplay_id").distinct().count() == jobs.fact_songplays(spark, sf01).count()


def test_top_k_rows_come_in_rank_order(spark, sf01):
    rows = [tuple(r) for r in jobs.top_songs(spark, sf01).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
    locs = [tuple(r) for r in jobs.top_locations(spark, sf01).collect()]
    assert locs == sorted(locs, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
