"""Staged values follow the JSON grammar: numbers, whole numbers and repeated keys."""

from playmart.schemas import STAGING_SONGS
from playmart.plans.loading import parse_song_docs


def test_numbers_and_repeated_keys(spark):
    # Made-up records, some with values that only look like numbers.
    bodies = ['{"song_id":"S","song_id":"T"}', '{"duration":"12d"}', '{"duration":"0x1p3"}', '{"year":1.0000000001}',
              '{"year":"2001.0","duration":"1.5e2"}']
    docs = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "path string, body string")
    got = {r["path"]: r for r in parse_song_docs(docs).collect()}
    assert [got[str(i)]["reason"] for i in range(5)] == [None, "type", "type", "type", None]
    assert got["4"]["year"] == 2001 and got["4"]["duration"] == 150.0
    assert set(STAGING_SONGS.columns) <= set(got["0"].asDict())


def test_whole_numbers_are_told_by_all_their_digits(spark):
    # Made-up numbers in the notations that JSON allows, quoted: Spark reads unquoted ones with an exponent as doubles.
    numbers = {"1.00000000000000000000001e0": None, "1.5e1": 15, "1500e-2": 15, "1501e-2": None, "0.0e-9": 0, "2.50E+1": 25, "-7.0": -7,
               "1e-400": None, "1e400": None, "20e-1": 2, "1e99999999999999999999": None}
    docs = spark.createDataFrame([(n, '{"year":"%s"}' % n) for n in numbers], "path string, body string")
    assert {r["path"]: None if r["reason"] else r["year"] for r in parse_song_docs(docs).collect()} == numbers
