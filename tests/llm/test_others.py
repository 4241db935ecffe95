"""Archives, vector search and chat repair, over small rows made up for the tests."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from playmart.llm import chat, topk, warc


def test_pages_survive_the_archives(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/x y", long), (2, None, long), (3, "http://b", "short"), (4, "http://c", "short"), (5, "http://d", None)]
    rows = warc.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "a")).collect()
    got = {r["record_id"]: r for r in rows}
    assert len(rows) == 5 and all(r["problem"] is None for r in rows)
    assert got["<urn:page:1>"]["refers_to"] == "<urn:page:2>" and got["<urn:page:1>"]["payload_bytes"] == len(long.encode())
    assert bytes(got["<urn:page:2>"]["payload"]).decode() == long
    assert got["<urn:page:5>"]["payload_digest"] == hashlib.sha1(b"").hexdigest()


def test_a_page_with_a_very_long_url_is_kept(spark, tmp_path):
    url = "http://a/" + "x" * 70_000
    pages = spark.createDataFrame([(1, url, "long"), (2, "http://b", "short")], "page_id bigint, url string, html string")
    rows = warc.archive_pages(pages, str(tmp_path / "a")).collect()
    assert {(r["target_uri"], bytes(r["payload"])) for r in rows} == {(url, b"long"), ("http://b", b"short")}


def test_a_gap_in_new_archives_is_an_error(spark):
    # A made-up gap, as the reader reports it.
    records = spark.createDataFrame([("a", 0, 9, None), ("a", 9, 12, "no version line")], "archive string, position bigint, stop bigint, problem string")
    assert warc.without_gaps(records.filter("problem is null")).count() == 1
    with pytest.raises(Exception, match="damaged from byte 9 to 12: no version line"):
        warc.without_gaps(records).select("archive").collect()


def test_salvage_goes_on_after_damage():
    records = [warc.record_bytes(i, "http://a", f"page {i} " * 30, None, "2020-01-01T00:00:00Z") for i in range(4)]
    # The second record is corrupted on purpose.
    hurt = records[1][:40] + b"\x00\xff\x13" + records[1][43:]
    found = list(warc.salvage(records[0] + hurt + records[2] + b"\0" + records[3]))
    assert [f[2] and f[2]["warc-record-id"] for f in found] == ["<urn:page:0>", None, "<urn:page:2>", "<urn:page:3>"]
    assert found[1][0] == len(records[0]) and found[1][1] == len(records[0]) + len(hurt)


def test_top_k_equals_brute_force(spark):
    rows = [(i, [((i * 37 + d * 11) % 23 - 11) / 8 for d in range(5)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)]  # ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 5), (903, [float("inf")] * 5)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>"))
    got = {(r["query_id"], r["rank"], r["vec_id"], r["score"])
           for r in topk.top_k(vectors, F.col("vec_id") % 100 == 0, k=6, pivots=4, annulus_rows=40, query_rows=2).collect()}
    whole = {i: [int(x * 1024 // 1) for x in v] for i, v in rows}
    want = set()
    for q in (0, 100, 200, 300):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:6])}
    assert got == want


def test_repair_is_the_cheapest():
    cost, _ = chat._steps()
    for codes in itertools.product(range(4), repeat=4):
        cheapest = min(
            sum(cost[r, a, b] for r, a, b in zip(codes, (0, *path), path, strict=False)) + chat._CLOSING[path[-1]][0]
            for path in itertools.product((1, 2, 3), repeat=4))
        assert chat.repair(list(codes))[0] == cheapest


def test_chats_are_the_same_in_any_segments(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", "<|end|>"), (1, 3, "bot", None), (1, 3, "user", "x"),
             (2, 0, "assistant", "a"), (2, None, None, ""), (3, 5, "system", "s")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")

    def rendered(segment: int) -> dict[int, str]:
        rows = sorted(chat.format_chats(frame, segment).collect(), key=lambda r: (r["conv_id"], r["position"]))
        assert len(rows) == len(turns)
        return {k: "".join(r["rendered"] for r in g) for k, g in itertools.groupby(rows, key=lambda r: r["conv_id"])}

    assert rendered(1) == rendered(1000)
    assert rendered(1000)[1].startswith("<|user|>\nhi\n\nthere<|end|>\n<|assistant|>\n< |end|>")


def test_repeated_pages_and_pages_without_an_id(spark, tmp_path):
    a, b = "<p>a</p>" * 200, "<p>b</p>" * 200
    pages = [(1, "u", a), (1, "u", a), (1, "u", b), (2, "u", a), (None, None, a), (None, "u", "short")]
    rows = warc.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "a")).collect()
    got = sorted((r["record_id"], r["refers_to"] or "", r["payload_bytes"]) for r in rows)
    assert got == [("<urn:page:1>", "", len(b)), ("<urn:page:1>", "<urn:page:2>", len(a)), ("<urn:page:1>", "<urn:page:2>", len(a)),
                   ("<urn:page:2>", "", len(a)), ("<urn:page:unknown>", "", 5), ("<urn:page:unknown>", "", len(a))]


def test_repeated_vectors_and_vectors_without_an_id(spark):
    rows = [(None, [9.0]), (0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [1.0])]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), 1)
    found = topk.top_k(vectors, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 2), (1, 2), (2, 1)]
