from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, with_extra_columns
from tests.support import at, frame, collect_dicts, collect_tuples
from tillwatch.llm.capture_index import index_captures, url_key
from tillwatch.llm.external_merge import loser_tree_merge, merge_sort
from tillwatch.llm.warc import read_archives, write_archives
from tillwatch.llm.warc_records import decode_record, encode_record, iter_gzip_members

PAGES_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "seen": "timestamp",
}
# All pages here are synthetic. One payload and one URL imitate WARC headers.
HTML_WITH_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
EDGE_CASE_PAGES = [
    ((5, "http://b.example/", HTML_WITH_WARC_HEADER, at()), "revisit", 0),
    (
        (0, "http://a.example/x y\r\nWARC-Type: revisit", HTML_WITH_WARC_HEADER, at(5)),
        "response",
        None,
    ),
    ((None, "http://c.example/é", HTML_WITH_WARC_HEADER, None), "revisit", 0),
    ((7, None, None, None), "response", None),
    ((8, "", "", None), "revisit", 7),
    ((9, "http://a.example/twice", "twice", None), "response", None),
    ((9, "http://a.example/twice", "twice", None), "response", None),
    (
        (10, "http://a.example/long", generate_text("long", 300_000), None),
        "response",
        None,
    ),
]


def make_pages_df(spark, rows):
    return frame(
        spark, PAGES_SCHEMA, [dict(zip(PAGES_SCHEMA, row)) for row in rows]
    ).repartition(3)


def test_archives_round_trip_pages_and_deduplicate_payloads(spark, tmp_path):
    pages_df = make_pages_df(spark, [page for page, _, _ in EDGE_CASE_PAGES])
    pages_df = with_extra_columns(pages_df, "text", "capture", "content", "date")
    write_archives(pages_df, str(tmp_path), captured_at="seen", archive_bytes=400)
    stored_rows = collect_dicts(read_archives(spark, str(tmp_path)))

    def build_expected_row(
        page: tuple, record_type: str, refers_to: int | None
    ) -> tuple:
        payload = (page[2] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored_payload = payload if record_type == "response" else None
        return page[0], record_type, refers_to, len(payload), digest, stored_payload

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    actual = Counter(tuple(row[name] for name in columns) for row in stored_rows)
    assert actual == Counter(build_expected_row(*case) for case in EDGE_CASE_PAGES)
    assert len({row["filename"] for row in stored_rows}) > 3

    by_id = {row["page_id"]: row for row in stored_rows}
    assert (by_id[5]["date"], by_id[7]["date"]) == (
        "2026-01-15T10:00:00Z",
        "1970-01-01T00:00:00Z",
    )
    assert by_id[0]["url"] == "http://a.example/x%20y%0D%0AWARC-Type:%20revisit"
    assert by_id[7]["url"] == by_id[8]["url"] == "about:blank"

    def read_headers(row: dict) -> dict[str, str]:
        member = (tmp_path / row["filename"]).read_bytes()[row["offset"] :][
            : row["length"]
        ]
        version, *lines = (
            gzip.decompress(member).partition(b"\r\n\r\n")[0].decode().split("\r\n")
        )
        assert version == "WARC/1.1"
        return dict(line.split(": ", 1) for line in lines)

    assert (
        read_headers(by_id[5])["WARC-Refers-To"]
        == read_headers(by_id[0])["WARC-Record-ID"]
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(1, "u", "é"), (2, "u", "é"), (3, "u", "e"), (4, "u", "e")]
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    actual = collect_tuples(read_archives(spark, str(tmp_path)), "page_id", "refers_to")
    assert actual == [(1, None), (2, 1), (3, None), (4, None)]


def test_rejects_truncated_and_corrupt_records():
    member = encode_record({"page_id": 1, "url": "u", "date": "d"}, b"payload", None)
    # Simulate a truncated gzip member and corrupt payloads.
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_gzip_members(io.BytesIO(member + member[:-3])))
    for corrupt_payload, expected_error in ((b"PAYLOAD", "digest"), (b"pay", "length")):
        with pytest.raises(ValueError, match=expected_error):
            decode_record(gzip.decompress(member).replace(b"payload", corrupt_payload))


@settings(deadline=None)
@given(st.lists(st.lists(st.text("ab", max_size=3)).map(sorted), max_size=9))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge([iter(run) for run in runs])) == sorted(sum(runs, []))


def test_external_merge_sorts_long_runs_with_many_duplicates(spark):
    lines_df = spark.range(5000, numPartitions=3).selectExpr(
        "string(pmod(hash(id), 40)) AS line"
    )
    merged = collect_tuples(merge_sort(lines_df, n_ranges=4, run_lines=700))
    assert [line for _, _, line in merged] == [
        line for (line,) in collect_tuples(lines_df)
    ]


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@www.Example.org:443/A?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://blog.example.org": "org,example,blog)/",
        "example.org:8080/a b?": "org,example:8080)/a%20b",
        None: ")/",
    }
    urls_df = frame(spark, PAGES_SCHEMA, [{"url": url} for url in expected_keys])
    assert dict(collect_tuples(urls_df, "url", url_key("url"))) == expected_keys


def test_index_orders_captures_per_url_across_range_partitions(spark, tmp_path):
    rng = random.Random(0)
    sites = [rng.choice(["busy", f"site{rng.randrange(40)}"]) for _ in range(900)]
    rows = [
        (page_id, f"http://{site}.example/", str(page_id % 500), at(rng.randrange(300)))
        for page_id, site in enumerate(sites)
    ]
    write_archives(make_pages_df(spark, rows), str(tmp_path), captured_at="seen")
    captures_df = with_extra_columns(
        read_archives(spark, str(tmp_path)), "line", "position"
    )
    index = collect_dicts(
        index_captures(captures_df, n_ranges=8, run_lines=100).orderBy("position")
    )

    expected = sorted(
        (f"example,{site})/", f"{row[3]:%FT%TZ}") for site, row in zip(sites, rows)
    )
    assert [(row["url_key"], row["date"]) for row in index] == expected
    assert [row["position"] for row in index] == list(range(900))
    visit_counts = Counter()
    for row in index:
        visit_counts[row["url_key"]] += 1
        assert row["visit"] == visit_counts[row["url_key"]]


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path))
    assert collect_dicts(index_captures(read_archives(spark, str(tmp_path)))) == []
