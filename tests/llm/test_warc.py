import gzip
import hashlib
from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import BASE_TIMESTAMP, assert_same_rows, make_df, load
from tourmart.llm.capture_index import index_captures, url_key
from tourmart.llm.jobs import archive_pages
from tourmart.llm.loser_tree import merge_runs
from tourmart.llm.warc import read_warc, write_warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
# Synthetic pages, some of which contain WARC delimiters.
EDGE_CASE_PAGES = [
    *[(n, f"http://example.org/{n}", "é" * 500) for n in (1, 9, 4, 4, None)],
    *[(n, "http://example.org/small", "x" * 999) for n in (2, 3)],
    *[(5, "http://example.org/twice", "y" * 1000)] * 2,
    (4, "http://example.org/other", "another page with a used id"),
    (6, None, None),
    (7, "http://example.org/a b\r\nWARC-Type: revisit", ""),
    (8, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"),
]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        latest_id = max(
            n
            for n, _, other_html in pages
            if n is not None and (other_html or "") == (html or "")
        )
        is_revisit = len(payload) >= 1000 and page_id != latest_id
        type_and_ref = ("revisit", latest_id) if is_revisit else ("response", None)
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


def test_edge_case_pages_round_trip(spark, tmp_path, either_size):
    warc_dir = str(tmp_path / "warc")
    write_warc(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES)),
        warc_dir,
        records_per_file=2,
    )
    records = read_warc(spark, warc_dir)
    assert_same_rows(
        index_captures(records).select(*COLUMNS),
        list(expected_records(EDGE_CASE_PAGES)),
    )
    responses = records.filter("record_type = 'response'").collect()
    assert {bytes(row.payload) for row in responses} == {
        (p[2] or "").encode() for p in EDGE_CASE_PAGES
    }


def test_records_are_gzip_members_and_revisits_reference_responses(spark, tmp_path):
    write_warc(
        make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES[:2]).coalesce(1),
        str(tmp_path / "warc"),
    )
    headers = {}
    for row in read_warc(spark, str(tmp_path / "warc")).collect():
        content = Path(row.archive.removeprefix("file:")).read_bytes()
        record = gzip.decompress(content[row.offset : row.offset + row.length])
        header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers[row.record_type] = fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
    assert headers["revisit"]["WARC-Refers-To"] == headers["response"]["WARC-Record-ID"]


def test_record_over_16_mb_round_trips(spark, tmp_path):
    pages = (
        spark.range(2)
        .coalesce(1)
        .selectExpr(
            "id AS page_id", "'u' AS url", "repeat('ab', 9000000 * int(1 - id)) AS html"
        )
    )
    write_warc(pages, str(tmp_path / "warc"))
    sizes = read_warc(spark, str(tmp_path / "warc"), payloads=False).select(
        *COLUMNS[:2]
    )
    assert_same_rows(sizes, [(0, 18_000_000), (1, 0)])


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\n\r\n")[:-3])
    with pytest.raises(PythonException, match="ends inside"):
        read_warc(spark, str(tmp_path)).collect()


def test_capture_index_is_sorted_across_runs_and_ranges(spark, tmp_path, as_if_large):
    urls = ["http://www.example.org/hot/"] * 3 + ["https://a.example.com/?b=1&a=2"]
    rows = [
        (n, urls[n % 4], "", BASE_TIMESTAMP + timedelta(hours=n * 7 % 23))
        for n in range(90)
    ]
    pages = make_df(spark, f"{PAGES_SCHEMA}, seen timestamp", rows).repartition(5)
    write_warc(pages, str(tmp_path / "warc"), col("seen"))
    index = index_captures(read_warc(spark, str(tmp_path / "warc")))
    sorted_rows = sorted(rows, key=lambda row: ("hot" in row[1], row[3], row[0]))
    assert_same_rows(
        index.select("position", "page_id"),
        list(enumerate((r[0] for r in sorted_rows), 1)),
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@www.Example.org:443/a/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "example.org/a/b": "org,example)/a/b",
        None: ")/",
    }
    urls = make_df(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected_keys


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_loser_tree_merge_is_stable():
    assert list(map(type, merge_runs([[1.0], [True], [1]]))) == [float, bool, int]


def test_empty_input(spark, tmp_path):
    write_warc(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "warc"))
    assert index_captures(read_warc(spark, str(tmp_path / "warc"))).isEmpty()


def test_archive_pages_on_sample_pages(spark, small_tables):
    pages = [tuple(row.values()) for row in load(small_tables, "pages")]
    result = archive_pages(spark, small_tables).select(*COLUMNS)
    assert_same_rows(result, list(expected_records(pages)))
