import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, lit

from fakesift.llm import queries, queries_sql, warc
from fakesift.llm.kernels import archives
from fakesift.sources.frames import create_small_df
from tests.comparing import assert_matches_sql, index_by_key, collect_rows
from tests.llm.corpora import generate_text, read_table_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def make_warc_record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def run_normalization(spark, tmp_path, sources: dict[str, bytes]) -> dict[str, dict]:
    for name, content in sources.items():
        (tmp_path / name).write_bytes(content)
    paths = create_small_df(
        spark,
        [(f"file://{tmp_path / name}",) for name in sources] * 2 + [(None,)],
        "path string",
    )
    reports = index_by_key(
        warc.normalize_archives(paths, str(tmp_path / "out")), "source"
    )
    return {source.rpartition("/")[2]: report for source, report in reports.items()}


def test_each_record_is_written_as_indexed_gzip_member(spark, tmp_path):
    records = [
        make_warc_record(block)
        for block in (
            b"",
            WARC_LIKE_PAYLOAD.encode(),
            bytes(range(256)) * 9_000,
            b"last",
        )
    ]
    report = run_normalization(
        spark, tmp_path, {"crawl.warc.gz": gzip.compress(b"".join(records))}
    )["crawl.warc.gz"]
    content = (tmp_path / "out" / report["archive"]).read_bytes()
    assert (report["n_records"], report["n_bytes"], report["damage"]) == (
        4,
        len(content),
        None,
    )
    assert gzip.decompress(content) == b"".join(records)
    index = warc.read_index(spark, str(tmp_path / "out"))
    for entry, expected in zip(
        collect_rows(index.orderBy("offset")), records, strict=True
    ):
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(content[entry["offset"] :][: entry["length"]])
            == expected
        )
        assert decompressor.eof and not decompressor.unused_data
    fetched = collect_rows(
        warc.read_records(index.orderBy(desc("offset")).limit(2), str(tmp_path / "out"))
    )
    assert [row["payload"] for row in fetched] == [b"last", bytes(range(256)) * 9_000]


def test_handles_alternate_framing_and_corrupt_archives(spark, tmp_path):
    two_records = make_warc_record(b"one") + make_warc_record(
        generate_text(1, 50_000).encode()
    )
    # The last five files are corrupted on purpose.
    sources = {
        "plain.warc": two_records,
        "_members.gz": gzip.compress(two_records[:20])
        + gzip.compress(two_records[20:]),
        "bare line ends": b"WARC/1.0\nContent-Length: 1\n\nx\n\n",
        "empty": b"",
        "cut.gz": gzip.compress(two_records)[:-5_000],
        "short": two_records[:-100],
        "page.gz": gzip.compress(b"<html>"),
        "unsized": b"WARC/1.0\r\nContent-Length: -1\r\n\r\n",
        "endless": b"WARC/1.0\r\nContent-Length: 999999999999999\r\n\r\nx",
    }
    reports = run_normalization(spark, tmp_path, sources)
    assert [reports[name]["n_records"] for name in sources] == [
        2,
        2,
        1,
        0,
        1,
        1,
        0,
        0,
        0,
    ]
    assert [bool(reports[name]["damage"]) for name in sources] == [False] * 4 + [
        True
    ] * 5
    assert (
        warc.read_records(
            warc.read_index(spark, str(tmp_path / "out")), str(tmp_path / "out")
        ).count()
        == 7
    )
    with pytest.raises(FileExistsError):
        run_normalization(spark, tmp_path, sources)


def test_failed_write_leaves_no_file_and_retry_is_idempotent(tmp_path):
    def failing_stream():
        yield make_warc_record(b"one")
        raise ConnectionError

    source = tmp_path / "whole.gz"
    with pytest.raises(ConnectionError):
        archives.write_stream(str(source), failing_stream(), 1)
    assert not source.exists()
    archives.write_stream(str(source), [make_warc_record(b"one")], 1)
    outputs = []
    for _ in range(2):
        archives.normalize(str(source), str(tmp_path / "members.gz"), 4)
        outputs.append((tmp_path / "members.gz").read_bytes())
    assert outputs[0] == outputs[1]


def test_edge_case_pages_round_trip(spark, tmp_path, either_size):
    long_html = "é😀" * 400_000
    rows = [(page_id, "http://hot.test/", "same page") for page_id in range(40, 10, -1)]
    rows += [
        (1, "http://a.test/\r\nX: y", WARC_LIKE_PAYLOAD),
        (1, "http://a.test/\r\nX: y", WARC_LIKE_PAYLOAD),
        (-2, None, long_html),
    ]
    rows += [
        (3, "u", None),
        (4, "u", ""),
        (None, "u", "same page"),
        (None, None, "only here"),
    ]
    fetched_at = datetime(2025, 3, 1, 12, 30, tzinfo=UTC)
    records = warc.build_page_records(
        with_conflicting_columns(create_small_df(spark, rows, PAGE_SCHEMA)),
        1,
        lit(fetched_at),
    )
    output_dir = str(tmp_path / "indexed")
    warc.normalize_archives(
        warc.write_archives(records, str(tmp_path / "whole")), output_dir
    )
    id_columns = {
        "id": warc.parse_page_id("record_id"),
        "original": warc.parse_page_id("refers_to"),
    }
    actual = collect_rows(
        warc.read_records(warc.read_index(spark, output_dir), output_dir).withColumns(
            id_columns
        )
    )

    responses = [row for row in actual if row["record_type"] == "response"]
    expected = [
        (11, "same page"),
        (1, WARC_LIKE_PAYLOAD),
        (1, WARC_LIKE_PAYLOAD),
        (-2, long_html),
        (3, ""),
        (4, ""),
        (None, "only here"),
    ]
    assert sorted(
        ((row["id"], row["payload"].decode()) for row in responses), key=str
    ) == sorted(expected, key=str)
    for row in responses:
        assert (
            row["stated_digest"]
            == "sha1:"
            + base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode()
        )
    revisits = [
        (row["original"], row["payload"])
        for row in actual
        if row["record_type"] == "revisit"
    ]
    assert revisits == [(11, b"")] * 30
    assert {row["url"] for row in actual if row["id"] in (1, -2)} == {
        "http://a.test/X: y",
        None,
    }
    assert {row["fetched_at"] for row in actual} == {fetched_at}


@pytest.mark.parametrize("htmls", [[], ["a", None, "a", "", "b"]])
def test_query_handles_empty_input_and_duplicate_pages(spark, tmp_path, htmls):
    texts = pa.array(htmls, pa.string())
    pages = pa.table(
        {
            "page_id": pa.array(range(len(htmls)), pa.int64()),
            "url": texts,
            "html": texts,
        }
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    assert_matches_sql(
        queries.archived_pages(spark, str(tmp_path)),
        queries_sql.ARCHIVED_PAYLOADS,
        str(tmp_path),
    )


def test_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.archived_pages(spark, small_dir),
        queries_sql.ARCHIVED_PAYLOADS,
        small_dir,
    )


def test_query_matches_brute_force(spark, small_dir, tmp_path):
    pages = read_table_rows(small_dir, "pages")
    htmls = [
        None,
        "",
        "Größe 😀",
        WARC_LIKE_PAYLOAD,
        WARC_LIKE_PAYLOAD,
        pages[0]["html"],
    ]
    pages += [
        {"page_id": -i, "url": None, "html": html}
        for i, html in enumerate(htmls, start=1)
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    expected, first_id_by_payload = [], {}
    for page_id, payload in sorted(
        (page["page_id"], (page["html"] or "").encode()) for page in pages
    ):
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    assert (
        sorted(
            tuple(row.values())
            for row in collect_rows(queries.archived_pages(spark, str(tmp_path)))
        )
        == expected
    )
