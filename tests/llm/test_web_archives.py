import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from rinkflow.folders import StorageFolder
from rinkflow.llm.captures import (
    archive_pages,
    build_capture_index,
    merge_sorted_runs,
    url_key,
)
from rinkflow.llm.warc import read_records, write_archives
from tests.llm.support import generate_prose, read_rows, collect_rows
from tests.support.comparison import assert_same_rows

PAYLOAD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


@pytest.fixture
def archived(spark, output_dir):
    """Return a function that archives (id, url, html, time) rows and builds their capture index."""

    def archive_and_index(rows, **options):
        pages_df = spark.createDataFrame(
            rows, "page_id long, url string, html string, at timestamp"
        )
        pages_df = pages_df.selectExpr(
            "*", "1 AS digest", "2 AS id", "3 AS payload"
        ).repartition(3)
        write_archives(
            pages_df, StorageFolder(spark, output_dir), time_column="at", **options
        )
        return build_capture_index(StorageFolder(spark, output_dir), merge_captures=20)

    return archive_and_index


def test_round_trip_stores_duplicate_pages_as_revisits(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = []
    first_id_by_payload = {}
    for page in sorted(read_rows(data_dir, "pages"), key=lambda page: page["page_id"]):
        payload = page["html"].encode()
        page_id = page["page_id"]
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert_same_rows(
        collect_rows(archive_pages(spark, data_dir), *PAYLOAD_COLUMNS), expected
    )


def test_edge_case_pages_round_trip(archived):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_prose(300_000, "long")
    # This synthetic payload and URL mimic WARC record delimiters and headers.
    framing_html = "\r\n\r\nWARC/1.1\r\n\r\n"
    bad_url = "http://a.example/ é\r\nWARC-Type: revisit"
    pages = [
        (7, None, duplicate_html, "revisit", 3),
        (3, bad_url, duplicate_html, "response", None),
        (3, bad_url, duplicate_html, "response", None),
        (None, "", duplicate_html, "revisit", 3),
        (1, "http://[", short_html, "response", None),
        (2, "x", short_html, "response", None),
        (4, "x", None, "response", None),
        (5, "x", framing_html, "response", None),
        (6, "x", long_html, "response", None),
    ]
    expected = [
        (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        for page_id, _, html, *record_fields in pages
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(
        collect_rows(archived([(*page[:3], None) for page in pages]), *PAYLOAD_COLUMNS),
        expected,
    )


def test_index_is_sorted_across_archives_and_offsets_locate_records(
    archived, output_dir
):
    rng = random.Random(0)
    urls = ["http://www.hot.example/", "https://hot.example#top"] * 10
    urls += [f"http://site{n}.example/page" for n in range(20)]
    timestamps = [
        datetime(2026, 3, 8, *divmod(n, 60), tzinfo=UTC)
        for n in rng.sample(range(600), 200)
    ]
    rows = [
        (n, rng.choice(urls), generate_prose(30, n), timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    index = archived(rows, archive_bytes=8000).sort("index_position").collect()

    rows.sort(key=lambda row: (url_key(row[1]), row[3]))
    assert [
        (c.index_position, c.page_id, c.captured_at.replace(tzinfo=UTC)) for c in index
    ] == [(position, row[0], row[3]) for position, row in enumerate(rows)]
    keys = [capture.url_key for capture in index]
    assert [capture.visit for capture in index] == [
        keys[:n].count(keys[n]) for n in range(200)
    ]
    assert len({capture.archive for capture in index}) > 8
    for capture, row in zip(index, rows):
        gzip_member = Path(output_dir, capture.archive).read_bytes()[capture.offset :][
            : capture.length
        ]
        record = gzip.decompress(gzip_member)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"{row[2]}\r\n\r\n".encode()
        )


def test_orphan_files_are_ignored_and_archives_are_not_overwritten(
    spark, archived, output_dir
):
    (capture,) = archived([(1, "x", "page", None)]).collect()
    content = Path(output_dir, capture.archive).read_bytes()
    Path(output_dir, "left-by-a-lost-task.warc.gz").write_bytes(content[:-5])
    assert build_capture_index(StorageFolder(spark, output_dir)).count() == 1
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(content[:-5])))
    with pytest.raises(FileExistsError):
        archived([])


def test_empty_table(archived):
    assert archived([]).collect() == []


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_runs(n_runs):
    rng = random.Random(n_runs)
    runs = [sorted(rng.choices(range(30), k=rng.randrange(12))) for _ in range(n_runs)]
    assert list(merge_sorted_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    "url, key",
    [
        ("HTTPS://user@WWW.Example.org:443/A/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("example.org/x?", "org,example)/x"),
        ("", ")/"),
    ],
)
def test_url_key(url, key):
    assert url_key(url) == key


def test_job_reads_capture_timestamps_from_time_column(spark, output_dir):
    pages_df = spark.range(3).selectExpr(
        "id AS page_id",
        "'https://example.org/' AS url",
        "string(id) AS html",
        "make_timestamp_ntz(2026 - id, 1, 1, 0, 0, 0) AS seen_at",
    )
    pages_df.write.parquet(f"{output_dir}/pages.parquet")
    index_df = archive_pages(spark, output_dir, time_column="seen_at")
    expected = [
        (page_id, datetime(2026 - page_id, 1, 1), 2 - page_id) for page_id in range(3)
    ]
    assert_same_rows(
        collect_rows(index_df, "page_id", "captured_at", "visit"), expected
    )


def test_writes_archives_to_viewfs_mount(spark, tiny_dir, tmp_path):
    mount_key = "fs.viewfs.mounttable.archives.link./out"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    index_df = archive_pages(spark, tiny_dir, "viewfs://archives/out/web")
    assert index_df.count() == len(read_rows(tiny_dir, "pages"))
    assert list(tmp_path.glob("web/*.warc.gz"))
