"""Test WARC round trips on synthetic pages, using both `read_warc` and a plain Zstandard decoder."""

import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from tallyhouse.llm.warc import ArchiveConfig, read_warc, resolve_revisits, write_warc
from tallyhouse.llm.warc_files import write_archive
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    random_words,
    sha256,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def test_pages_round_trip_and_records_support_random_access(spark, tmp_path):
    rng = random.Random(1)
    folder = tmp_path / "with space"
    bodies = [
        f"<html><body><nav>Home, shop, about</nav>{' '.join(random_words(rng, 30))}</body>"
        for _ in range(200)
    ]
    bodies += [
        *EDGE_CASE_TEXTS * 2,
        *["é" * 50] * 100,
        *["x" * 99] * 2,
        "\r\n\r\nWARC/1.1\r\n" * 9,
        "long " * 300_000,
    ]
    pages = [(500 - i, f"http://site.test/{i}", html) for i, html in enumerate(bodies)]
    pages += [
        (None, None, "é" * 50),
        (-1, "http://site.test/a b\r\nWARC-Type: revisit", ""),
    ]
    pages_df = with_clashing_columns(make_df(spark, PAGE_SCHEMA, pages + pages[:3]))
    index_df = write_warc(
        pages_df,
        str(folder),
        archiving=ArchiveConfig(archive_bytes=20_000, dictionary_bytes=4000),
    )

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        min_id = min(
            other_id
            for other_id, _, content in pages
            if content == html and other_id is not None
        )
        record_info = (
            ("revisit", min_id)
            if len(payload) >= 100 and page_id not in (min_id, None)
            else ("response", None)
        )
        expected.append((page_id, len(payload), sha256(payload), *record_info))
    records_df = read_warc(spark, str(folder))
    assert_same_rows(collect_rows(resolve_revisits(records_df)), expected)
    assert collect_rows(records_df.filter("page_id = -1"), "url") == [
        ("http://site.test/a%20b%0D%0AWARC-Type:%20revisit",)
    ]

    entries = collect_rows(index_df.filter("page_id > 300"))
    size_without_dict = 0
    for page_id, filename, offset, length in entries:
        archive = (folder / filename).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            archive[offset : offset + length]
        )
        assert magic == 0x184D2A5D and record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        assert record.endswith(f"\r\n\r\n{bodies[500 - page_id]}\r\n\r\n".encode())
        size_without_dict += len(zstandard.compress(record))
    assert (
        sum(length for *_, length in entries) < 0.7 * size_without_dict
        and len(list(folder.glob("*.warc.zst"))) > 3
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(folder))


def test_write_archive_is_atomic_and_idempotent(tmp_path):
    def yield_then_fail():
        yield b"first"
        raise InterruptedError

    with pytest.raises(InterruptedError):
        write_archive(yield_then_fail(), tmp_path.as_uri(), b"", 3, 10**6)
    first, second = (
        write_archive([b"first", b"second"], tmp_path.as_uri(), b"", 3, 10**6)
        for _ in range(2)
    )
    assert first == second and [path.name for path in tmp_path.glob("*.warc.zst")] == [
        first[0]
    ]


def test_read_fails_on_truncated_archive(spark, tmp_path):
    [(_, filename, offset, _)] = collect_rows(
        write_warc(make_df(spark, PAGE_SCHEMA, [(1, "u", "text")]), str(tmp_path))
    )
    (tmp_path / filename).write_bytes((tmp_path / filename).read_bytes()[:offset])
    with pytest.raises(PythonException, match="does not hold the 1 records"):
        read_warc(spark, str(tmp_path)).count()


def test_empty_input_round_trips(spark, tmp_path):
    assert write_warc(make_df(spark, PAGE_SCHEMA, []), str(tmp_path)).isEmpty()
    assert resolve_revisits(read_warc(spark, str(tmp_path))).isEmpty()
