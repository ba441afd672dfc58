"""Write pages to dictionary-compressed WARC files and read them back."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
)

from tallyhouse.llm.tables import SampleLimits, balanced_sample, deduplicate_by_id, utf8
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    SLICE_ROWS,
    Batches,
    map_partitions,
    qualify_path,
)
from tallyhouse.llm.warc_files import (
    RECORD_END,
    build_dictionary,
    read_archive,
    write_archive,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, scratch_scope

INDEX_FILE = "index.parquet"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INDEX_SCHEMA = "page_id long, archive string, offset long, length long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string,"
    " declared_digest string, payload binary"
)


@dataclass(frozen=True)
class ArchiveConfig:
    """WARC writer settings. `sample` limits the records used to train the compression dictionary."""

    revisit_from_bytes: int = 100
    archive_bytes: int = 1 << 28
    level: int = 6
    dictionary_bytes: int = 110 << 10
    sample: SampleLimits = SampleLimits(rows=2000, text_bytes=8 << 20)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archiving: ArchiveConfig = ArchiveConfig(),
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) and return an index of record locations.

    Identical payloads of at least `revisit_from_bytes` are deduplicated: the page with the lowest id is
    stored as a response and the rest as revisit records. Each archive starts with the dictionary in a
    skippable frame, and each record has its own frame, so the index supports random access. The index is
    written last and commits the archives. Raises `FileExistsError` if the folder already has an index.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and whitespace in URLs is
    percent-encoded. Pages with a null id are always stored in full. Rows with the same id are deduplicated,
    keeping the maximum `html`. Empty input produces an empty index and no archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/{INDEX_FILE}/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds archives")
    with scratch_scope():
        pages = deduplicate_by_id(
            pages.select("page_id", "url", "html"), "page_id", "html"
        )
        records = _build_records(
            pages, captured_at or datetime.now(UTC), archiving.revisit_from_bytes
        )
        sample = balanced_sample(
            records.selectExpr("page_id AS id", "0 AS label", "record AS text"),
            archiving.sample,
        )
        dictionary = build_dictionary(
            [record for _, record in sample], archiving.dictionary_bytes
        )
        write_partition = partial(
            _write_partition, qualify_path(spark, folder), dictionary, archiving
        )
        map_partitions(records, write_partition, _INDEX_SCHEMA).write.parquet(
            f"{folder}/{INDEX_FILE}"
        )
    return spark.read.parquet(f"{folder}/{INDEX_FILE}")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all archives in a folder's index, streaming each archive in a single task.

    Revisit records have a null `payload`; `refers_to_record` is the `record_id` of the response that stores it.
    The read fails if an archive is corrupt or its record count does not match the index.
    """
    archives = spark.read.parquet(f"{folder}/{INDEX_FILE}").groupBy("archive").count()
    repartitioned = archives.repartition(get_shuffle_partitions(spark))
    return map_partitions(
        repartitioned,
        partial(_read_archives, qualify_path(spark, folder)),
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Compute each record's payload size and SHA-256, resolving revisits to their original page (`refers_to`)."""
    stat_exprs = (
        "BIGINT(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    record_stats = materialize(
        records.selectExpr(
            "page_id", *stat_exprs, "record_type", "record_id", "refers_to_record"
        )
    )
    responses = record_stats.filter("record_type <> 'revisit'").drop("refers_to_record")
    column_renames = {"record_id": "refers_to_record", "page_id": "refers_to"}
    originals = responses.drop("record_type").withColumnsRenamed(column_renames)
    revisits = record_stats.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "refers_to_record"
    )
    resolved = revisits.join(originals, "refers_to_record", "left").drop(
        "refers_to_record"
    )
    return responses.drop("record_id").unionByName(resolved, allowMissingColumns=True)


def _build_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Return each page's id and serialized WARC record."""
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    uri = coalesce(col("url").cast("string"), lit("about:blank"))
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    captures = pages.select(
        col("page_id").cast("long"), uri.alias("uri"), utf8("html").alias("payload")
    )
    captures = captures.withColumn("digest", sha2("payload", 256))
    captures = captures.withColumn(
        "record_id", _uuid3(concat_ws(" ", "page_id", "uri", date, "digest"))
    )

    dedup_candidates = captures.filter(
        col("page_id").isNotNull() & (octet_length("payload") >= min_revisit_bytes)
    )
    first_capture = F.min(struct("page_id", "record_id", "uri")).alias("original")
    originals = (
        dedup_candidates.groupBy("digest")
        .agg(first_capture, count("*").alias("copies"))
        .filter("copies > 1")
    )

    is_revisit = coalesce(col("page_id") > col("original.page_id"), lit(False))
    http_header = format_string(_HTTP_HEAD, octet_length("payload")).cast("binary")
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block).cast("string"),
    }
    # Fields with a null value are omitted, because concat_ws skips nulls.
    header_lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines)
    record = concat(
        warc_header.cast("binary"), lit(RECORD_END), block, lit(RECORD_END)
    ).alias("record")
    return captures.join(materialize(originals), "digest", "left").select(
        "page_id", record
    )


def _uuid3(name: Column) -> Column:
    """Build a version 3 UUID, which is deterministic across task retries."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_partition(
    folder: str, dictionary: bytes, archiving: ArchiveConfig, batches: Batches
) -> Iterator[tuple]:
    pending_ids = deque()

    def iter_records() -> Iterator[bytes]:
        for batch in batches:
            pending_ids.extend(batch["page_id"].to_pylist())
            yield from batch["record"].to_pylist()

    for first_record in (records := iter_records()):
        remaining = chain([first_record], records)
        name, bounds = write_archive(
            remaining, folder, dictionary, archiving.level, archiving.archive_bytes
        )
        offsets = bounds[:-1]
        yield [pending_ids.popleft() for _ in offsets], [name] * len(
            offsets
        ), offsets, np.diff(bounds)


def _read_archives(folder: str, batches: Batches) -> Iterator[list]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        rows = []
        buffered_bytes = 0
        remaining = entry["count"]
        for fields, block in read_archive(f"{folder}/{entry['archive']}"):
            rows.append(_row(fields, block))
            buffered_bytes = buffered_bytes + len(block)
            remaining = remaining - 1
            if (
                buffered_bytes >= SLICE_BYTES
                or len(rows) >= SLICE_ROWS
                or not remaining
            ):
                yield list(zip(*rows, strict=True))
                rows, buffered_bytes = [], 0
        if remaining:
            raise ValueError(
                f"{entry['archive']} does not hold the {entry['count']} records that the index lists"
            )


def _row(fields: dict[str, str], block: bytes) -> tuple:
    page_id = int(fields["page-id"]) if "page-id" in fields else None
    payload = (
        None if fields["warc-type"] == "revisit" else block.partition(RECORD_END)[2]
    )
    field_names = ("target-uri", "type", "record-id", "refers-to", "payload-digest")
    return page_id, *(fields.get(f"warc-{name}") for name in field_names), payload
