"""Read and write individual `.warc.zst` files, following the IIPC's "Zstandard Compression for WARC Files"."""

import hashlib
import io
import struct
from collections.abc import Iterable, Iterator
from uuid import uuid4

import zstandard

from tallyhouse.llm.tasks import open_storage

DICTIONARY_FRAME_MAGIC = 0x184D2A5D
RECORD_END = b"\r\n\r\n"

_SKIPPABLE_HEADER = struct.Struct("<II")
_MIN_SAMPLES = 16


def build_dictionary(records: list[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary of at most `max_bytes` on `records`. Return empty bytes if there are none."""
    if not records:
        return b""
    # Repeat the records if needed, because training fails with too few samples.
    samples = records * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(max_bytes, samples, k=512, d=8).as_bytes()


def write_archive(
    records: Iterable[bytes],
    folder: str,
    dictionary: bytes,
    level: int,
    target_bytes: int,
) -> tuple[str, list[int]]:
    """Write one frame per record, stopping once `target_bytes` is reached. Return the file name and frame offsets.

    The file is written to a temporary path and renamed to its content digest once complete, so retried
    or speculative tasks cannot corrupt or conflict with another attempt's output.
    """
    fs, root = open_storage(folder)
    fs.create_dir(root)
    temp_path = f"{root}/.{uuid4().hex}.open"
    digest = hashlib.sha256()
    compressor = zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True
    )
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:

        def write_frame(frame: bytes) -> int:
            digest.update(frame)
            return stream.write(frame)

        compressed_dict = zstandard.compress(dictionary)
        offsets = [
            (
                write_frame(
                    _SKIPPABLE_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(compressed_dict))
                    + compressed_dict
                )
                if dictionary
                else 0
            )
        ]
        for record in records:
            offsets.append(offsets[-1] + write_frame(compressor.compress(record)))
            if offsets[-1] >= target_bytes:
                break
    name = f"{digest.hexdigest()[:32]}.warc.zst"
    fs.move(temp_path, f"{root}/{name}")
    return name, offsets


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block. Raise if the file is corrupt."""
    fs, fs_path = open_storage(path)
    with fs.open_input_file(fs_path) as file:
        magic, size = _SKIPPABLE_HEADER.unpack(file.read(_SKIPPABLE_HEADER.size))
        dictionary = file.read(size) if magic == DICTIONARY_FRAME_MAGIC else b""
        if not dictionary:
            file.seek(0)
        elif dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)
        reader = zstandard.ZstdDecompressor(_load_dictionary(dictionary)).stream_reader(
            file, read_across_frames=True
        )
        stream = io.BufferedReader(reader)
        while version := stream.readline():
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip(" \t")
            block = stream.read(int(fields.get("content-length", 0)))
            if (
                not version.startswith(b"WARC/")
                or stream.read(len(RECORD_END)) != RECORD_END
            ):
                raise ValueError(f"{path} holds a damaged record")
            yield fields, block


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
