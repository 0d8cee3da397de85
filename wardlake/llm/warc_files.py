"""Stream WARC 1.1 records to and from files within a single task. Each record is a separate gzip member."""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

from wardlake.sources.fetch import resolve_filesystem

BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 3


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields that are None and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        (b"WARC/1.1", "".join(lines).encode(), BLANK_LINE, block, BLANK_LINE)
    )


def write_records(
    records: Iterable[bytes], folder: str, file_bytes: int
) -> Iterator[tuple[str, int, int]]:
    """Write records to new files of about ``file_bytes`` each, yielding each file's URL, record count and size.

    Every task attempt uses unique file names, with an ``.open`` suffix until the file is complete.
    """
    filesystem, path = resolve_filesystem(folder)
    records = iter(records)
    for first_record in records:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{filename}.open", compression=None, buffer_size=1 << 20
        ) as stream:
            for record in chain([first_record], records):
                stream.write(gzip.compress(record, COMPRESSION_LEVEL, mtime=0))
                record_count += 1
                if (size := stream.tell()) >= file_bytes:
                    break
        filesystem.move(f"{path}/{filename}.open", f"{path}/{filename}")
        yield f"{folder}/{filename}", record_count, size


def read_records(url: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and content block. Raise if the file is corrupt."""
    filesystem, path = resolve_filesystem(url)
    with io.BufferedReader(filesystem.open_input_stream(path), 1 << 20) as stream:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{url} holds something that is no WARC record.")
            fields = _read_fields(stream)
            block = stream.read(length := int(fields["content-length"]))
            if len(block) < length:
                raise ValueError(f"{url} ends inside a record.")
            yield fields, block


def _read_fields(stream: io.BufferedReader) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields
