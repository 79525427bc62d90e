"""Encode WARC 1.1 records, one per gzip member, and read them from arbitrary file offsets."""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 1 << 14
# Maximum length of a stored (uncompressed) DEFLATE block. Longer data needs another block header.
MAX_VERBATIM_BYTES = 0xFFFF


class Record(NamedTuple):
    """A WARC record with lowercased header names and its byte range in the file."""

    start: int
    stop: int
    headers: dict[str, str]
    block: bytes

    def split_block(self) -> tuple[str | None, bytes]:
        """Split the block into its HTTP head (``None`` for non-HTTP records) and payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, self.block
        http_head, _, payload = self.block.partition(BLANK_LINE)
        return http_head.decode("latin-1"), payload


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting headers whose value is ``None``."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, compresslevel=6, mtime=0
    )


def _decode_record(start: int, stop: int, content: bytes) -> Record | None:
    header_bytes, _, body = content.partition(BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
    content_length = headers.get("content-length", "")
    if "warc-type" not in headers or not content_length.isdecimal():
        return None
    block = body[: int(content_length)]
    trailer = body[int(content_length) :]
    is_complete = len(block) == int(content_length) and not trailer.strip(b"\r\n")
    return Record(start, stop, headers, block) if is_complete else None


class Archive:
    """A seekable WARC archive of ``size`` bytes that can be read in independent byte ranges."""

    def __init__(self, file: BinaryIO, size: int, skip_damaged: bool = False):
        self._file = file
        self._size = size
        self._skip_damaged = skip_damaged

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start in ``[start, stop)``, even if they end past ``stop``.

        Corrupt records raise ``ValueError`` unless ``skip_damaged`` is set. A corrupt record at
        the start of a range is indistinguishable from a false match on the gzip magic bytes, so
        each reader also validates the data that follows its last record.
        """
        offset = start and self._first_member(start, stop)
        record = None
        while offset < stop:
            if record := self._record_at(offset):
                yield record
                offset = record.stop
            elif self._skip_damaged:
                offset = self._first_member(offset + 1, stop)
            else:
                raise ValueError(
                    f"No gzip member with one whole WARC record at byte {offset}"
                )
        if record and not self._skip_damaged and not self._is_member(offset):
            raise ValueError(f"A damaged WARC record at or soon after byte {offset}")

    def _first_member(self, start: int, stop: int) -> int:
        for offset in range(start, stop, READ_BYTES):
            chunk = self._read(
                offset, min(READ_BYTES, stop - offset) + len(GZIP_MAGIC) - 1
            )
            match_index = -1
            while (match_index := chunk.find(GZIP_MAGIC, match_index + 1)) >= 0:
                if self._is_member(offset + match_index):
                    return offset + match_index
        return stop

    def _is_member(self, offset: int) -> bool:
        """Check that ``offset`` starts a run of valid records too long to be inside a payload.

        A payload that is itself an archive is incompressible, so its members appear verbatim.
        Reaching the end of the file also passes, as does one valid record with ``skip_damaged``.
        """
        min_end = min(
            offset + (1 if self._skip_damaged else MAX_VERBATIM_BYTES + 1), self._size
        )
        while offset < min_end and (record := self._record_at(offset)):
            offset = record.stop
        return offset >= min_end

    def _record_at(self, offset: int) -> Record | None:
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, READ_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
            position += len(chunk)
        return _decode_record(
            offset, position - len(decompressor.unused_data), bytes(content)
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)
