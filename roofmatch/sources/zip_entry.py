"""Streaming reader for the first entry of a zip archive.

The central directory is never needed, so the archive can be a download of any size and may be
truncated anywhere after the first entry.
"""

import bz2
import lzma
import struct
import zlib
from collections.abc import Iterable, Iterator

_BLOCK_BYTES = 1 << 20

# The layout of a local file header, and the signatures, flags and methods of the zip format.
_LOCAL_HEADER_FORMAT = "<4s2xHH4xIIIHH"
_ENTRY_SIGNATURE = b"PK\x03\x04"
_DESCRIPTOR_SIGNATURE = b"PK\x07\x08"
_IS_ENCRYPTED = 0x1
_HAS_DESCRIPTOR = 0x8
_HAS_UTF8_NAME = 0x800
_STORED, _DEFLATED, _BZIP2, _LZMA = 0, 8, 12, 14
_ZIP64_FIELD, _SEE_ZIP64 = 1, 0xFFFFFFFF


class UnreadableZipError(Exception):
    """Raised when the archive's first entry is missing or cannot be fully read."""


class FirstZipEntry:
    """Read the ``name`` and ``content`` of the first zip entry from a stream of byte blocks."""

    def __init__(self, blocks: Iterable[bytes]):
        self._blocks, self._ahead = iter(blocks), b""
        header = struct.unpack(
            _LOCAL_HEADER_FORMAT, self._take(struct.calcsize(_LOCAL_HEADER_FORMAT))
        )
        (
            signature,
            flags,
            self._method,
            self._checksum,
            size,
            _,
            name_size,
            extra_size,
        ) = header
        if signature != _ENTRY_SIGNATURE or flags & _IS_ENCRYPTED:
            raise UnreadableZipError
        encoding = "utf-8" if flags & _HAS_UTF8_NAME else "cp437"
        self.name = self._take(name_size).decode(encoding, "replace")
        extra = self._take(extra_size)
        # Non-seekable writers put the checksum and size in a data descriptor after the data.
        self._has_descriptor = bool(flags & _HAS_DESCRIPTOR)
        self._size = _read_zip64_size(extra) if size == _SEE_ZIP64 else size

    def content(self) -> Iterator[bytes]:
        """Yield the content in size-limited blocks. Corruption may only surface after the last one."""
        checksum = 0
        for block in self._stored() if self._method == _STORED else self._inflated():
            checksum = zlib.crc32(block, checksum)
            yield block
        if self._has_descriptor:
            first_field = self._take(4)
            second_field = self._take(4)
            checksum_bytes = (
                second_field if first_field == _DESCRIPTOR_SIGNATURE else first_field
            )
            self._checksum = int.from_bytes(checksum_bytes, "little")
        if checksum != self._checksum:
            raise UnreadableZipError

    def _read_ahead(self) -> None:
        if not (block := next(self._blocks, b"")):
            raise UnreadableZipError
        self._ahead += block

    def _take(self, size: int) -> bytes:
        while len(self._ahead) < size:
            self._read_ahead()
        data, self._ahead = self._ahead[:size], self._ahead[size:]
        return data

    def _packed(self) -> Iterator[bytes]:
        """Yield the entry's raw bytes. If the size is unknown, keep reading until the caller stops."""
        while self._has_descriptor:
            yield self._take(len(self._ahead) or 1)
        for remaining in range(self._size, 0, -_BLOCK_BYTES):
            yield self._take(min(remaining, _BLOCK_BYTES))

    def _stored(self) -> Iterator[bytes]:
        return self._up_to_descriptor() if self._has_descriptor else self._packed()

    def _up_to_descriptor(self) -> Iterator[bytes]:
        """Yield bytes up to the first data descriptor whose size matches the number of bytes read."""
        bytes_read = 0
        while True:
            while len(self._ahead) < 12:
                self._read_ahead()
            signature, size = struct.unpack_from("<4s4xI", self._ahead)
            if signature == _DESCRIPTOR_SIGNATURE and size == bytes_read % 2**32:
                return
            offset = self._ahead.find(_DESCRIPTOR_SIGNATURE, 1)
            block = self._take(offset if offset > 0 else len(self._ahead) - 3)
            bytes_read += len(block)
            yield block

    def _inflated(self) -> Iterator[bytes]:
        decompressor = self._decompressor()
        for compressed in self._packed():
            while not decompressor.eof and (
                block := _decompress(decompressor, compressed)
            ):
                yield block
                # Only zlib returns unconsumed input; bz2 and lzma buffer it internally.
                compressed = getattr(decompressor, "unconsumed_tail", b"")
            if decompressor.eof:
                self._ahead = decompressor.unused_data + self._ahead
                return

    def _decompressor(self):
        if self._method == _DEFLATED:
            return zlib.decompressobj(-zlib.MAX_WBITS)
        if self._method == _BZIP2:
            return bz2.BZ2Decompressor()
        if self._method != _LZMA:
            raise UnreadableZipError
        # Zip puts 4 bytes before the 5 LZMA property bytes; FORMAT_ALONE expects the size after them.
        decompressor = lzma.LZMADecompressor(lzma.FORMAT_ALONE)
        properties = self._take(9)[4:]
        self._size -= 9
        _decompress(decompressor, properties + b"\xff" * 8)
        return decompressor


def _decompress(decompressor, compressed: bytes) -> bytes:
    try:
        return decompressor.decompress(compressed, _BLOCK_BYTES)
    except (zlib.error, lzma.LZMAError, OSError) as error:
        raise UnreadableZipError from error


def _read_zip64_size(extra: bytes) -> int:
    while len(extra) >= 20:
        field_id, length, size = struct.unpack_from("<HH8xQ", extra)
        if field_id == _ZIP64_FIELD:
            return size
        extra = extra[4 + length :]
    raise UnreadableZipError
