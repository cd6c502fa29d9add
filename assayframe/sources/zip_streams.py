"""Reading zip archives from front to back, so that neither an archive nor a member has to fit in memory.

The table of contents at an archive's end isn't used: every member is announced
by a header of its own, and compressed data tells where it ends.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

from assayframe.functions.shipping import ship_by_value

ship_by_value(__name__)

MEMBER, DESCRIPTOR, CONTENTS, END = b"PK\x03\x04", b"PK\x07\x08", b"PK\x01\x02", b"PK\x05\x06"
#: A member's header after its mark: flags, method, checksum, packed and full size, lengths of name and extra fields.
HEADER = "<2xHH4xIIIHH"
ENCRYPTED, SIZES_FOLLOW, UTF8_NAME = 1, 8, 0x800
STORED, DEFLATED = 0, 8
LARGE_SIZES, LARGE = 1, 2**32 - 1
#: Bytes handed on at once.
PIECE = 1 << 20


class UnreadableArchive(ValueError):
    """A zip archive that can't be read from front to back."""


class Source:
    """Bytes of an archive, taken from its front."""

    def __init__(self, name: str, chunks: Iterable[bytes]) -> None:
        self.name, self.chunks, self.held = name, iter(chunks), b""

    def fail(self, reason: str) -> UnreadableArchive:
        return UnreadableArchive(f"{self.name}: {reason}")

    def peek(self, n: int) -> bytes:
        """The next ``n`` bytes, fewer at the end, which stay."""
        if len(self.held) < n:
            parts, size = [self.held], len(self.held)
            while size < n and (chunk := next(self.chunks, None)) is not None:
                parts.append(chunk)
                size += len(chunk)
            self.held = b"".join(parts)
        return self.held[:n]

    def take(self, n: int) -> bytes:
        found = self.peek(n)
        if len(found) < n:
            raise self.fail("ends too early")
        self.held = self.held[n:]
        return found

    def some(self) -> bytes:
        """What is at hand, or the next chunk."""
        found = self.held or next(self.chunks, None)
        if found is None:
            raise self.fail("ends too early")
        self.held = b""
        return found


def _stored(source: Source, size: int) -> Iterator[bytes]:
    while size:
        piece = source.take(min(size, PIECE))
        size -= len(piece)
        yield piece


def _inflated(source: Source) -> Iterator[bytes]:
    data = zlib.decompressobj(-zlib.MAX_WBITS)
    try:
        while not data.eof:
            yield data.decompress(data.unconsumed_tail or source.some(), PIECE)
    except zlib.error as error:
        raise source.fail(str(error)) from error
    source.held = data.unused_data + source.held


def _described(source: Source) -> int:
    """The checksum that follows a member whose header left it open."""
    if source.peek(4) == DESCRIPTOR:
        source.take(4)
    (checksum,) = struct.unpack("<I", source.take(4))
    # Two sizes follow, of 4 or 8 bytes each; what comes next begins with a mark.
    source.take(8 if source.peek(10)[8:] == MEMBER[:2] else 16)
    return checksum


def _checked(source: Source, pieces: Iterator[bytes], checksum: int | None) -> Iterator[bytes]:
    found = 0
    for piece in pieces:
        found = zlib.crc32(piece, found)
        yield piece
    if found != (_described(source) if checksum is None else checksum):
        raise source.fail("a member's checksum is wrong")


def members(name: str, chunks: Iterable[bytes]) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Name and content, in pieces, of every member of the archive ``name`` with the bytes ``chunks``.

    What the caller leaves of a content is read before the next member, so damage
    is found anywhere.
    """
    source = Source(name, chunks)
    while (mark := source.take(4)) == MEMBER:
        flags, method, checksum, packed, size, name_length, extra_length = struct.unpack(HEADER, source.take(struct.calcsize(HEADER)))
        member = source.take(name_length).decode("utf-8" if flags & UTF8_NAME else "cp437")
        extra = source.take(extra_length)
        while packed == LARGE and len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == LARGE_SIZES:  # full size, if it is large too, then packed size
                (packed,) = struct.unpack_from("<Q", extra, 12 if size == LARGE else 4)
            extra = extra[4 + length :]
        if flags & ENCRYPTED or method not in (STORED, DEFLATED) or (method == STORED and flags & SIZES_FOLLOW):
            raise source.fail(f"{member} is encrypted or packed in a way that can't be read")
        pieces = _inflated(source) if method == DEFLATED else _stored(source, packed)
        content = _checked(source, pieces, None if flags & SIZES_FOLLOW else checksum)
        yield member, content
        for _ in content:
            pass
    if mark not in (CONTENTS, END):
        raise source.fail("not a zip archive")


def lines(pieces: Iterable[bytes]) -> Iterator[str]:
    """Lines of a text without their line feeds; after a line feed at its end comes an empty line."""
    rest: list[bytes] = []
    for piece in pieces:
        first, *more = piece.split(b"\n")
        rest.append(first)
        if more:
            yield b"".join(rest).decode()
            yield from (line.decode() for line in more[:-1])
            rest = [more[-1]]
    yield b"".join(rest).decode()
