"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the file sequentially.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers for the skippable metadata frame, the skippable seek table frame and the seek table footer.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
# Header: (magic, size). Entry: (compressed size, decompressed size, checksum). Footer: (frame count, flags, magic).
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file is truncated or does not match its seek table."""


class FrameWriter:
    """Append compressed frames to a stream, keeping only the seek table in memory."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def write(self, content: bytes) -> None:
        """Compress ``content`` and append it as one frame."""
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Finalise the file by writing a skippable metadata frame and the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._append(
            _SKIPPABLE_HEADER.pack(_NOTE_MAGIC, len(compressed)) + compressed, b""
        )
        seek_table = self._entries + _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _SKIPPABLE_HEADER.pack(_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))


class FrameReader:
    """Read individual frames from a file finalised by ``FrameWriter``."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._bytes_at(footer_offset, _FOOTER.size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFileError("The file does not end with a seek table")
        entries = self._bytes_at(
            footer_offset - num_frames * _ENTRY.size, num_frames * _ENTRY.size
        )
        compressed_sizes, raw_sizes, self._checksums = (
            np.frombuffer(entries, "<u4").reshape(-1, 3).astype(np.int64).T
        )
        self._starts = np.r_[0, np.cumsum(compressed_sizes)].tolist()
        self.sizes = raw_sizes[:-1]

    def read(self, frame_index: int) -> bytes:
        """Decompress one frame and validate it against the seek table, without reading any other frame."""
        content = self._decompress(
            self._starts[frame_index], self._starts[frame_index + 1]
        )
        if (len(content), _checksum(content)) != (
            self.sizes[frame_index],
            self._checksums[frame_index],
        ):
            raise CorruptFileError(f"Frame {frame_index} fails its checksum")
        return content

    def note(self) -> bytes:
        """Return the metadata written by ``FrameWriter.finish``."""
        return self._decompress(
            self._starts[-2] + _SKIPPABLE_HEADER.size, self._starts[-1]
        )

    def _decompress(self, start: int, end: int) -> bytes:
        try:
            return self._decompressor.decompress(self._bytes_at(start, end - start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"The frame at byte {start} cannot be decompressed"
            ) from error

    def _bytes_at(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is shorter than its seek table")
        self._stream.seek(offset)
        return self._stream.read(length)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
