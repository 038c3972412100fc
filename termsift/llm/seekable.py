"""Zstandard files of independent frames with a trailing seek table.

The layout is the public seekable format: data frames, then a skippable frame that
lists each one's compressed size, content size and checksum. Any Zstandard reader
can unpack such a file; one that knows the table reads single frames.
"""

from __future__ import annotations

import struct

import numpy as np
import xxhash
import zstandard
from pyarrow import fs

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Writes frames to a file on any file system that Arrow can reach."""

    def __init__(self, uri: str, level: int = 3):
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.sink = system.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> int:
        """Write one frame and return its number."""
        packed = self.packer.compress(content)
        self.sink.write(packed)
        self.entries.append((len(packed), len(content), _checksum(content)))
        return len(self.entries) - 1

    def close(self) -> None:
        table = np.array(self.entries, "<u4").tobytes() + FOOTER.pack(len(self.entries), WITH_CHECKSUMS, SEEKABLE_MAGIC)
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.sink.close()


class FrameReader:
    """Reads single frames of a file and checks each against its checksum."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self.file = system.open_input_file(path)
        end = self.file.size()
        frames, flags, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError(f"{uri} has no seek table with checksums")
        table = self.file.read_at(12 * frames, end - FOOTER.size - 12 * frames)
        self.entries = np.frombuffer(table, "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.cumsum(self.entries[:, 0]) - self.entries[:, 0]
        self.unpacker = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.entries)

    def frame(self, number: int) -> bytes:
        packed, size, checksum = self.entries[number].tolist()
        content = self.unpacker.decompress(self.file.read_at(packed, int(self.starts[number]))) if size else b""
        if _checksum(content) != checksum:
            raise ValueError(f"frame {number} is damaged")
        return content

    def close(self) -> None:
        self.file.close()
