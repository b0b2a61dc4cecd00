"""Token file format: the Zstandard seekable format, extended with a document index.

    data frames    independent frames holding the concatenated token ids of all documents, as little-endian integers
    index frame    a skippable frame: the bytes per token id, then each document's id, null flag and token count
    seek table     a skippable frame: each preceding frame's compressed size, decompressed size and checksum

Any Zstandard tool decompresses the file to the raw token ids. A reader that uses the seek table decompresses
only the frames that contain the requested documents.
"""

from __future__ import annotations

import io
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from leafline.llm.batches import lengths_to_offsets

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])

# Magic numbers for the index frame (any skippable-frame magic number works), the seek table and its footer,
# and the footer flag indicating that entries include checksums.
_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SEEK_ENTRY_DTYPE = np.dtype(
    [("size", "<u4"), ("content_size", "<u4"), ("checksum", "<u4")]
)
_FOOTER, _FRAME_HEADER = "<IBI", "<II"


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER, magic, len(payload)) + payload


class TokenFileWriter:
    """Streaming token file writer. Only the current frame, document index and seek table are held in memory."""

    def __init__(
        self, sink: BinaryIO, id_bytes: int, frame_tokens: int, level: int
    ) -> None:
        self._sink = sink
        self._id_bytes = id_bytes
        self._frame_bytes = frame_tokens * id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending = b""
        self._entries = []
        self._index = [bytes([id_bytes])]

    def add(self, documents: np.ndarray, token_ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and their concatenated token ids."""
        self._index.append(documents.tobytes())
        content = self._pending + token_ids.astype(f"<u{self._id_bytes}").tobytes()
        flush_size = len(content) - len(content) % self._frame_bytes
        for start in range(0, flush_size, self._frame_bytes):
            self._write_frame(content[start : start + self._frame_bytes])
        self._pending = content[flush_size:]

    def finish(self) -> None:
        if self._pending:
            self._write_frame(self._pending)
        index = b"".join(self._index)
        self._write_frame(
            b"",
            _build_skippable_frame(
                _INDEX_MAGIC, index + _checksum(index).to_bytes(4, "little")
            ),
        )
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._sink.write(
            _build_skippable_frame(
                _TABLE_MAGIC,
                np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer,
            )
        )

    def _write_frame(self, content: bytes, frame: bytes | None = None) -> None:
        frame = frame or self._compressor.compress(content)
        self._sink.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class TokenFileReader:
    """Random-access token file reader. Opening a file reads only the seek table and document index.

    ``documents`` holds the file's document records and ``starts`` holds their token offsets.
    """

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        header_size = struct.calcsize(_FRAME_HEADER)
        footer_size = struct.calcsize(_FOOTER)
        table_end = source.seek(0, io.SEEK_END) - footer_size
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(table_end, footer_size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not num_frames:
            raise CorruptTokenFileError("The file does not end with a seek table")
        table_size = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(table_end - table_size, table_size), _SEEK_ENTRY_DTYPE
        )
        self._frame_starts = lengths_to_offsets(self._entries["size"])
        self._content_starts = lengths_to_offsets(self._entries["content_size"])

        index = self._frame(num_frames - 1)[header_size:]
        if _checksum(index[:-4]) != int.from_bytes(index[-4:], "little"):
            raise CorruptTokenFileError("The index of documents fails its checksum")
        self._id_bytes = index[0]
        self.documents = np.frombuffer(index[1:-4], DOCUMENT_DTYPE)
        self.starts = lengths_to_offsets(self.documents["n_tokens"])
        self._unpacked = (-1, b"")

    def tokens(self, doc_index: int) -> np.ndarray:
        """Return the token ids of ``documents[doc_index]``. Reads in ascending order decompress each frame only once."""
        start, stop = self.starts[doc_index : doc_index + 2] * self._id_bytes
        chunks = []
        for frame_index in range(
            self._content_starts.searchsorted(start, "right") - 1,
            self._content_starts.searchsorted(stop),
        ):
            frame_offset = self._content_starts[frame_index]
            chunks.append(
                self._content(frame_index)[
                    max(start - frame_offset, 0) : stop - frame_offset
                ]
            )
        return np.frombuffer(b"".join(chunks), f"<u{self._id_bytes}")

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptTokenFileError("The file is cut short")
        self._source.seek(start)
        return self._source.read(size)

    def _frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._frame_starts[frame_index]),
            int(self._entries["size"][frame_index]),
        )

    def _content(self, frame_index: int) -> bytes:
        if self._unpacked[0] != frame_index:
            try:
                content = self._decompressor.decompress(self._frame(frame_index))
            except zstandard.ZstdError as error:
                raise CorruptTokenFileError(
                    f"Frame {frame_index} cannot be unpacked"
                ) from error
            if _checksum(content) != self._entries["checksum"][frame_index]:
                raise CorruptTokenFileError(f"Frame {frame_index} fails its checksum")
            self._unpacked = (frame_index, content)
        return self._unpacked[1]
