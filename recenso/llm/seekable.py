"""Read and write token id files in the standard Zstandard seekable format.

    frame per document | skippable frame: document list | skippable frame: seek table

The seek table stores each frame's compressed and decompressed size, and the low 32 bits of the XXH64 of
its content. The document list stores the token id width and each document's id. A regular zstd
decoder skips both and yields the concatenated token ids. All integers are little-endian.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from recenso.llm.batches import lengths_to_offsets

# Magic numbers and the checksum flag of the seekable format; the document list uses a spare skippable magic number.
DOCUMENT_LIST_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_SKIPPABLE = "<II"
_FOOTER = "<IBI"
_LIST_HEAD = "<IB"
_SEEK_ENTRY = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])
_LIST_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


def _compute_checksum(content: bytes, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(content, seed) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE, magic, len(content)) + content


def write_frames(
    file: BinaryIO,
    documents: Iterable[tuple[int | None, bytes]],
    id_bytes: int,
    level: int,
) -> None:
    """Write (doc_id, 32-bit token ids) pairs in input order, storing each token id in `id_bytes` bytes."""
    compressor = zstandard.ZstdCompressor(level=level)
    seek_entries, doc_entries = [], []
    for doc_id, token_ids in documents:
        content = np.frombuffer(token_ids, "<u4").astype(f"<u{id_bytes}").tobytes()
        seek_entries.append(
            (
                file.write(compressor.compress(content)),
                len(content),
                _compute_checksum(content),
            )
        )
        doc_entries.append((doc_id or 0, doc_id is None))
    doc_entry_bytes = np.array(doc_entries, _LIST_ENTRY).tobytes()
    document_list = (
        struct.pack(_LIST_HEAD, _compute_checksum(doc_entry_bytes, id_bytes), id_bytes)
        + doc_entry_bytes
    )
    seek_entries.append(
        (
            file.write(_build_skippable_frame(DOCUMENT_LIST_MAGIC, document_list)),
            0,
            _compute_checksum(b""),
        )
    )
    footer = struct.pack(_FOOTER, len(seek_entries), HAS_CHECKSUMS, FOOTER_MAGIC)
    file.write(
        _build_skippable_frame(
            SEEK_TABLE_MAGIC, np.array(seek_entries, _SEEK_ENTRY).tobytes() + footer
        )
    )


class FrameReader:
    """Loads the seek table and document list, then reads frames on demand. Raises `ValueError` on corrupt data."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - struct.calcsize(_FOOTER)
        footer = file.read_at(struct.calcsize(_FOOTER), max(table_end, 0))
        num_frames, flags, magic = (
            struct.unpack(_FOOTER, footer) if table_end > 0 else (0, 0, 0)
        )
        table_start = table_end - num_frames * _SEEK_ENTRY.itemsize
        if (flags, magic) != (
            HAS_CHECKSUMS,
            FOOTER_MAGIC,
        ) or not 0 < table_start < table_end:
            raise ValueError("The token file doesn't end in a seek table.")
        self._frames = np.frombuffer(
            file.read_at(table_end - table_start, table_start), _SEEK_ENTRY
        )
        self._offsets = lengths_to_offsets(self._frames["packed"])
        if self._offsets[-1] != table_start - struct.calcsize(_SKIPPABLE):
            raise ValueError("The seek table doesn't match the size of the token file.")

        document_list = self._frame(num_frames - 1)[struct.calcsize(_SKIPPABLE) :]
        checksum, self._id_bytes = struct.unpack_from(_LIST_HEAD, document_list)
        if checksum != _compute_checksum(
            document_list[struct.calcsize(_LIST_HEAD) :], self._id_bytes
        ):
            raise ValueError("The document list of the token file is damaged.")
        doc_entries = np.frombuffer(
            document_list, _LIST_ENTRY, offset=struct.calcsize(_LIST_HEAD)
        )
        self.doc_ids = pa.array(
            doc_entries["doc_id"].copy(), mask=doc_entries["is_null"].copy()
        )
        self.token_bounds = lengths_to_offsets(
            self._frames["unpacked"][:-1] // self._id_bytes
        )

    def _frame(self, index: int) -> bytes:
        return self._file.read_at(
            int(self._frames["packed"][index]), int(self._offsets[index])
        )

    def ids(self, index: int) -> bytes:
        """Return the token ids of the document at `index` as 32-bit integers."""
        try:
            content = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {index} of the token file is damaged.") from error
        if (len(content), _compute_checksum(content)) != self._frames[index].item()[1:]:
            raise ValueError(f"Frame {index} of the token file is damaged.")
        return np.frombuffer(content, f"<u{self._id_bytes}").astype("<u4").tobytes()
