"""A file format that bit-packs token ids at the minimum width the vocabulary needs.

    blocks          `block_ids` ids each, `bits` bits per id, least significant bit first
    block offsets   int64 per block, plus the end offset of the last block
    document ids    int64 per document; the first `n_null_ids` represent null
    document starts int64 token offset per document, plus the end offset of the last document
    footer          bits, block_ids, n_blocks, n_docs and n_null_ids as int64, then the magic bytes

All numbers are little-endian. Groups of eight ids are always byte-aligned, so any range of ids
can be read with one seek per block and unpacked with eight vector operations.
"""

import struct
from array import array
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np

BLOCK_IDS = 1 << 16

_MAGIC = b"TOKPACK1"
_FOOTER = "<5q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_IDS_PER_GROUP = 8


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack token ids into `bits` bits each (at most 32), zero-padded to a multiple of eight ids."""
    if len(token_ids) and (token_ids.min() < 0 or int(token_ids.max()) >> bits):
        raise ValueError(f"an id does not fit into {bits} bits")
    groups = np.pad(
        token_ids.astype(np.uint64), (0, -len(token_ids) % _IDS_PER_GROUP)
    ).reshape(-1, _IDS_PER_GROUP)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane] << np.uint64(shift)
        for byte in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> np.uint64(8 * byte)).astype(
                np.uint8
            )
    return packed.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Decode the token ids encoded by `pack`, including any padding."""
    token_ids = np.empty((len(packed) // bits, _IDS_PER_GROUP), np.uint32)
    padded = packed + bytes(bits + 8)
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(token_ids), "<u8", padded, byte_offset, (bits,))
        token_ids[:, lane] = (words >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return token_ids.ravel()


class PackedWriter:
    """Streaming writer that buffers one block of token ids and 16 bytes per document."""

    def __init__(self, file: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        if block_ids % _IDS_PER_GROUP or not 1 <= bits <= 32:
            raise ValueError("blocks take a multiple of eight ids, of 1 to 32 bits")
        self._file = file
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, np.uint32)
        self._block_offsets = array("q", [0])
        self._doc_ids = array("q")
        self._starts = array("q", [0])
        self._unnamed = 0

    def add(
        self,
        doc_ids: Sequence[int | None],
        doc_lengths: np.ndarray,
        token_ids: np.ndarray,
    ) -> None:
        """Append documents from their lengths and concatenated tokens. Null doc ids must come first."""
        self._unnamed += doc_ids.count(None)
        self._doc_ids.extend(doc_id or 0 for doc_id in doc_ids)
        self._starts.extend((self._starts[-1] + np.cumsum(doc_lengths)).tolist())
        self._pending = np.concatenate((self._pending, token_ids))
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        bytes_written = self._file.write(pack(block, self._bits))
        self._block_offsets.append(self._block_offsets[-1] + bytes_written)

    def finish(self) -> tuple[int, int]:
        """Write the last block, the index and the footer; return the document and token counts."""
        if len(self._pending):
            self._write_block()
        for table in (self._block_offsets, self._doc_ids, self._starts):
            self._file.write(np.asarray(table, "<i8").tobytes())
        n_blocks = len(self._block_offsets) - 1
        n_docs = len(self._doc_ids)
        footer = self._bits, self._block_ids, n_blocks, n_docs, self._unnamed, _MAGIC
        self._file.write(struct.pack(_FOOTER, *footer))
        return n_docs, self._starts[-1]


class PackedReader:
    """Random-access reader for a seekable file of packed token ids. Requires no Spark session."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - _FOOTER_BYTES
        footer = self._read(footer_offset, _FOOTER_BYTES) if footer_offset >= 0 else b""
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.bits, self._block_ids, n_blocks, n_docs, n_null_ids, _ = struct.unpack(
            _FOOTER, footer
        )
        index_bytes = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(
            self._read(footer_offset - index_bytes, index_bytes), "<i8"
        )
        self._block_offsets, doc_ids, self.starts = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self.doc_ids: list[int | None] = [None] * n_null_ids + doc_ids[
            n_null_ids:
        ].tolist()

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `stop`) without reading the rest of the file."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"ids {start} to {stop} of {self.starts[-1]}")
        chunks = [np.empty(0, np.uint32)]
        while start < stop:
            block, position_in_block = divmod(start, self._block_ids)
            count = min(stop - start, self._block_ids - position_in_block)
            group, skip = divmod(position_in_block, _IDS_PER_GROUP)
            n_groups = (skip + count + _IDS_PER_GROUP - 1) // _IDS_PER_GROUP
            offset = int(self._block_offsets[block]) + group * self.bits
            unpacked = unpack(self._read(offset, n_groups * self.bits), self.bits)
            chunks.append(unpacked[skip : skip + count])
            start += count
        return np.concatenate(chunks)

    def document(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at `doc_index` in the file."""
        return self.ids(int(self.starts[doc_index]), int(self.starts[doc_index + 1]))
