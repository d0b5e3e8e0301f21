"""Binary format of token files. All integers are little-endian.

``ranks.bin`` lists the token ids that occur, as 32-bit integers in descending order of frequency. The other files store
ranks instead of ids, so the 256 most frequent tokens take one byte each. Each of these files is a sequence of blocks:

=========  =============================================================================================
prefix     ``TOK2``; CRC-32 over ``ranks.bin`` and the header, which ties the block to its rank table
header     document count, body CRC-32 (32 bits each); start position, token count, body size (64 each)
doc ids    64 bits per document
validity   one byte per document, 0 if its id is null
lengths    32 bits per document
ranks      control bytes followed by data bytes, as packed by ``varbytes``
=========  =============================================================================================
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from betaloom.errors import VerificationError
from betaloom.llm import varbytes

RANKS_FILE = "ranks.bin"

_MAGIC = b"TOK2"
_PREFIX_BYTES = len(_MAGIC) + 4
_HEADER = "<IIQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER)


class Block(NamedTuple):
    """Consecutive documents, with the corpus position of their first token and their concatenated token ids."""

    start: int
    doc_ids: pa.Int64Array
    lengths: np.ndarray
    ids: np.ndarray


def file_name(start: int) -> str:
    """Return the name of the file that begins at token position ``start``. Names sort in token order."""
    return f"tokens-{start:020}.bin"


def ranks_checksum(rank_to_id: np.ndarray) -> int:
    return zlib.crc32(rank_to_id.astype("<u4").tobytes())


def _build_block_prefix(header: bytes, ranks_crc: int) -> bytes:
    return _MAGIC + struct.pack("<I", zlib.crc32(header, ranks_crc))


def serialize_block(block: Block, id_to_rank: np.ndarray, ranks_crc: int) -> bytes:
    body = b"".join(
        [
            block.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            block.doc_ids.is_valid().to_numpy(zero_copy_only=False).tobytes(),
            block.lengths.astype("<u4").tobytes(),
            varbytes.pack(id_to_rank.take(block.ids)),
        ]
    )
    header = struct.pack(
        _HEADER,
        len(block.doc_ids),
        zlib.crc32(body),
        block.start,
        len(block.ids),
        len(body),
    )
    return _build_block_prefix(header, ranks_crc) + header + body


def read_blocks(stream: BinaryIO, rank_to_id: np.ndarray) -> Iterator[Block]:
    """Yield blocks from the stream's current position. Raise on truncation, corruption or a rank table mismatch."""
    ranks_crc = ranks_checksum(rank_to_id)
    while prefix := stream.read(_PREFIX_BYTES):
        if prefix != _build_block_prefix(
            header := stream.read(_HEADER_BYTES), ranks_crc
        ):
            raise VerificationError(
                f"The header of a block of tokens is damaged, or does not belong to {RANKS_FILE}"
            )
        num_docs, checksum, start, num_tokens, body_size = struct.unpack(
            _HEADER, header
        )
        if zlib.crc32(body := stream.read(body_size)) != checksum:
            raise VerificationError(
                f"The block of tokens from position {start} on is damaged"
            )
        has_id = np.frombuffer(body, bool, num_docs, 8 * num_docs)
        doc_ids = pa.array(np.frombuffer(body, "<i8", num_docs), mask=~has_id)
        lengths = np.frombuffer(body, "<u4", num_docs, 9 * num_docs)
        ranks = varbytes.unpack(memoryview(body)[13 * num_docs :], num_tokens)
        yield Block(start, doc_ids, lengths, rank_to_id.take(ranks))
