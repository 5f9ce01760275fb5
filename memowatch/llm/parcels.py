"""Serialize segments of an integer matrix as Spark rows, with a bounded cost per entry even for short segments.

A text block sends one *payload* to each shard that it touches, so payloads shrink as the corpus
grows. Long payloads are compressed individually. Short ones do not justify a compression call each,
and are stored as plain arrays backed by a single buffer.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from memowatch.llm.arrays import segment_offsets
from memowatch.llm.token_blocks import pack, unpack

# ``bytes`` is a payload's uncompressed size, which bounds memory better than its compressed size.
PAYLOAD_SCHEMA = "length bigint, bytes bigint, packed binary, plain array<bigint>"
MIN_PACKED_LENGTH = 128


def pack_payloads(
    matrix: np.ndarray, lengths: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Split ``matrix`` into consecutive segments of ``lengths`` columns and encode them as ``PAYLOAD_SCHEMA``."""
    is_packed = lengths >= MIN_PACKED_LENGTH
    offsets = segment_offsets(lengths)
    packed = pa.array(
        [
            pack(matrix[:, offsets[i] : offsets[i + 1]])
            for i in np.flatnonzero(is_packed)
        ],
        pa.binary(),
    )
    plain = matrix.T[np.repeat(~is_packed, lengths)].ravel().astype(np.int64)
    return {
        "length": lengths,
        "bytes": lengths * len(matrix) * plain.itemsize,
        "packed": packed.take(pa.array(np.cumsum(is_packed) - 1, mask=~is_packed)),
        "plain": pa.ListArray.from_arrays(
            segment_offsets(lengths * ~is_packed * len(matrix)), plain
        ),
    }


def unpack_payloads(payloads: pa.RecordBatch | pa.Table, num_rows: int) -> np.ndarray:
    """Decode ``payloads`` and concatenate them horizontally into a matrix with ``num_rows`` rows."""
    unpacked = [unpack(packed.as_py()) for packed in payloads["packed"].drop_null()]
    if len(unpacked) == len(payloads):
        return np.hstack(unpacked)
    lengths = payloads["length"].to_numpy()
    packed_mask = np.repeat(lengths >= MIN_PACKED_LENGTH, lengths)
    matrix = np.empty((num_rows, len(packed_mask)), np.int64)
    matrix[:, ~packed_mask] = (
        pc.list_flatten(payloads["plain"]).to_numpy().reshape(-1, num_rows).T
    )
    if unpacked:
        matrix[:, packed_mask] = np.hstack(unpacked)
    return matrix
