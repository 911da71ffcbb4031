"""Executor-side helpers for viewing Arrow text batches as flat numpy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, kind: pa.DataType = pa.string()
) -> Iterator[pa.Array]:
    """Yield chunks of about `chunk_bytes` bytes, cast to `kind`. Values are never split and must be non-null."""
    end_offsets = pc.binary_length(texts).to_numpy().cumsum()
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        texts[start:end].cast(kind)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets: the start of each text, then the end of the last."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_segments(
    symbols: np.ndarray, offsets: np.ndarray, is_segment_start: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Split the texts delimited by `offsets` before each flagged symbol and dictionary-encode the segments.

    Returns the distinct segments as bytes, each segment's dictionary index, and the text offsets in segment units.
    """
    is_boundary = np.append(is_segment_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries * symbols.itemsize), pa.py_buffer(symbols)]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        boundaries.searchsorted(offsets.astype(np.int32)),
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> list:
    """Sum the values between each pair of consecutive offsets."""
    return [values[start:end].sum().item() for start, end in pairwise(offsets.tolist())]
