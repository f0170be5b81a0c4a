"""Compress lists of 64-bit ids using delta encoding and varints (seven payload bits per byte)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BITS, _MORE = 7, 128


def pack_ids(lists: pa.ListArray) -> pa.BinaryArray:
    """Encode each id list as a byte string. Ascending ids with small deltas compress best."""
    lengths = lists.value_lengths().to_numpy()
    ids = lists.flatten().to_numpy().view(np.uint64)
    offsets = np.append(0, np.cumsum(lengths))
    deltas = np.diff(ids, prepend=np.uint64(0))
    list_starts = offsets[:-1][lengths > 0]
    deltas[list_starts] = ids[list_starts]

    widths = np.ones(len(deltas), np.int32)
    pending_idx = np.flatnonzero(deltas >= _MORE)
    high_order_bytes = []
    while len(pending_idx):
        remaining_bits = deltas[pending_idx] >> _BITS * (len(high_order_bytes) + 1)
        high_order_bytes.append((pending_idx, remaining_bits.astype(np.uint8) | _MORE))
        widths[pending_idx] += 1
        pending_idx = pending_idx[remaining_bits >= _MORE]
    byte_offsets = np.append(0, np.cumsum(widths))
    packed = np.empty(byte_offsets[-1], np.uint8)
    packed[byte_offsets[1:] - 1] = deltas.astype(np.uint8) & _MORE - 1
    for offset_from_end, (pending_idx, byte_values) in enumerate(high_order_bytes, 2):
        packed[byte_offsets[pending_idx + 1] - offset_from_end] = byte_values
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(packed),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def unpack_ids(strings: pa.Array) -> pa.ListArray:
    """Decode the byte strings produced by ``pack_ids`` into id lists."""
    strings = strings.cast(pa.binary())
    _, byte_offsets, data = strings.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(strings) + 1, 4 * strings.offset
    )
    packed = np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]]
    last_byte_idx = np.flatnonzero(packed < _MORE)
    deltas = packed[last_byte_idx].astype(np.uint64)
    widths = np.diff(last_byte_idx, prepend=-1)
    pending_idx = np.flatnonzero(widths > 1)
    offset_from_end = 1
    while len(pending_idx):
        deltas[pending_idx] |= (
            packed[last_byte_idx[pending_idx] - offset_from_end] - _MORE
        ).astype(np.uint64) << _BITS * offset_from_end
        offset_from_end += 1
        pending_idx = pending_idx[widths[pending_idx] > offset_from_end]
    offsets = last_byte_idx.searchsorted(byte_offsets - byte_offsets[0])
    prefix_sums = np.append(np.uint64(0), np.cumsum(deltas))
    ids = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int64))
