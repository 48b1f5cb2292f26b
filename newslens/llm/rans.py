"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved lanes (Giesen, 2014).

Id ``i`` of a block is assigned to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes share one stream of
32-bit words, so one vectorized NumPy operation advances them all. Block layout (little-endian):

    header       number of ids (u64), lanes (u32), ids per segment (u32)
    checkpoints  per segment: word offset (u32), CRC-32 of its ids (u32), state of each lane (u64)
    words        u32 each
    trailer      CRC-32 of all preceding bytes (u32)

A block depends only on the shared frequency table, and each segment can be decoded and verified independently.
"""

import struct
import zlib
from dataclasses import dataclass
from typing import Self

import numpy as np

MAX_LANES = 2048
# A checkpoint costs 8 bytes per lane, an overhead of 1/8 bit per id.
STEPS_PER_SEGMENT = 512
_STATE_LOWER_BOUND = 2**32
_HEADER_FORMAT = "<QII"


class CorruptDataError(ValueError):
    """Raised when stored data fails an integrity check."""


@dataclass(frozen=True, eq=False)
class FrequencyTable:
    """Quantized frequency of each id, out of a total of ``2 ** bits`` slots."""

    frequencies: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Self:
        """Scale counts to sum to a power of two. Observed ids stay nonzero; the most frequent gets the remainder."""
        observed = counts > 0
        num_slots = 2 ** max(16, int(observed.sum()).bit_length() + 5)
        frequencies = observed + np.floor(
            counts / max(counts.sum(), 1) * (num_slots - observed.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies.astype("<u4"))

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Verify and deserialize a table written by ``to_bytes``."""
        return cls(np.frombuffer(_verify_and_strip_checksum(data), "<u4"))

    def to_bytes(self) -> bytes:
        """Serialize the table as one u32 per id, followed by a CRC-32."""
        return _append_checksum(self.frequencies.tobytes())


def _append_checksum(data: bytes) -> bytes:
    return data + struct.pack("<I", zlib.crc32(data))


def _verify_and_strip_checksum(data: bytes) -> bytes:
    if struct.pack("<I", zlib.crc32(body := data[:-4])) != data[-4:]:
        raise CorruptDataError("the stored bytes do not match their checksum")
    return body


def _checkpoint_type(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u4"), ("crc32", "<u4"), ("states", "<u8", (num_lanes,))]
    )


class Coder:
    """Encodes and decodes rANS blocks using a shared frequency table."""

    def __init__(self, table: FrequencyTable):
        self._sizes = table.frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._owners = np.repeat(
            np.arange(len(self._sizes), dtype="<i4"), table.frequencies
        )
        self._bits = len(self._owners).bit_length() - 1

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ids as one block. They are processed in reverse so that they decode in their original order."""
        ids = ids.astype("<i4")
        num_lanes = min(max(len(ids) // STEPS_PER_SEGMENT, 1), MAX_LANES)
        segment_size = num_lanes * STEPS_PER_SEGMENT
        checkpoints = np.zeros(
            -(-len(ids) // segment_size), _checkpoint_type(num_lanes)
        )
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = []
        words_written = 0
        for index in reversed(range(len(checkpoints))):
            segment = ids[index * segment_size : (index + 1) * segment_size]
            for start in reversed(range(0, len(segment), num_lanes)):
                step_ids = segment[start : start + num_lanes].astype(np.intp)
                words.append(self._push(states[: len(step_ids)], step_ids))
                words_written += len(words[-1])
            checkpoints[index] = (words_written, zlib.crc32(segment), states)
        checkpoints["word"] = words_written - checkpoints["word"]
        return _append_checksum(
            b"".join(
                [
                    struct.pack(_HEADER_FORMAT, len(ids), num_lanes, segment_size),
                    checkpoints.tobytes(),
                    *words[::-1],
                ]
            )
        )

    def _push(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Encode one id into each state in place and return the words emitted by renormalization."""
        frequencies = self._sizes[ids]
        if not frequencies.all():
            raise ValueError("an id has no slot in the frequency table")
        renorm_lanes = np.flatnonzero(states >> (64 - self._bits) >= frequencies)
        words = states[renorm_lanes]
        states[renorm_lanes] = words >> 32
        states += (
            states // frequencies * (len(self._owners) - frequencies)
            + self._starts[ids]
        )
        return words.astype("<u4")

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the block's ids at positions ``[start, end)``, decoding only the overlapping segments."""
        body = _verify_and_strip_checksum(block)
        header_size = struct.calcsize(_HEADER_FORMAT)
        num_ids, num_lanes, segment_size = struct.unpack_from(_HEADER_FORMAT, body)
        checkpoints = np.frombuffer(
            body, _checkpoint_type(num_lanes), -(-num_ids // segment_size), header_size
        )
        words = np.frombuffer(body, "<u4", offset=header_size + checkpoints.nbytes)
        end = num_ids if end is None else min(end, num_ids)
        ids = np.empty(num_ids, "<i4")
        for index in range(start // segment_size, -(-end // segment_size)):
            self._decode_segment(
                checkpoints[index],
                words,
                ids[index * segment_size : (index + 1) * segment_size],
            )
        return ids[start:end]

    def _decode_segment(
        self, checkpoint: np.void, words: np.ndarray, segment: np.ndarray
    ) -> None:
        lane_states = checkpoint["states"].copy()
        offset = int(checkpoint["word"])
        for start in range(0, len(segment), len(lane_states)):
            states = lane_states[: len(segment) - start]
            slots = states & (len(self._owners) - 1)
            ids = segment[start : start + len(lane_states)] = self._owners[
                slots.view(np.int64)
            ].astype(np.intp)
            states[:] = (
                self._sizes[ids] * (states >> self._bits) + slots - self._starts[ids]
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            if offset + len(renorm_lanes) > len(words):
                raise CorruptDataError(
                    "the block ends before its ids do; is this its frequency table?"
                )
            states[renorm_lanes] = (
                states[renorm_lanes] << 32 | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if zlib.crc32(segment) != checkpoint["crc32"]:
            raise CorruptDataError(
                "the decoded ids do not match their checksum; is this the block's frequency table?"
            )
