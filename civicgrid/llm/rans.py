"""A static range asymmetric numeral system (rANS) coder with interleaved lanes.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Token ``i`` of a block belongs to lane ``i % lanes``. Every lane has a 64-bit state and emits 32-bit
words to a shared stream, so one NumPy step advances all lanes. Every ``SEGMENT_STEPS`` steps the
block records a checkpoint, from which that segment can be decoded and verified independently.
"""

import zlib
from dataclasses import dataclass
from typing import Self

import numpy as np

from civicgrid.llm.tokens import ID_TYPE
from civicgrid.session import register_module_by_value

register_module_by_value(__name__)

PRECISION_BITS = 20
STATE_LOWER_BOUND = 1 << 31
MAX_LANES = 1024
SEGMENT_STEPS = 512
STATE_TYPE = np.dtype("<u8")
WORD_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class EncodedBlock:
    """Encoded tokens, with the lane ``states``, first word offset and CRC-32 of each segment."""

    n_tokens: int
    lanes: int
    states: bytes
    first_words: list[int]
    checksums: list[int]
    words: bytes

    @property
    def segment_tokens(self) -> int:
        return self.lanes * SEGMENT_STEPS


class FrequencyTable:
    """Token frequencies shared by all blocks, quantised to ``2 ** PRECISION_BITS`` slots."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, np.uint64)
        self._first_slots = np.cumsum(self.frequencies) - self.frequencies
        self._ids_by_slot = None

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Allocate slots in proportion to ``counts``, with at least one for each id that occurs."""
        is_present = counts > 0
        free_slots = (1 << PRECISION_BITS) - int(is_present.sum())
        if free_slots < 0:
            raise ValueError("There are more distinct ids than slots.")
        frequencies = is_present + (counts / max(counts.sum(), 1) * free_slots).astype(
            np.int64
        )
        frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
        return cls(frequencies)

    def encode(self, ids: np.ndarray) -> EncodedBlock:
        """Encode the tokens in reverse order, so that decoding runs forwards."""
        lanes = min(len(ids) // SEGMENT_STEPS + 1, MAX_LANES)
        token_frequencies = self.frequencies.take(ids)
        first_slots = self._first_slots.take(ids)
        if not token_frequencies.all():
            raise ValueError("An id is missing from the frequency table.")
        states = np.full(lanes, STATE_LOWER_BOUND, STATE_TYPE)
        emitted, n_words, checkpoints = [], 0, []
        for start in reversed(range(0, len(ids), lanes)):
            frequency = token_frequencies[start : start + lanes]
            state = states[: len(frequency)]
            (renorm_lanes,) = (state >> (63 - PRECISION_BITS) >= frequency).nonzero()
            emitted.append(state[renorm_lanes])
            state[renorm_lanes] = emitted[-1] >> 32
            n_words += len(renorm_lanes)
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION_BITS)
                + remainder
                + first_slots[start : start + lanes]
            )
            if start % (lanes * SEGMENT_STEPS) == 0:
                segment = ids[start : start + lanes * SEGMENT_STEPS].astype(
                    ID_TYPE, copy=False
                )
                checkpoints.insert(0, (states.tobytes(), n_words, zlib.crc32(segment)))
        return EncodedBlock(
            n_tokens=len(ids),
            lanes=lanes,
            states=b"".join(state_bytes for state_bytes, _, _ in checkpoints),
            first_words=[
                n_words - remaining_words for _, remaining_words, _ in checkpoints
            ],
            checksums=[checksum for _, _, checksum in checkpoints],
            words=np.concatenate([states[:0], *reversed(emitted)])
            .astype(WORD_TYPE)
            .tobytes(),
        )

    def decode(
        self, block: EncodedBlock, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode tokens ``start:stop`` of the block, reading only the segments that contain them.

        Raises ``ValueError`` if any of those segments fails its checksum.
        """
        stop = block.n_tokens if stop is None else stop
        first_segment, offset = divmod(start, block.segment_tokens)
        segment_indices = range(first_segment, -(-stop // block.segment_tokens))
        segments = [self._decode_segment(block, segment) for segment in segment_indices]
        return np.concatenate([np.empty(0, ID_TYPE), *segments])[
            offset : offset + stop - start
        ]

    def _decode_segment(self, block: EncodedBlock, segment: int) -> np.ndarray:
        if self._ids_by_slot is None:
            all_ids = np.arange(len(self.frequencies), dtype=ID_TYPE)
            self._ids_by_slot = np.repeat(all_ids, self.frequencies.astype(np.int64))
        states = (
            np.frombuffer(block.states, STATE_TYPE)
            .reshape(-1, block.lanes)[segment]
            .copy()
        )
        # Pad with one word so that a corrupt stream still reaches checksum validation.
        words = np.frombuffer(block.words + bytes(WORD_TYPE.itemsize), WORD_TYPE)
        next_word = block.first_words[segment]
        lane_indices = np.arange(block.lanes)
        n_tokens = min(
            block.segment_tokens, block.n_tokens - segment * block.segment_tokens
        )
        ids = np.empty(n_tokens, ID_TYPE)
        for start in range(0, n_tokens, block.lanes):
            state = states[: n_tokens - start]
            slot = state & ((1 << PRECISION_BITS) - 1)
            decoded = ids[start : start + block.lanes] = self._ids_by_slot.take(
                slot.view(np.int64)
            )
            state >>= PRECISION_BITS
            state *= self.frequencies.take(decoded)
            state += slot - self._first_slots.take(decoded)
            (renorm_lanes,) = (state < STATE_LOWER_BOUND).nonzero()
            refill = words.take(
                next_word + lane_indices[: len(renorm_lanes)], mode="clip"
            )
            state[renorm_lanes] = state[renorm_lanes] << 32 | refill
            next_word += len(renorm_lanes)
        if zlib.crc32(ids) != block.checksums[segment]:
            raise ValueError(f"Segment {segment} of a token block fails its checksum.")
        return ids
