"""Static range asymmetric numeral system (rANS) codec (Duda 2013) with interleaved coders (Giesen 2014).

Symbol `i` of a block is assigned to lane `i % num_lanes`. All lanes advance in lockstep and share one
stream of 32-bit words. The block layout is little-endian throughout:

    header       magic, CRC-32 of the frequency table, symbol count, lane count, steps per checkpoint
    checkpoints  each: first word offset, CRC-32 of the symbols up to the next checkpoint, lane states
    words
    CRC-32 of all of the above

Decoding can start at any checkpoint and requires only the block and the frequency table.
"""

import struct
import zlib

import numpy as np

_MAGIC = b"RAN1"
_HEADER = "<4sIQII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_STATE_LOWER_BOUND = 1 << 31
_MIN_PRECISION_BITS = 20
_MAX_LANES = 1024
_STEPS_PER_CHECKPOINT = 256


class CorruptBlockError(ValueError):
    """Raised when a block fails a checksum or was written with a different format or frequency table."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to a power of two, giving each observed symbol a frequency of at least 1."""
    is_present = counts > 0
    total = 1 << max(_MIN_PRECISION_BITS, int(is_present.sum()).bit_length() + 2)
    frequencies = is_present + (
        counts / max(counts.sum(), 1) * (total - is_present.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies.astype("<u4")


class RansCodec:
    """Encodes and decodes blocks using a frequency table from `normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._table_crc = zlib.crc32(frequencies)
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._symbol_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )
        self._precision = len(self._symbol_of_slot).bit_length() - 1

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode `symbols` as one block. Raises ValueError if a symbol has zero frequency."""
        num_lanes = int(np.clip(len(symbols) // _STEPS_PER_CHECKPOINT, 1, _MAX_LANES))
        padding = np.full(-len(symbols) % num_lanes, self._frequency.argmax())
        grid = np.concatenate(
            [symbols, padding], dtype="<u4", casting="unsafe"
        ).reshape(-1, num_lanes)
        checkpoints = np.zeros(
            -(-len(grid) // _STEPS_PER_CHECKPOINT), _checkpoint_dtype(num_lanes)
        )

        # rANS is last-in, first-out, so encode the steps in reverse order.
        state = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = []
        words_written = 0
        for index in reversed(range(len(checkpoints))):
            steps = grid[
                index * _STEPS_PER_CHECKPOINT : (index + 1) * _STEPS_PER_CHECKPOINT
            ]
            state, emitted = self._encode_steps(steps, state)
            words.append(emitted)
            words_written += len(emitted)
            checkpoints[index] = (words_written, zlib.crc32(steps), state)
        checkpoints["first_word"] = words_written - checkpoints["first_word"]

        header = struct.pack(
            _HEADER,
            _MAGIC,
            self._table_crc,
            len(symbols),
            num_lanes,
            _STEPS_PER_CHECKPOINT,
        )
        body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
        return body + _checksum(body)

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode the symbols in [`start`, `stop`), beginning at the last checkpoint at or before `start`."""
        body, checksum = block[:-4], block[-4:]
        if len(body) < _HEADER_BYTES or checksum != _checksum(body):
            raise CorruptBlockError("the block does not match its checksum")
        magic, table_crc, num_symbols, num_lanes, interval = struct.unpack_from(
            _HEADER, body
        )
        if (magic, table_crc) != (_MAGIC, self._table_crc):
            raise CorruptBlockError(
                "the block was written in another format or with another frequency table"
            )

        num_steps = -(-num_symbols // num_lanes)
        symbols_per_checkpoint = interval * num_lanes
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(num_lanes), -(-num_steps // interval), _HEADER_BYTES
        )
        words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        stop = num_symbols if stop is None else min(stop, num_symbols)
        parts = [np.zeros(0, "<u4")]
        for index in range(
            start // symbols_per_checkpoint, -(-stop // symbols_per_checkpoint)
        ):
            first_word, crc, state = checkpoints[index]
            symbols = self._decode_steps(
                min(interval, num_steps - index * interval), state, words[first_word:]
            )
            if zlib.crc32(symbols) != crc:
                raise CorruptBlockError(
                    f"the symbols after checkpoint {index} do not match their checksum"
                )
            parts.append(
                symbols[
                    max(start - index * symbols_per_checkpoint, 0) : stop
                    - index * symbols_per_checkpoint
                ]
            )
        return np.concatenate(parts)

    def _encode_steps(
        self, steps: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        frequencies = self._frequency[steps]
        first_slots = self._first_slot[steps]
        if not frequencies.all():
            raise ValueError("a symbol is missing from the frequency table")
        words = []
        for frequency, first_slot in zip(frequencies[::-1], first_slots[::-1]):
            renorm_lanes = np.flatnonzero(state >> (63 - self._precision) >= frequency)
            words.append(state[renorm_lanes])
            state[renorm_lanes] = words[-1] >> 32
            quotient, remainder = np.divmod(state, frequency)
            state = (quotient << self._precision) + remainder + first_slot
        return state, np.concatenate(words[::-1]).astype("<u4")

    def _decode_steps(
        self, num_steps: int, state: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        grid = np.empty((num_steps, len(state)), "<u4")
        words_read = 0
        for symbols in grid:
            slot = state & (len(self._symbol_of_slot) - 1)
            symbols[:] = self._symbol_of_slot[slot.view(np.int64)]
            state = (
                self._frequency.take(symbols) * (state >> self._precision)
                + slot
                - self._first_slot.take(symbols)
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        return grid.ravel()


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("crc", "<u4"), ("states", "<u8", (num_lanes,))]
    )
