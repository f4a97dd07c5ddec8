"""A static range asymmetric numeral system for token ids, in numpy.

A segment holds many ids under one shared frequency table.  It is cut into
blocks that decode independently of each other; within a block the ids are
dealt over interleaved coders that advance together, one vector step at a
time.  The block directory is the list of checkpoints: where a block's ids
and bytes begin, and the crc32 of its ids.

Layout, little-endian: magic ``TIDS``; unsigned 32-bit table length, block
count; the zlib-compressed table (ids, then frequencies, both unsigned
32-bit); the directory (unsigned 64-bit: first id, first byte after the
directory, ids, crc32); the blocks (unsigned 64-bit final states, then 32-bit
words).
"""

from __future__ import annotations

from zlib import compress, crc32, decompress

import numpy as np

MAGIC = b"TIDS"
SCALE_BITS = 20
BLOCK = 1 << 19
CODERS = 2048
DENSE = 1 << 24  # below this, ids are counted in an array
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SHIFT = np.uint64(SCALE_BITS)
_ROOM = np.uint64(31 - SCALE_BITS + 32)


def rank_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids, how often each occurs, and the place of every id among them."""
    if not len(ids) or ids.max() >= DENSE:
        symbols, ranks, counts = np.unique(ids, return_inverse=True, return_counts=True)
        return symbols, counts, ranks
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places = np.zeros(len(counts), np.int32)
    places[symbols] = np.arange(len(symbols))
    return symbols, counts[symbols], places[ids]


def shared_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to the counts, each at least 1, summing to the scale."""
    scale = 1 << SCALE_BITS
    if len(counts) > scale:
        raise ValueError(f"more than {scale} distinct ids in a segment")
    spare = scale - len(counts)
    freqs = 1 + counts.astype(np.uint64) * np.uint64(spare) // np.uint64(max(1, counts.sum()))
    if len(freqs):
        freqs[np.argmax(freqs)] += np.uint64(scale) - freqs.sum()
    return freqs


def _starts(freqs: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(freqs)[:-1])).astype(np.uint64)


def _encode_block(ranks: np.ndarray, freqs: np.ndarray, starts: np.ndarray) -> bytes:
    states = np.full(min(CODERS, len(ranks)), _LOW, np.uint64)
    f, s = freqs[ranks], starts[ranks]
    words = []
    for at in range((len(ranks) - 1) // CODERS * CODERS, -1, -CODERS):
        freq, start = f[at : at + CODERS], s[at : at + CODERS]
        state = states[: len(freq)]
        full = state >= freq << _ROOM
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> _WORD, state)
        whole, rest = np.divmod(state, freq)
        states[: len(freq)] = (whole << _SHIFT) + rest + start
    return states.astype("<u8").tobytes() + b"".join(x.tobytes() for x in reversed(words))


def encode(ids: np.ndarray) -> bytes:
    """One segment; any number of ids, none included."""
    symbols, counts, ranks = rank_ids(ids)
    freqs = shared_table(counts)
    starts = _starts(freqs)
    table = compress(symbols.astype("<u4").tobytes() + freqs.astype("<u4").tobytes(), 1)
    directory, blocks, at = [], [], 0
    for first in range(0, len(ids), BLOCK):
        part = ids[first : first + BLOCK]
        block = _encode_block(ranks[first : first + BLOCK], freqs, starts)
        directory.append((first, at, len(part), crc32(part.astype("<u4").tobytes())))
        blocks.append(block)
        at += len(block)
    head = np.array([len(table), len(directory)], "<u4").tobytes()
    return b"".join([MAGIC, head, table, np.array(directory, "<u8").tobytes(), *blocks])


class Segment:
    """An encoded segment, of which any block can be read alone."""

    def __init__(self, data: bytes) -> None:
        if data[:4] != MAGIC:
            raise ValueError("not a segment of token ids")
        size, count = np.frombuffer(data, "<u4", 2, 4).tolist()
        table = np.frombuffer(decompress(data[12 : 12 + size]), "<u4")
        self.symbols, freqs = np.split(table, 2)
        self.freqs = freqs.astype(np.uint64)
        self.starts = _starts(self.freqs)
        self.slots = np.repeat(np.arange(len(freqs), dtype=np.int32), freqs)
        self.checkpoints = np.frombuffer(data, "<u8", 4 * count, 12 + size).reshape(-1, 4)
        self.data, self.body = data, 12 + size + 32 * count

    def block(self, k: int) -> np.ndarray:
        """The ids of block ``k``; raises ValueError if they fail their checksum."""
        _, at, count, check = self.checkpoints[k].tolist()
        end = self.checkpoints[k + 1][1] if k + 1 < len(self.checkpoints) else len(self.data) - self.body
        coders = min(CODERS, count)
        states = np.frombuffer(self.data, "<u8", coders, self.body + at).copy()
        words = np.frombuffer(self.data, "<u4", (int(end) - at) // 4 - 2 * coders, self.body + at + 8 * coders)
        out, read = np.empty(count, "<u4"), 0
        mask = np.uint64((1 << SCALE_BITS) - 1)
        for first in range(0, count, CODERS):
            state = states[: min(CODERS, count - first)]
            slot = state & mask
            rank = self.slots[slot]
            out[first : first + CODERS] = self.symbols[rank]
            state = self.freqs[rank] * (state >> _SHIFT) + slot - self.starts[rank]
            low = np.flatnonzero(state < _LOW)
            got = words[read : read + len(low)]
            if len(got) < len(low):
                raise ValueError(f"block {k} is cut short")
            state[low] = (state[low] << _WORD) | got
            read += len(low)
            states[: len(state)] = state
        if crc32(out.tobytes()) != check:
            raise ValueError(f"block {k} fails its checksum")
        return out

    def ids(self) -> np.ndarray:
        return np.concatenate([np.empty(0, "<u4"), *map(self.block, range(len(self.checkpoints)))])
