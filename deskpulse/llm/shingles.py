"""Word shingles of whole Arrow text columns, hashed with numpy instead of a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in pieces of about this many bytes, so that the working arrays stay small.
PIECE_BYTES = 1 << 21


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (two multiply-xorshift rounds)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def byte_values(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A random 64-bit value per byte: A-Z may share those of a-z, separators have 0 and so add nothing."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


BYTE_VALUES = byte_values(b"\t\n\v\f\r ")
POSITION_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    """The first n powers of an odd factor modulo 2**64."""
    factors = np.full(n, POSITION_FACTOR)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def word_hashes(
    data: np.ndarray, starts_of_texts: np.ndarray, table: np.ndarray = BYTE_VALUES
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts that lie one after another in data; bytes with 0 in the table separate words.

    Returns the hashes in order and the offset in data at which each word starts.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = table[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begun = starts_of_texts[starts_of_texts < len(data)]
    first[begun] = inside[begun]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    # White space after a word has value 0, whatever its place.
    values = values[starts[0] :] * _powers(int(spans.max()))[place]
    return mixed(np.add.reduceat(values, starts - starts[0])), starts


def text_bytes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about PIECE_BYTES: the index of the first, their bytes, and where each text starts and the last ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + PIECE_BYTES, "right")) - 1)
        yield begin, data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        begin = end


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole word sequence as the
    only one; a null text or one without words has none.
    """
    valid = np.asarray(texts.is_valid())
    for begin, data, base in text_bytes(texts):
        hashes, starts = word_hashes(data, base[:-1])
        bounds = np.searchsorted(starts, base)
        joined = hashes
        for k in range(1, words):
            joined = mixed(joined[:-1] * np.uint64(3) + hashes[k:])
        for i in range(len(base) - 1):
            low, high = bounds[i], bounds[i + 1]
            if low == high or not valid[begin + i]:
                yield np.zeros(0, np.uint64)
            elif high - low < words:
                whole = hashes[low : low + 1]
                for k in range(low + 1, high):
                    whole = mixed(whole * np.uint64(5) + hashes[k : k + 1])
                yield whole
            else:
                yield np.unique(joined[low : high - words + 1])
