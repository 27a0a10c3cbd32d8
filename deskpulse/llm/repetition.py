"""Repetition within a text, from a suffix array over its words.

The suffixes of a text are sorted by prefix doubling. Neighbours in that order
share the longest common prefixes, whose intervals are the maximal repeated
runs of words. The union of these runs tells how much of a text is said more than once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.llm.shingles import byte_values, mixed, text_bytes, word_hashes

WORD_BYTES = byte_values(b"\t\n\v\f\r ", fold_case=False)
LINE_BYTES = byte_values(b"\n", fold_case=False)
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Runs of so many words count for n_repeat_words.
WINDOW = 3

MEASURES = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
longest_repeat long, repeats array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class RepetitionLimits:
    """What a text may repeat: runs of at least run_words words may cover this share of it, none may be longer than longest_words."""

    run_words: int = 10
    covered_percent: int = 30
    longest_words: int = 200


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest run of symbols that starts there and also elsewhere.

    This is the longer of the common prefixes with both neighbours in suffix
    order. Memory grows with the symbols and the logarithm of the longest run.
    """
    n = len(symbols)
    if n < 2:
        return np.zeros(n, np.int64)
    # A suffix ranks as the number of smaller ones; those alike so far share a rank.
    order = np.argsort(symbols)
    ordered = symbols[order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(new, append=n)
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = np.repeat(new, sizes)
    tied = order[np.repeat(sizes > 1, sizes)]
    levels, length = [rank], 1
    while len(tied):
        own, after = rank[tied].astype(np.int64), rank[np.minimum(tied + length, n)]
        by = np.argsort(own * (n + 1) + after + 1)
        tied, own, after = tied[by], own[by], after[by]
        group = np.concatenate([[True], own[1:] != own[:-1]])
        part = group | np.concatenate([[True], after[1:] != after[:-1]])
        groups, parts = np.flatnonzero(group), np.flatnonzero(part)
        sizes = np.diff(parts, append=len(tied))
        inside = parts - groups[np.searchsorted(groups, parts, "right") - 1]
        rank = rank.copy()
        rank[tied] = own + np.repeat(inside, sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        levels.append(rank)
        length *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    alike = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right = left[alike], right[alike]
    for level in range(len(levels) - 1, -1, -1):
        step = np.where(levels[level][left] == levels[level][right], 1 << level, 0)
        left, right = left + step, right + step
        shared[alike] += step
    longest = np.zeros(n, np.int64)
    longest[suffixes[:-1]] = shared
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], shared)
    return longest


def repeated_runs(longest: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the union of all maximal repeated runs of at least `least` symbols."""
    starts = np.flatnonzero(longest >= least)
    # A run that also goes on to the left is part of a longer one.
    inner = (starts > 0) & (longest[starts - 1] == longest[starts] + 1)
    starts = starts[~inner]
    if not len(starts):
        return starts, starts
    ends = np.maximum.accumulate(starts + longest[starts])
    first = np.concatenate([[True], starts[1:] >= ends[:-1]])
    last = np.concatenate([first[1:], [True]])
    return starts[first], ends[last]


def _covered(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many positions the runs cover between each two bounds; no run crosses a bound."""
    total = np.concatenate([[0], np.cumsum(ends - starts)])
    return np.diff(total[np.searchsorted(starts, bounds)])


def _line_repeats(data: np.ndarray, base: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each text, its lines with a word that are equal to an earlier one."""
    lines, starts = word_hashes(data, base[:-1], LINE_BYTES)
    filled = np.diff(np.searchsorted(words, starts), append=len(words))
    lines, starts = lines[filled > 0], starts[filled > 0]
    text = np.searchsorted(base, starts, "right") - 1
    order = np.lexsort((lines, text))
    lines, text = lines[order], text[order]
    again = (lines[1:] == lines[:-1]) & (text[1:] == text[:-1])
    return np.bincount(text[1:][again], minlength=len(base) - 1)


def _measured(texts: pa.Array, run_words: int) -> pa.StructArray:
    columns: list[list[np.ndarray]] = [[] for _ in range(6)]
    run_starts, run_ends, run_counts = [], [], []
    for _, data, base in text_bytes(texts):
        hashes, starts = word_hashes(data, base[:-1], WORD_BYTES)
        bounds = np.searchsorted(starts, base)
        counts = np.diff(bounds)
        text = np.repeat(np.arange(len(counts)), counts)
        # Each text has symbols of its own, so that nothing is shared between texts.
        longest = repeat_lengths(mixed(hashes + mixed(text.astype(np.uint64) + np.uint64(1))))
        characters = np.concatenate([[0], np.cumsum((data & 0xC0 != 0x80) & (WORD_BYTES[data] != 0))])
        symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
        most = np.zeros(len(counts), np.int64)
        np.maximum.at(most, text, longest)
        columns[0].append(counts)
        columns[1].append(np.diff(characters[base]))
        columns[2].append(np.diff(symbols[base]))
        columns[3].append(_line_repeats(data, base, starts))
        columns[4].append(_covered(*repeated_runs(longest, WINDOW), bounds))
        columns[5].append(most)
        first, last = repeated_runs(longest, run_words)
        of = np.searchsorted(bounds, first, "right") - 1
        run_starts.append(first - bounds[of])
        run_ends.append(last - bounds[of])
        run_counts.append(np.bincount(of, minlength=len(counts)))

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)

    offsets = np.concatenate([[0], np.cumsum(joined(run_counts))]).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(joined(run_starts)), pa.array(joined(run_ends))], ["start", "end"])
    names = [field.split()[0] for field in MEASURES.replace("\n", " ").split(", ")[:6]]
    return pa.StructArray.from_arrays(
        [*[pa.array(joined(c)) for c in columns], pa.ListArray.from_arrays(pa.array(offsets), spans)], [*names, "repeats"]
    )


def repetition(text: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """What a text holds and repeats, as a struct.

    n_words; word_chars, the characters in words; n_symbols, its characters of #*$%&|<>;
    n_dup_lines, its lines with a word that are equal to an earlier line;
    n_repeat_words, the words in runs of three that occur at least twice;
    longest_repeat, the longest run of words that occurs twice, overlaps included;
    and repeats, the word offsets of all repeated runs of at least limits.run_words.

    Words are what ASCII white space separates, compared with their case. Null
    and empty texts have zeros and no runs. Whole texts are read, however long.
    """

    @F.arrow_udf(MEASURES)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _measured(texts, limits.run_words)

    return measured(text)


def repeats_little(measures: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """Whether a text stays within the limits."""
    covered = F.aggregate(measures["repeats"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    short = measures["longest_repeat"] <= limits.longest_words
    return short & (100 * covered <= limits.covered_percent * measures["n_words"])
