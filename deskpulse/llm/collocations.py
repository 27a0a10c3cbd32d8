"""Phrases that occur often and hold together, found in two passes over the texts.

First the texts are summarised: each partition of the phrases' hashes has
Misra-Gries summaries that merge into one, with more counters than its mass
divided by the threshold, so that everything frequent survives. Words and pairs
come first, then longer phrases, which can only be frequent if their pairs are.
A last pass counts the survivors exactly, by their text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.shingles import byte_values, mixed, text_bytes, word_hashes
from deskpulse.llm.storage import stored

LONGEST_PHRASE = 5
PIECE_ENDS = b".,;:!?\n\v\f\r"
PHRASE_BYTES = byte_values(b"\t " + PIECE_ENDS)
ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: A task counts so many occurrences before it passes their counts on.
COUNTED = 1 << 21
#: Counters of a summary. There are so many summaries that each has four times its mass divided by the threshold.
COUNTERS = 1 << 18
#: Survivors are told by a bitmap of this fixed size; when it fills up, more is counted, and results stay the same.
SLOT_BITS = 27

COUNTS = "part int, grams binary, counts binary"
PHRASES = "lang string, phrase string, words int, n long"
PACKED = "part int, lang array<string>, phrase array<string>, words array<int>, n array<long>"


class Summary:
    """A Misra-Gries summary that never loses a key of at least `threshold` occurrences.

    When the counters are full, all are lowered so that half of them become
    free. That takes away at least half of them each time, so with counters
    above twice the mass divided by the threshold the total stays below the
    threshold. Where it would not, the summary gets more counters instead.
    """

    def __init__(self, threshold: int, counters: int = COUNTERS):
        self.threshold, self.counters, self.lowered = threshold, counters, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = counted(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        while len(self.keys) > self.counters:
            by = int(np.partition(self.counts, -self.counters // 2)[-self.counters // 2])
            if self.lowered + by >= self.threshold:
                self.counters *= 2
                continue
            self.lowered += by
            self.counts = self.counts - by
            self.keys, self.counts = self.keys[self.counts > 0], self.counts[self.counts > 0]

    def frequent(self) -> np.ndarray:
        """All keys that may have reached the threshold."""
        return self.keys[self.counts + self.lowered >= self.threshold]


def counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order with their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


class Words:
    """The words of a run of texts: hashes that tell languages apart, their pieces, and where they lie in the bytes."""

    def __init__(self, data: np.ndarray, base: np.ndarray, languages: np.ndarray):
        self.hashes, self.starts = word_hashes(data, base[:-1], PHRASE_BYTES)
        self.text = np.searchsorted(base, self.starts, "right") - 1
        self.hashes = mixed(self.hashes + languages[self.text])
        piece = np.cumsum(ENDS[data])[self.starts] if len(self.starts) else self.starts
        new = (piece[1:] != piece[:-1]) | (self.text[1:] != self.text[:-1])
        #: For each word, how many words its piece still has from there on.
        ends = np.flatnonzero(np.concatenate([new, [True]])) if len(self.starts) else self.starts
        self.left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(self.starts)) + 1

    def grams(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of so many words start, and their hashes."""
        at = np.flatnonzero(self.left >= words)
        joined = self.hashes[at]
        for k in range(1, words):
            joined = mixed(joined * np.uint64(3) + self.hashes[at + k])
        return at, joined


def _survive(survivors: np.ndarray, grams: np.ndarray) -> np.ndarray:
    slot = grams & np.uint64((1 << SLOT_BITS) - 1)
    return (survivors[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _linked(words: Words, survivors: np.ndarray) -> np.ndarray:
    """For each word, whether it and the next one of its piece form a pair that survives."""
    linked = np.zeros(len(words.starts), bool)
    at, pairs = words.grams(2)
    linked[at] = _survive(survivors, pairs)
    return linked


def _gram_counts(parts: int, lengths: range, survivors: Broadcast | None):
    """An Arrow function that counts the hashes of phrases of these lengths, in the parts that its summaries hold.

    With survivors, only phrases whose pairs are all among them count.
    """

    def of_pairs(words: Words, length: int, linked: np.ndarray | None) -> np.ndarray:
        at, grams = words.grams(length)
        for k in range(length - 1 if linked is not None else 0):
            some = linked[at + k]
            at, grams = at[some], grams[some]
        return grams

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def passed_on() -> pa.RecordBatch:
            keys = np.concatenate(held) if held else np.zeros(0, np.uint64)
            keys, counts = counted(keys, np.ones(len(keys), np.int64))
            held.clear()
            # The highest bits of a hash tell its part.
            part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            numbers, starts = np.unique(part, return_index=True)
            counts = counts.astype(np.uint32)
            ends = np.append(starts, len(keys))[1:]
            some = [(keys[i:j].tobytes(), counts[i:j].tobytes()) for i, j in zip(starts, ends, strict=True)]
            return pa.record_batch(
                [
                    pa.array(numbers.astype(np.int32)),
                    pa.array([x for x, _ in some], pa.binary()),
                    pa.array([x for _, x in some], pa.binary()),
                ],
                names=["part", "grams", "counts"],
            )

        for batch in batches:
            languages = batch.column("key").to_numpy().view(np.uint64)
            for begin, data, base in text_bytes(batch.column("text")):
                words = Words(data, base, languages[begin : begin + len(base) - 1])
                linked = None if survivors is None else _linked(words, survivors.value)
                for length in lengths:
                    held.append(of_pairs(words, length, linked))
                if sum(map(len, held)) >= COUNTED:
                    yield passed_on()
        yield passed_on()

    return run


def _summarised(threshold: int):
    """An Arrow function that merges the counts of each part into its summary, and returns what survives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for part, grams, counts in zip(*(batch.column(c) for c in ("part", "grams", "counts")), strict=True):
                summary = summaries.setdefault(part.as_py(), Summary(threshold))
                counts = np.frombuffer(counts.as_py(), np.uint32).astype(np.int64)
                summary.merge(np.frombuffer(grams.as_py(), np.uint64), counts)
        for summary in summaries.values():
            yield pa.record_batch([pa.array(summary.frequent().view(np.int64))], names=["gram"])

    return run


def _survivors(texts: DataFrame, lengths: range, threshold: int, mass: int, known: Broadcast | None) -> DataFrame:
    """Hashes of all phrases of these lengths that may occur `threshold` times; mass is at least how many there are."""
    parts = 1 + 4 * mass // (threshold * COUNTERS)
    counts = texts.mapInArrow(_gram_counts(parts, lengths, known), COUNTS).repartition(parts, "part")
    return stored(counts.mapInArrow(_summarised(threshold), "gram long"), "survivors")


def _bitmap(grams: DataFrame) -> np.ndarray:
    """A bit for each slot of the hashes of grams, packed; its size is fixed."""
    slot = F.col("gram").bitwiseAND((1 << SLOT_BITS) - 1) + 1
    parts = grams.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bits = np.zeros(1 << (SLOT_BITS - 3), np.uint8)
    for part in parts.collect():
        some = np.frombuffer(part["bits"], np.uint8)
        bits[(part["part"] - 1) * len(some) :][: len(some)] = some
    return bits


def _phrase_counts(survivors: Broadcast, longest: int, parts: int):
    """An Arrow function that counts the phrases of up to `longest` words that survive, and all words as the phrase of none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, int] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            languages = batch.column("key").to_numpy().view(np.uint64)
            for begin, data, base in text_bytes(batch.column("text")):
                words = Words(data, base, languages[begin : begin + len(base) - 1])
                if not len(words.starts):
                    continue
                of = names[begin : begin + len(base) - 1]
                for name, n in zip(of, np.bincount(words.text, minlength=len(of)), strict=True):
                    if n:
                        held[name, "", 0] = held.get((name, "", 0), 0) + int(n)
                inside = PHRASE_BYTES[data] != 0
                lengths = np.add.reduceat(inside, words.starts, dtype=np.int64)
                # Lower-cased words with one space after each.
                sizes = lengths + 1
                places = np.cumsum(sizes) - sizes
                clean = np.full(int(sizes.sum()), 32, np.uint8)
                clean[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)] = LOWER[data[inside]]
                clean = clean.tobytes()
                for n in range(1, longest + 1):
                    at, grams = words.grams(n)
                    able = _survive(survivors.value, grams)
                    at, grams = at[able], grams[able]
                    _, first, times = np.unique(grams, return_index=True, return_counts=True)
                    first = at[first]
                    last = first + n - 1
                    ends = places[last] + lengths[last]
                    for name, low, high, count in zip(
                        of[words.text[first]], places[first].tolist(), ends.tolist(), times.tolist(), strict=True
                    ):
                        key = name, clean[low:high], n
                        held[key] = held.get(key, 0) + count
                if len(held) * 8 >= COUNTED:
                    yield _packed(held, parts)
        yield _packed(held, parts)

    return run


def _packed(held: dict[tuple, int], parts: int) -> pa.RecordBatch:
    """The counts so far in one row for each part that phrases are dealt to; empties held."""
    dealt: dict[int, list] = {}
    for (lang, phrase, words), n in held.items():
        dealt.setdefault(zlib.crc32(phrase or b"") % parts, []).append((lang, (phrase or b"").decode("utf-8", "replace"), words, n))
    held.clear()
    columns = [[list(column) for column in zip(*rows, strict=True)] for rows in dealt.values()]
    kinds = (pa.string(), pa.string(), pa.int32(), pa.int64())
    arrays = [pa.array([c[i] for c in columns], pa.list_(kind)) for i, kind in enumerate(kinds)]
    return pa.record_batch([pa.array(list(dealt), pa.int32()), *arrays], names=["part", "lang", "phrase", "words", "n"])


def _summed(threshold: int):
    """An Arrow function that adds up the counts of its parts, and returns what reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            lang, phrase, words, n = (batch.column(c).flatten().to_pylist() for c in ("lang", "phrase", "words", "n"))
            for key, count in zip(zip(lang, phrase, words, strict=True), n, strict=True):
                total[key] += count
        rows = [(*key, n) for key, n in total.items() if n >= threshold or key[2] == 0]
        lang, phrase, words, n = zip(*rows, strict=True) if rows else ((), (), (), ())
        arrays = [pa.array(lang, pa.string()), pa.array(phrase, pa.string()), pa.array(words, pa.int32()), pa.array(n, pa.int64())]
        yield pa.record_batch(arrays, names=["lang", "phrase", "words", "n"])

    return run


def frequent_phrases(documents: DataFrame, threshold: int = 100, longest: int = LONGEST_PHRASE) -> DataFrame:
    """All phrases of 1 to `longest` words that occur at least `threshold` times in a language, and how often (n).

    documents has text and lang (null: und). Texts are lower-cased (A-Z), cut into pieces at
    .,;:!? and line ends, and these into words at spaces and tabs; a phrase
    lies within one piece. Returns lang, phrase (joined by spaces), words and
    n; the row of zero words counts all words of the language. Null and empty
    texts have none. Hashes only choose what is counted, by its text.
    """
    spark = documents.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("key"), F.col("text").cast("string").alias("text"))
    # There is at most one word, and so one phrase of each length, for every two bytes.
    mass = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    short = _survivors(texts, range(1, 3), threshold, mass, None)
    pairs = spark.sparkContext.broadcast(_bitmap(short))
    long = _survivors(texts, range(3, longest + 1), threshold, mass * max(longest - 2, 0) // 2, pairs)
    survivors = spark.sparkContext.broadcast(_bitmap(short.unionByName(long)))
    parts = 1 + 4 * mass // (threshold * COUNTERS)
    counts = texts.mapInArrow(_phrase_counts(survivors, longest, parts), PACKED).repartition(parts, "part")
    return stored(counts.mapInArrow(_summed(threshold), PHRASES), "phrases")


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(documents: DataFrame, threshold: int = 100, longest: int = LONGEST_PHRASE, top: int = 2000) -> DataFrame:
    """Each language's best phrases of 2 to `longest` words, by how much oftener they occur than their parts suggest.

    A phrase that occurs a times among n words, cut into parts that occur l and
    r times, scores floor(1000 * a * n / (l * r)); the weakest cut counts, the
    first of equal ones. Phrases inside a longer one that occurs as often are left out.
    Returns lang, rank (from 1), phrase, a, l, r, n and score, the `top` first
    of each language by score, a and phrase. See frequent_phrases for how texts
    are read; without frequent phrases there are no rows.
    """
    counts = frequent_phrases(documents, threshold, longest)
    words = F.split("phrase", " ")
    found = counts.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"))

    # Every phrase within a longer one, with the highest count of such a longer one.
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: _part(words, start, size)),
        )
    )
    within = found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    within = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    found = found.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a")

    parts = counts.where("words >= 1").select("lang", "phrase", "n")
    cut = found.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cut = cut.select("*", _part(words, F.lit(1), F.col("cut")).alias("left"), _part(words, F.col("cut") + 1, F.col("words")).alias("right"))
    cut = cut.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Languages are too many to name but few enough to join last.
    totals = counts.where("words = 0").select("lang", "n")
    cut = cut.join(totals, "lang")
    wide = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r", "n")}
    score = F.expr("div(1000 * wide_a * wide_n, wide_l * wide_r)")
    cut = cut.withColumns({f"wide_{c}": x for c, x in wide.items()}).withColumn("score", score)
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    scored = scored.select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score").withColumn("rank", rank)
    return scored.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
