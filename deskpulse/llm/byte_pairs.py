"""Byte-pair encoding of whole texts with a given vocabulary, and its exact inverse.

The vocabulary is read from a tokenizer's JSON file with byte-level symbols.
A text is cut into words by the byte-level pattern; each distinct word is
merged once per worker and then looked up.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from types import SimpleNamespace

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers cut a text into words before merging.
WORDS = (
    r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same for texts in Latin letters and plain digits, which the standard library cuts faster.
LATIN, SPACE = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02af", " \t-\r\x85\xa0"
LATIN_WORDS = (
    rf" ?[{LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^{SPACE}{LATIN}0-9]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Anything but Latin letters, plain digits and common punctuation, such as other scripts and superscript digits.
NOT_LATIN = "[^\x00-\xb1\xb4-\xb8\xba\xbb\xbf-\u02af\u2010-\u2027]"
#: A worker remembers at most this many words, each of at most KEPT_CHARS characters.
KEPT_WORDS, KEPT_CHARS = 250_000, 40


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_vocabulary(path: str) -> SimpleNamespace:
    """Token ids, merge ranks and special strings of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids = content["model"]["vocab"]
    symbols = byte_symbols()
    byte_of = {c: b for b, c in enumerate(symbols)}
    merges = {}
    for rank, pair in enumerate(content["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[ids[left] << 20 | ids[right]] = (rank << 32, ids[left + right])
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    strings = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
    return SimpleNamespace(
        bytes=[ids[c] for c in symbols],
        merges=merges,
        special=special,
        strings=strings | {i: token.encode() for token, i in special.items()},
    )


def merged(word: bytes, vocabulary: SimpleNamespace) -> list[int]:
    """Merge the bytes of one word into token ids.

    Possible merges wait in a queue by rank and place (one number holds both).
    The symbols form a doubly linked list. An entry is stale, and skipped, when
    the symbols at its place no longer have that merge.
    """
    symbols = [vocabulary.bytes[b] for b in word]
    n, merge = len(symbols), vocabulary.merges.get
    queue = []
    for i in range(n - 1):
        if found := merge(symbols[i] << 20 | symbols[i + 1]):
            queue.append(found[0] | i)
    if not queue:
        return symbols
    heapq.heapify(queue)
    before, after = list(range(-1, n)), list(range(1, n + 1))
    while queue:
        entry = heapq.heappop(queue)
        i = entry & 0xFFFFFFFF
        j = after[i]
        if j == n or symbols[i] < 0:
            continue
        found = merge(symbols[i] << 20 | symbols[j])
        if not found or found[0] | i != entry:
            continue
        symbol = symbols[i] = found[1]
        symbols[j] = -1
        right = after[i] = after[j]
        before[right] = i
        if right < n and (found := merge(symbol << 20 | symbols[right])):
            heapq.heappush(queue, found[0] | i)
        left = before[i]
        if left >= 0 and (found := merge(symbols[left] << 20 | symbol)):
            heapq.heappush(queue, found[0] | left)
    return [s for s in symbols if s >= 0]


class Words(dict):
    """Encoded words, made when first asked for."""

    def __init__(self, vocabulary: SimpleNamespace):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        encoded = b"".join(i.to_bytes(4, "little") for i in merged(word.encode(), self.vocabulary))
        if len(word) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = encoded
        return encoded


def encoder(vocabulary: SimpleNamespace) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit integers."""
    if not hasattr(vocabulary, "words"):
        vocabulary.words = Words(vocabulary)
    word, special = vocabulary.words.__getitem__, vocabulary.special
    cut, cut_latin, other = regex.compile(WORDS).findall, re.compile(LATIN_WORDS).findall, re.compile(NOT_LATIN).search
    longest_first = sorted(special, key=len, reverse=True)
    parts = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")").split

    def encode(text: str) -> bytes:
        if any(s in text for s in special):
            return b"".join(
                special[part].to_bytes(4, "little") if part in special else b"".join(map(word, cut(part)))
                for part in parts(text)
            )
        return b"".join(map(word, cut(text) if other(text) else cut_latin(text)))

    return encode


def decoder(vocabulary: SimpleNamespace) -> Callable[[bytes], str]:
    """The inverse of encoder: concatenates the vocabulary's strings; broken characters become U+FFFD."""
    string = vocabulary.strings.__getitem__
    return lambda ids: b"".join(map(string, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def shared_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file and send it to the executors; its size is that of the file.

    A Python worker keeps it over its tasks, with the words encoded so far.
    """
    return spark.sparkContext.broadcast(read_vocabulary(path))


def encode_text(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of whole texts, as binary: little-endian unsigned 32-bit integers.

    Strings of special tokens in a text become those tokens. Null counts as an
    empty text, which has no ids.
    """

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(vocabulary.value)
        for texts in batches:
            yield pa.array([encode(t.as_py() or "") for t in texts], pa.binary())

    return encoded(text)


def decode_ids(ids: Column, vocabulary: Broadcast) -> Column:
    """Texts of ids as encode_text returns them. Null gives null."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = decoder(vocabulary.value)
        for rows in batches:
            yield pa.array([decode(r.as_py()) if r.is_valid else None for r in rows], pa.string())

    return decoded(ids)


def encode_and_decode(text: Column, vocabulary: Broadcast) -> Column:
    """Struct (ids, decoded) of whole texts: what encode_text returns, and the text that these ids decode to.

    Both come from one Python worker, which halves the memory that two take.
    """

    @F.arrow_udf("ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, decode = encoder(vocabulary.value), decoder(vocabulary.value)
        for texts in batches:
            ids = pa.array([encode(t.as_py() or "") for t in texts], pa.binary())
            decoded = pa.array((decode(i.as_py()) for i in ids), pa.string(), size=len(ids))
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return both(text)
