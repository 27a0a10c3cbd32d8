"""Removal of benchmark passages from training text with a suffix automaton of the benchmark's items.

The automaton recognises every run of words that occurs in an item. Document
words stream through it while the length of the longest match is tracked; where
that reaches the limit, the words belong to a benchmark passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from types import SimpleNamespace

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored

#: An automaton holds about this many item words; a larger benchmark takes several, one after another.
AUTOMATON_WORDS = 200_000

#: A-Z become a-z; ASCII characters that are neither letters nor digits become spaces.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))

FOUND = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>,rest:string>"
FOUND_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
        ("rest", pa.string()),
    ]
)


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def build_automaton(items: Iterable[tuple[str | None, list[bytes]]], window: int) -> SimpleNamespace:
    """A generalised suffix automaton of (item_id, words).

    Each state has the items that contain its words (for matches of a whole
    window) and the items shorter than a window that end there.
    """
    following: list[dict[bytes, int]] = [{}]
    link, length, owners = [-1], [0], [set()]
    short: dict[int, set] = {}

    def add(state: int, word: bytes) -> int:
        """The state of the item's words so far with one word more."""
        there = following[state].get(word)
        if there is not None and length[there] == length[state] + 1:
            return there
        split = there is not None
        new = len(link)
        following.append(dict(following[there]) if split else {})
        link.append(link[there] if split else 0)
        length.append(length[state] + 1)
        owners.append(set(owners[there]) if split else set())
        if split:
            link[there] = new
            while state >= 0 and following[state].get(word) == there:
                following[state][word] = new
                state = link[state]
            return new
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state >= 0:
            link[new] = add(state, word)
        return new

    for item_id, words in items:
        state = 0
        for word in words:
            state = add(state, word)
        if 0 < len(words) < window:
            short.setdefault(state, set()).add((len(words), item_id))
        state = 0
        for word in words:
            state = following[state][word]
            above = state
            while above > 0 and item_id not in owners[above]:
                owners[above].add(item_id)
                above = link[above]
    # A state's words of exactly one window lie in the state itself or above it.
    whole, ends = [0] * len(link), [()] * len(link)
    for state in sorted(range(1, len(link)), key=length.__getitem__):
        above = link[state]
        whole[state] = whole[above] if length[above] >= window else state if length[state] >= window else 0
        ends[state] = (*ends[above], *short.get(state, ()))
    least = min([window, *(n for x in short.values() for n, _ in x)])
    return SimpleNamespace(
        following=following, link=link, length=length, owners=owners, whole=whole, ends=ends, window=window, least=least
    )


def find_passages(words: list[bytes], automaton: SimpleNamespace) -> tuple[list[list[int]], set]:
    """Maximal runs [start, end) of words that benchmark passages cover, and the items these come from."""
    following, link, length = automaton.following, automaton.link, automaton.length
    window, least = automaton.window, automaton.least
    spans: list[list[int]] = []
    items: set = set()
    state = matched = 0
    for i, word in enumerate(words, 1):
        there = following[state].get(word)
        if there is None:
            while state and there is None:
                state = link[state]
                there = following[state].get(word)
            matched = length[state]
            if there is None:
                continue
        state = there
        matched += 1
        if matched < least:
            continue
        covered = 0
        if matched >= window:
            covered = window
            items |= automaton.owners[automaton.whole[state]]
        for size, item in automaton.ends[state]:
            if size <= matched:
                covered = max(covered, size)
                items.add(item)
        if covered:
            start = i - covered
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append([start, i])
    return spans, items


def benchmark_automata(benchmark: DataFrame, window: int = 10) -> list[Broadcast]:
    """Automata of the benchmark's items (item_id, text), each of bounded size.

    Items without words are left out; equal ids count as one item. The table
    is read through the driver row by row, never as a whole.
    """
    context = benchmark.sparkSession.sparkContext
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    automata, held, size = [], [], 0
    for item_id, text in rows.toLocalIterator():
        held.append((item_id, words_of(text)))
        size += len(held[-1][1])
        if size >= AUTOMATON_WORDS:
            automata.append(context.broadcast(build_automaton(held, window)))
            held, size = [], 0
    if held or not automata:
        automata.append(context.broadcast(build_automaton(held, window)))
    return automata


def _joined(spans: list[list[int]]) -> list[list[int]]:
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return joined


def without_spans(text: str, spans: list[list[int]]) -> str:
    """The text without the words in spans [start, end) and what stands between them."""
    data = text.encode()
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(WORD_BYTES))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def _rest(text: str | None, n_words: int, spans: list[list[int]], coverage: int) -> str | None:
    hit = sum(end - start for start, end in spans)
    if not hit:
        return text
    return None if 100 * hit >= coverage * n_words else without_spans(text, spans)


def _passages(text: Column, before: Column, automaton: Broadcast, coverage: int | None) -> Column:
    @F.arrow_udf(FOUND)
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = automaton.value
        for texts, earlier in batches:
            rows = []
            for text, last in zip(texts, earlier, strict=True):
                text = text.as_py()
                words = words_of(text or "")
                spans, items = find_passages(words, known)
                if last.is_valid:
                    last = last.as_py()
                    spans = _joined(spans + [[s["start"], s["end"]] for s in last["spans"]])
                    items |= set(last["items"])
                rest = None if coverage is None else _rest(text, len(words), spans, coverage)
                spans = [{"start": s, "end": e} for s, e in spans]
                rows.append({"n_words": len(words), "spans": spans, "items": sorted(items - {None}), "rest": rest})
            yield pa.array(rows, FOUND_ARROW)

    # Spark copies a deterministic function into a filter on its result, which would search every text twice, in two workers a task.
    return found.asNondeterministic()(text, before)


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 10, coverage: int | None = None) -> DataFrame:
    """Add column `passages` to documents: what their whole texts share with benchmark items.

    A passage is `window` consecutive words of an item, or all words of an
    item with fewer (which is covered wholly). Words are runs of ASCII letters
    and digits and of other characters, A-Z lower-cased. The struct has n_words,
    spans (word positions [start, end) that passages cover, merged) and items
    (sorted distinct item_ids; passages of items without an id count in spans
    only). A null text has no words, and without items nothing is found. An
    existing column `passages` is replaced.

    With a `coverage` limit in percent, `rest` is the text without its
    passages, or null where they make up that share of its words or more.
    """
    automata = benchmark_automata(benchmark, window)
    found = documents.withColumn("passages", F.lit(None).cast(FOUND))
    for k, automaton in enumerate(automata):
        last = k + 1 == len(automata)
        found = found.withColumn("passages", _passages(F.col("text"), F.col("passages"), automaton, coverage if last else None))
        if not last:
            found = stored(found, "passages")
    return found
