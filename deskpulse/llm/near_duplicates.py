"""Near-duplicate texts by one-permutation MinHash, star-shaped candidates and exact confirmation.

One scan hashes each text's word shingles. A single permutation is cut into
bins whose minima form the signature; an empty bin borrows from the first
filled bin in its own random order of all bins. Bands of the signature
are buckets. Within a bucket every text is paired with one hub only, so pairs
grow with the number of texts, and each pair is confirmed on the full sets.

A text may miss the hub and still match another member. Buckets that
hold more than one component after the first round are therefore compared in
tiles of bounded size, on their full sets unless these are very large; of those,
what looks similar by signature is confirmed afterwards.

Full sets are larger than the texts, so they are made only of texts that share
a bucket with others, in a second scan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.coarse_filter import CoarseFilter
from deskpulse.llm.components import connected_components
from deskpulse.llm.shingles import shingle_sets
from deskpulse.llm.storage import stored

BINS, BAND_ROWS = 128, 4
#: At most about this many members of a bucket meet in one tile.
TILE_ROWS = 1024
#: Sets of at most this many shingles are in the tile, so that it decides on its pairs; they bound its memory.
HELD_SET = 4096

PROFILE = "doc_id long, n_shingles long, node binary, bands array<long>"
SETS = "doc_id long, n_shingles long, node binary, shingles binary, sketch binary"


def donor_order() -> np.ndarray:
    """For every bin, all bins in a random order of its own."""
    random = np.random.default_rng(7)
    return np.array([random.permutation(BINS) for _ in range(BINS)])


def signature(hashes: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; hashes are sorted, distinct and not empty."""
    bins = np.arange(BINS, dtype=np.uint64)
    shift = np.uint64(64 - BINS.bit_length() + 1)
    at = np.minimum(np.searchsorted(hashes, bins << shift), len(hashes) - 1)
    least = hashes[at]
    filled = (least >> shift) == bins
    if not filled.all():
        empty = np.flatnonzero(~filled)
        order = donors[empty]
        least[empty] = least[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    rows = signatures.reshape(len(signatures), -1, BAND_ROWS)
    keys = np.broadcast_to(np.arange(rows.shape[1], dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_ROWS):
        keys = (keys ^ rows[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        keys = keys ^ (keys >> np.uint64(29))
    return keys.view(np.int64)


def _node(hashes: np.ndarray) -> bytes | None:
    """What equal sets have in common; an empty set has none."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def profile_texts(words: int):
    """An Arrow function from (doc_id, text) to PROFILE rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        donors = donor_order()
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                counts, nodes, signatures = [], [], []
                for hashes in shingle_sets(part.column("text"), words):
                    counts.append(len(hashes))
                    nodes.append(_node(hashes))
                    signatures.append(signature(hashes, donors) if len(hashes) else np.zeros(BINS, np.uint64))
                keys = band_keys(np.array(signatures))
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array(counts, pa.int64()),
                        pa.array(nodes, pa.binary()),
                        pa.array(list(keys), pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "node", "bands"],
                )

    return run


def full_sets(words: int):
    """An Arrow function from (doc_id, text) to SETS rows: all hashes, and a byte of each bin's minimum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        donors = donor_order()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = list(shingle_sets(part.column("text"), words))
                low = [(signature(x, donors) & np.uint64(255)).astype(np.uint8).tobytes() if len(x) else None for x in sets]
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array([_node(x) for x in sets], pa.binary()),
                        pa.array([x.tobytes() for x in sets], pa.binary()),
                        pa.array(low, pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "node", "shingles", "sketch"],
                )

    return run


def confirm_pairs(percent: int):
    """An Arrow function that keeps the pairs (a, b) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = np.frombuffer(left.as_py(), np.uint64), np.frombuffer(right.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def similar_in_tile(percent: int):
    """A pandas function that links the components of one tile: pairs (a, b) and whether they are sure.

    Sets of up to HELD_SET shingles come along and are compared in full; a component that
    such a pair joins to another needs no further pair. Larger sets are judged by their
    signatures, which would have to miss the similarity by eight standard deviations to lose a pair; those pairs are not sure.
    """

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.iloc[np.argsort(tile["n_shingles"].to_numpy(), kind="stable")]
        sketches = np.frombuffer(b"".join(tile["sketch"]), np.uint8).reshape(len(tile), -1)
        sizes, nodes, roots = tile["n_shingles"].to_numpy(), tile["node"].to_numpy(), pd.factorize(tile["root"])[0]
        share = percent / 100
        least = share - 8 * (share * (1 - share) / sketches.shape[1]) ** 0.5
        # All held sets in one row of codes, so that one look-up counts what a set shares with each of the others.
        held = int(np.searchsorted(sizes, HELD_SET, "right"))
        codes = np.unique(np.frombuffer(b"".join(tile["shingles"].iloc[:held]), np.uint64), return_inverse=True)[1]
        ends = np.cumsum(sizes[:held])
        starts = ends - sizes[:held]
        marked = np.zeros(len(codes), np.int32)
        found = []
        for i in range(len(tile) - 1):
            # Sets that are larger than this cannot be similar.
            last = int(np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))
            near = np.flatnonzero(roots[i + 1 : last] != roots[i]) + i + 1
            exact = near[near < held]
            if len(exact):
                low, high = exact[0], exact[-1] + 1
                own = codes[starts[i] : ends[i]]
                marked[own] = 1
                shared = np.add.reduceat(marked[codes[starts[low] : ends[high - 1]]], starts[low:high] - starts[low])[exact - low]
                marked[own] = 0
                linked = exact[100 * shared >= percent * (sizes[i] + sizes[exact] - shared)]
                joined, one = np.unique(roots[linked], return_index=True)
                found += [(nodes[i], nodes[j], True) for j in linked[one]]
                roots[np.isin(roots, joined)] = roots[i]
            rest = near[near >= held]
            rest = rest[roots[rest] != roots[i]]
            found += [(nodes[i], nodes[j], False) for j in rest[(sketches[rest] == sketches[i]).mean(axis=1) >= least]]
        return pd.DataFrame(found, columns=["a", "b", "sure"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    pairs = stored(pairs, "pairs")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"), F.col("n_shingles").alias("n_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"), F.col("n_shingles").alias("n_b"))
    sized = pairs.join(left.select("a", "n_a"), "a").join(right.select("b", "n_b"), "b")
    sized = sized.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b")
    full = sized.join(left.drop("n_a"), "a").join(right.drop("n_b"), "b")
    return stored(full.mapInArrow(confirm_pairs(percent), "a binary, b binary"), "confirmed")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose word-shingle sets are similar, directly or through others.

    Two texts are linked when 100 * intersection >= percent * union of their
    sets. Returns one row per input row: doc_id, n_shingles (size of its set),
    component_id (the smallest doc_id reachable over links, its own included)
    and kept (doc_id = component_id). Other columns are ignored.

    Texts are compared with A-Z lower-cased and split at ASCII white space; a
    text with fewer words than a shingle counts as one. Null texts and texts
    without words are linked with nothing and keep their own doc_id. Repeated
    rows give repeated results. A row with a null doc_id gets the id of its
    group, if there is one, and is not kept then. No rows give no rows. The
    documents are read twice.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profile = stored(texts.mapInArrow(profile_texts(words), PROFILE), "profile")
    # Equal sets are one node, held by the smallest doc_id.
    nodes = stored(profile.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "nodes")

    def of_nodes(rows: DataFrame, wanted: DataFrame, columns: list[str]) -> DataFrame:
        same = (rows["node"] == wanted["node"]) & rows["doc_id"].eqNullSafe(wanted["doc_id"])
        return rows.join(wanted, same).select(rows["node"], *columns)

    filled = profile.where("node is not null")
    banded = stored(of_nodes(filled.select("node", "doc_id", "bands"), nodes, ["bands"]), "bands")
    buckets = banded.select("node", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    shared = stored(buckets.join(stored(hubs.select("bucket", "hub"), "hubs"), "bucket"), "shared")

    needed = stored(nodes.join(shared.select("node").distinct(), "node", "left_semi"), "needed")
    likely = CoarseFilter(needed, "doc_id").likely(texts).mapInArrow(full_sets(words), SETS)
    # Sets are larger than texts, so they are shuffled once: by node, for both steps.
    sets = likely.select("node", "n_shingles", "shingles", "sketch").dropDuplicates(["node"])
    sets = stored(sets.join(needed.select("node"), "node", "left_semi"), "sets")
    stars = shared.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = _confirmed(stars, sets, percent)
    roots = stored(connected_components(links), "roots")

    # Buckets that still hold several components.
    members = shared.select("bucket", "node").join(roots, "node", "left")
    members = stored(members.select("bucket", "node", F.coalesce("root", "node").alias("root")), "members")
    mixed = members.groupBy("bucket").agg(
        F.min("root").alias("low"),
        F.max("root").alias("high"),
        F.count(F.lit(1)).alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("all"),
    )
    # Two texts often meet in several buckets; of buckets with the same members, one is enough.
    mixed = mixed.where("low != high").dropDuplicates(["low", "high", "size", "all"])
    mixed = stored(mixed.select("bucket", F.ceil(F.col("size") / TILE_ROWS).alias("parts")), "mixed")
    part = F.pmod(F.xxhash64("node", "bucket"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    held = F.when(F.col("n_shingles") <= HELD_SET, F.col("shingles"))
    tiles = (
        members.join(mixed, "bucket")
        .select("bucket", "node", "root", part.alias("part"), other.alias("other"))
        .select("bucket", "node", "root", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
        .join(sets.select("node", "n_shingles", "sketch", held.alias("shingles")), "node")
    )
    alike = tiles.groupBy("bucket", "x", "y").applyInPandas(similar_in_tile(percent), "a binary, b binary, sure boolean")
    alike = stored(alike.distinct(), "alike")
    # Pairs that are not sure have a set above HELD_SET, and the other one is not much smaller.
    large = sets.where(100 * F.col("n_shingles") > percent * HELD_SET)
    more = alike.where("sure").select("a", "b").unionByName(_confirmed(alike.where("not sure").select("a", "b"), large, percent))
    if not more.isEmpty():
        roots = stored(connected_components(links.unionByName(more)), "roots")

    first = roots.join(nodes, "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = stored(roots.join(first, "root").select("node", "component_id"), "groups")
    groups = stored(
        nodes.join(groups, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id")),
        "groups",
    )
    component = F.coalesce("component_id", "doc_id")
    return (
        profile.select("doc_id", "n_shingles", "node")
        .join(groups, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
        )
    )
