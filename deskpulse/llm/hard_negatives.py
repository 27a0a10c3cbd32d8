"""Hard negatives for contrastive training, scored exactly by table lookups.

Candidates are stored as packed bit planes: one byte holds the same bit of
eight dimensions. For each anchor and group of eight dimensions a table holds
the sums of all 256 subsets of its components (the method of the Four Russians).
A plane's score is then the sum of the entries that its bytes index, and
shifting and adding the planes gives the full inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.pivot_search import Best, matrix
from deskpulse.llm.storage import stored

#: Anchors meet the candidates in blocks of about this many, each in two passes over all candidates.
BLOCK_ROWS = 4096
#: So many anchors share a table, and so many candidates are scored with it at once; both fit a processor's cache.
TABLE_ANCHORS, SCORED_ROWS = 64, 1024

PACKED = "vec_id long, label string, planes binary"
BEST = "place long, vec_id long, score long"


def pack_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Bytes (row, plane, group) of integer vectors in two's complement of so many bits, lowest plane first."""
    planes = (vectors[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """Table (group, byte, anchor): the sum of each anchor's components whose bits are set in the byte."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), kind)
    padded[: anchors.shape[1]] = anchors.T
    padded = padded.reshape(groups, 8, len(anchors))
    table = np.zeros((groups, 256, len(anchors)), kind)
    for bit in range(8):
        table[:, 1 << bit : 2 << bit] = table[:, : 1 << bit] + padded[:, bit : bit + 1]
    return table


def scores(planes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor) of packed vectors with the anchors of a table."""
    total = np.zeros((len(planes), table.shape[2]), table.dtype)
    for plane in range(planes.shape[1] - 1, -1, -1):
        part = np.zeros_like(total)
        for group in range(len(table)):
            part += table[group].take(planes[:, plane, group], axis=0)
        # The highest plane has the negative weight of two's complement.
        total = total * 2 + part if plane < planes.shape[1] - 1 else -part
    return total


def _packed(batch: pa.RecordBatch, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    labels = np.array(batch.column("label").to_pylist(), object)
    planes = np.frombuffer(b"".join(batch.column("planes").to_pylist()), np.uint8)
    return batch.column("vec_id").to_numpy(), labels, planes.reshape(len(batch), bits, -1)


def _positives(asked, bits: int, k: int):
    """An Arrow function that keeps, of a task's rows, the k best of each anchor's own label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchors, kind = asked.value
        best = Best(len(anchor_ids), k)
        order = np.argsort(anchor_labels, kind="stable")
        for batch in batches:
            ids, labels, planes = _packed(batch, bits)
            for label in set(labels) & set(anchor_labels):
                rows = np.flatnonzero(labels == label)
                same = order[anchor_labels[order] == label]
                for first in range(0, len(same), TABLE_ANCHORS):
                    some = same[first : first + TABLE_ANCHORS]
                    table = subset_sums(anchors[some], kind)
                    for at in range(0, len(rows), SCORED_ROWS):
                        part = rows[at : at + SCORED_ROWS]
                        found = scores(planes[part], table)
                        row, column = np.nonzero((found >= best.least[some]) & (ids[part][:, None] != anchor_ids[some]))
                        best.add(some[column], ids[part][row], found[row, column])
        yield best.batch()

    return run


def _negatives(asked, bits: int, k: int):
    """An Arrow function that keeps, of a task's rows, the k best of other labels within each score window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_labels, anchors, low, high, kind = asked.value
        windows = low.shape[1]
        best = Best(low.size, k)
        tables = [subset_sums(anchors[at : at + TABLE_ANCHORS], kind) for at in range(0, len(anchors), TABLE_ANCHORS)]
        for batch in batches:
            ids, labels, planes = _packed(batch, bits)
            for at in range(0, len(ids), SCORED_ROWS):
                part = slice(at, at + SCORED_ROWS)
                for number, table in enumerate(tables):
                    first = number * TABLE_ANCHORS
                    some = np.arange(first, first + table.shape[2])
                    found = scores(planes[part], table)
                    other = labels[part][:, None] != anchor_labels[some]
                    for window in range(windows):
                        place = some * windows + window
                        least = np.maximum(low[some, window], best.least[place])
                        row, column = np.nonzero((found >= least) & (found <= high[some, window]) & other)
                        best.add(place[column], ids[part][row], found[row, column])
        yield best.batch()

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each place over all tasks."""
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "vec_id"))
    return stored(found.withColumn("rank", rank).where(F.col("rank") <= k), "ranked")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of another label that stay below the positive.

    vectors has vec_id, label and vector (array of long); is_anchor chooses the
    anchors among its rows. An anchor's positives are its best other rows of
    the same label by inner product. Negatives of a positive are the best rows
    of other labels whose score is between low and high percent of the
    positive's. Ties go to smaller ids; where there are fewer, all are returned.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; a positive without negatives gives no row. Rows with a
    null id, label or vector, or a null component, take no part; shorter
    vectors count as padded with zeros. Rows that repeat an id are candidates
    of their own, an anchor's never for itself; of repeated anchors the one with the smallest label and vector asks.
    Scores must fit 64 bits. Other columns are ignored; no rows give no rows.

    Anchors are read in blocks of bounded size, and only the best rows of a task leave it.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        F.col("vector").cast("array<long>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    usable = usable.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
    usable = stored(usable.where(~F.exists("vector", F.isnull)), "vectors")
    size = usable.agg(
        F.max(F.size("vector")).alias("width"),
        F.max(F.array_max("vector")).alias("high"),
        F.min(F.array_min("vector")).alias("low"),
        F.count_distinct(F.when(F.col("asks"), F.col("vec_id"))).alias("anchors"),
    ).first()
    width = max(size["width"] or 0, 1)
    largest = max(size["high"] or 0, -1 - (size["low"] or 0), 1)
    bits = largest.bit_length() + 1
    # A plane's sums and the full score are below this.
    kind = np.int32 if 2 * width * (largest + 1) ** 2 < 2**31 else np.int64

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = pack_planes(matrix(batch.column("vector"), width), bits)
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("label"), pa.array([x.tobytes() for x in planes], pa.binary())],
                names=["vec_id", "label", "planes"],
            )

    packed = stored(usable.select("vec_id", "label", "vector").mapInArrow(pack, PACKED), "planes")
    anchors = usable.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = stored(anchors.select("vec_id", "row.label", "row.vector"), "anchors")
    blocks = -(-size["anchors"] // BLOCK_ROWS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(rows):
            continue
        ids, labels = rows.column("vec_id").to_numpy(), np.array(rows.column("label").to_pylist(), object)
        points = matrix(rows.column("vector").combine_chunks(), width)
        asked = spark.sparkContext.broadcast((ids, labels, points, kind))
        near = _ranked(packed.mapInArrow(_positives(asked, bits, positives), BEST), positives).toArrow()
        place, at, score = (near.column(c).to_numpy() for c in ("place", "rank", "score"))
        # Places without a positive have an empty window.
        least, most = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
        least[place, at - 1], most[place, at - 1] = -(-low * score // 100), high * score // 100
        windows = spark.sparkContext.broadcast((labels, points, least, most, kind))
        far = _ranked(packed.mapInArrow(_negatives(windows, bits, negatives), BEST), negatives)
        pairs = pa.table(
            {
                "place": place * positives + at - 1,
                "anchor_id": ids[place],
                "positive_id": near.column("vec_id"),
                "positive_score": score,
            }
        )
        found = far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        found = found.join(spark.createDataFrame(pairs), "place").select(*result.columns)
        result = result.unionByName(found)
    return result
