"""A small bitmap of wanted keys that keeps most other rows out of a shuffle before an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmap grows with the wanted rows, so that at any size about one in 16 other rows passes.
BITS_PER_ROW = 16
#: Every executor gets the bitmap. Beyond this size (32 MB) it stops growing and lets more rows pass.
MOST_BITS = 1 << 28


class CoarseFilter:
    """Tells rows whose key may be among the wanted ones from those whose key is surely not; a null key is one like others."""

    def __init__(self, wanted: DataFrame, key: str) -> None:
        self.key = key
        self.bits = min(MOST_BITS, max(1 << 15, 1 << (BITS_PER_ROW * wanted.count()).bit_length()))
        slot = self._slot(wanted)
        places = wanted.select(F.bitmap_bucket_number(slot).alias("piece"), F.bitmap_bit_position(slot).alias("place"))
        # Places are shuffled, not the partial bitmaps of every task.
        pieces = places.repartition("piece").groupBy("piece")
        self.pieces = F.broadcast(pieces.agg(F.bitmap_construct_agg("place").alias("bitmap")))

    def _slot(self, rows: DataFrame) -> Column:
        return F.pmod(F.xxhash64(rows[self.key]), F.lit(self.bits))

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        slot = self._slot(rows)
        place = F.bitmap_bit_position(slot)
        byte = F.substr(self.pieces["bitmap"], F.shiftright(place, 3).cast("int") + 1, F.lit(1))
        marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (place % 8).cast("int")) == 1
        return rows.join(self.pieces, (F.bitmap_bucket_number(slot) == self.pieces["piece"]) & marked, how)

    def likely(self, rows: DataFrame) -> DataFrame:
        """All rows with a wanted key, and a few others."""
        return self._joined(rows, "left_semi")

    def unlikely(self, rows: DataFrame) -> DataFrame:
        """The remaining rows; none has a wanted key."""
        return self._joined(rows, "left_anti")
