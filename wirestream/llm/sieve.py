"""A filter of fixed size for rows whose key occurs in another table.

The keys set bits in a bitmap that is small enough to send to every task, however
many keys there are. Rows that miss it need no join, so they are not shuffled. It
keeps every row that has a partner; the more keys, the more others it keeps too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 2**22  # half a megabyte, as 128 rows of Spark's bitmaps


def sieve(keys: DataFrame) -> DataFrame:
    """The bitmap of a table's only column, which holds hashes."""
    bit = F.pmod(F.col(keys.columns[0]), F.lit(BITS))
    return keys.select(F.bitmap_bucket_number(bit).alias("__bucket"), F.bitmap_bit_position(bit).alias("__bit")).groupBy("__bucket").agg(
        F.bitmap_construct_agg("__bit").alias("__bits")
    )


def sifted(rows: DataFrame, key: Column, bitmap: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a partner, and those that have none. Null keys have none."""
    bit = F.pmod(key, F.lit(BITS))
    looked = rows.withColumns({"__bucket": F.bitmap_bucket_number(bit), "__at": F.bitmap_bit_position(bit)}).join(F.broadcast(bitmap), "__bucket", "left")
    byte = F.conv(F.hex(F.substring("__bits", F.expr("cast(__at div 8 as int) + 1"), 1)), 16, 10).cast("int")
    hit = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, cast(__at % 8 as int))")) != 0, F.lit(False))
    return looked.where(hit).select(*rows.columns), looked.where(~hit).select(*rows.columns)
