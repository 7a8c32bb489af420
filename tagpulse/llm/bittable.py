"""Fixed-size bit tables that tell which 64-bit keys can be skipped."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(keys: DataFrame, column: str, bits: int) -> np.ndarray:
    """Set the bit named by the top ``bits`` bits of every key; 64 bits to a table word.

    The table has ``2 ** bits`` bits however many keys there are. Executors combine the
    bits of each word, and the driver receives each word once.
    """
    words = (
        keys.select(
            F.shiftrightunsigned(column, 64 - bits + 6).alias("word"),
            F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - bits}) & 63 as int))").alias("bit"),
        )
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (bits - 6), dtype=np.uint64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return table


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in the table."""
    bits = len(table).bit_length() + 5
    at = keys >> np.uint64(64 - bits)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
