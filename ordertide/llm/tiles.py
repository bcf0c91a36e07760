"""Partition pairwise comparisons within arbitrarily large groups into tiles of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)


def replicate_to_tiles(
    members: DataFrame, is_active: Column, block_rows: int
) -> DataFrame:
    """Replicate each member to every tile (`low`, `high`) of its group that includes its block.

    Each member has a `node` and its group's `n_active` and `n_passive`. Active members are compared
    with all others; passive-passive pairs are skipped. Both are hash-partitioned into blocks of
    about `block_rows` rows. A tile pairs two blocks, or a block with itself, so each required pair
    is compared exactly once. `second` is true for members of `high` when the two blocks differ.
    """
    n_active_blocks = ceil(col("n_active") / block_rows)
    n_passive_blocks = ceil(col("n_passive") / block_rows)
    node_hash = xxhash64("node")
    block = when(is_active, pmod(node_hash, n_active_blocks)).otherwise(
        n_active_blocks + pmod(node_hash, n_passive_blocks)
    )
    n_partner_blocks = n_active_blocks + when(is_active, n_passive_blocks).otherwise(0)
    replicated = members.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), n_partner_blocks - 1))
    )
    return replicated.withColumns(
        {
            "low": least("block", "partner"),
            "high": greatest("block", "partner"),
            "second": col("block") > col("partner"),
        }
    ).drop("block", "partner", "n_active", "n_passive")


def run_ends(*keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of consecutive equal keys."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    ends = np.append(np.flatnonzero(key_changed) + 1, len(keys[0]))
    return np.repeat(ends, np.diff(ends, prepend=0))


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches. Input must be sorted by `tile`."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        tiles = rows["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield rows[:last_tile_start]
        remainder = rows[last_tile_start:]
    if remainder is not None:
        yield remainder
