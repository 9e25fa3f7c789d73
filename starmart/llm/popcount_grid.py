"""Link 64-bit fingerprints within a small Hamming distance using a grid-based range join.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit
changes one coordinate by one, so Manhattan distance is a lower bound on Hamming distance. The axes
are split across enough grids that nearby points fall in the same or adjacent cells in at least one
grid. These candidate pairs are filtered by Manhattan distance, then by exact Hamming distance.

Skewed cells are salted into tiles to spread comparisons across tasks. Each task returns a spanning
forest of the edges it found, which preserves connectivity with far fewer rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starmart.operators.joins import UniqueLookup

BITS = 64
MAX_PAIRS_PER_BATCH = 2**20
MAX_UNION_FIND_NODES = 2**19


@dataclass(frozen=True)
class GridConfig:
    """Grid join settings. Only ``max_distance`` affects which fingerprints are connected.

    Attributes:
        segment_bits: 2, 4 or 8. Narrower segments give more axes and therefore sparser cells.
        tile_points: approximate maximum number of points on each side of a tile.
    """

    max_distance: int = 3
    segment_bits: int = 2
    tile_points: int = 1024

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8) or not 0 <= self.max_distance < 16:
            raise ValueError(
                "segments have 2, 4 or 8 bits, and the distance is from 0 to 15"
            )

    @property
    def shifts(self) -> range:
        return range(0, BITS, self.segment_bits)

    @property
    def mask(self) -> int:
        return 2**self.segment_bits - 1


def find_spanning_edges(
    fingerprints_df: DataFrame, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Return spanning edges (``one``, ``other``) between fingerprints within ``max_distance``.

    Every such pair is connected directly or transitively, and no edge exceeds the distance.
    ``fingerprints_df`` must be materialised and have a ``fingerprint`` column of distinct integers.
    """
    cells_df = _assign_cells(fingerprints_df, grid)
    skewed_df = cells_df.groupBy("cell").count().filter(col("count") > grid.tile_points)
    salts_df = skewed_df.select(
        "cell", ceil(col("count") / grid.tile_points).alias("side")
    )

    n_salts = coalesce("side", lit(1))
    salt = pmod(xxhash64("fingerprint"), n_salts)
    other_salt = col("across")
    # Each tile covers a pair of salts, so every pair of points in a cell shares at least one tile.
    tile = xxhash64("cell", least(salt, other_salt), greatest(salt, other_salt))
    return (
        UniqueLookup.store(salts_df, "cell")
        .enrich(cells_df)
        .withColumn("across", explode(sequence(lit(0), n_salts - 1)))
        .select(tile.alias("tile"), "is_visitor", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile", "is_visitor")
        .mapInArrow(
            partial(_find_partition_edges, grid=grid), "one bigint, other bigint"
        )
    )


def _assign_cells(fingerprints_df: DataFrame, grid: GridConfig) -> DataFrame:
    """Assign each point a ``cell`` per grid, and replicate it to the next cell along each axis.

    Replicas are flagged with ``is_visitor``.
    """
    n_grids = grid.max_distance // 2 + 1
    bits = col("fingerprint")
    popcounts = {
        shift: bit_count(shiftrightunsigned(bits, shift).bitwiseAND(grid.mask)).cast(
            "bigint"
        )
        for shift in grid.shifts
    }
    point = lit(0)
    for shift, popcount in popcounts.items():
        point = point.bitwiseOR(shiftleft(popcount, shift))

    probes = []
    for shifts in np.array_split(grid.shifts, n_grids):
        axes_mask = _to_signed(sum(grid.mask << int(shift) for shift in shifts))
        probes += [
            struct(
                lit(axes_mask).cast("bigint").alias("axes"), lit(shift).alias("shift")
            )
            for shift in [-1, *map(int, shifts)]
        ]
    is_replica = col("shift") >= 0
    popcount = expr("shiftrightunsigned(point, shift)").bitwiseAND(grid.mask)
    increment_mask = call_function(
        "shiftleft", popcount.bitwiseXOR(popcount + 1), col("shift")
    )
    target_point = col("point").bitwiseXOR(
        when(is_replica, increment_mask).otherwise(0)
    )
    cell = xxhash64("axes", target_point.bitwiseAND(col("axes")))
    return (
        fingerprints_df.select("fingerprint", point.alias("point"))
        .select("*", inline(array(*probes)))
        .filter(~is_replica | (popcount < grid.segment_bits))
        .select(cell.alias("cell"), is_replica.alias("is_visitor"), "fingerprint")
    )


def _to_signed(bits: int) -> int:
    return bits - 2**BITS if bits >= 2 ** (BITS - 1) else bits


def _find_partition_edges(
    batches: Iterator[pa.RecordBatch], grid: GridConfig
) -> Iterator[pa.RecordBatch]:
    union_find = _UnionFind()
    for batch in _align_batches_to_tiles(batches):
        tiles, is_replica, fingerprints = (
            column.to_numpy(False) for column in batch.columns
        )
        for left, right in _iter_candidate_pairs(tiles, is_replica):
            src, dst = _filter_by_distance(
                fingerprints[left], fingerprints[right], grid
            )
            is_new = np.fromiter(
                map(union_find.unite, src.tolist(), dst.tolist()), bool
            )
            yield pa.record_batch({"one": src[is_new], "other": dst[is_new]})


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no tile spans a batch boundary."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield batch.slice(0, last_tile_start)
        carryover = [batch.slice(last_tile_start)]
    yield from carryover


def _iter_candidate_pairs(
    tiles: np.ndarray, is_replica: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of indices pairing each non-replica row with later rows in its tile."""
    rows = np.flatnonzero(~is_replica)
    pair_counts = np.searchsorted(tiles, tiles[rows], "right") - rows - 1
    batch_ids = np.cumsum(pair_counts) // MAX_PAIRS_PER_BATCH
    for batch_indices in np.split(
        np.arange(len(rows)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        counts = pair_counts[batch_indices]
        left = np.repeat(rows[batch_indices], counts)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(
            np.cumsum(counts) - counts, counts
        )


def _filter_by_distance(
    left: np.ndarray, right: np.ndarray, grid: GridConfig
) -> np.ndarray:
    pairs = np.stack([left, right]).view(np.uint64)
    manhattan = np.zeros(len(left), np.int8)
    for shift in grid.shifts:
        popcounts = np.bitwise_count((pairs >> shift) & grid.mask).astype(np.int8)
        manhattan += np.abs(popcounts[0] - popcounts[1])
        in_range = manhattan <= grid.max_distance
        pairs = pairs[:, in_range]
        manhattan = manhattan[in_range]
    return pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= grid.max_distance].view(
        np.int64
    )


class _UnionFind:
    """Union-find that resets at a size limit. A reset is safe: it only allows redundant edges."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def unite(self, left: int, right: int) -> bool:
        """Merge the sets containing two nodes and return whether they were disjoint."""
        if len(self._parents) > MAX_UNION_FIND_NODES:
            self._parents.clear()
        left, right = self._root(left), self._root(right)
        if left != right:
            self._parents[left] = right
        return left != right

    def _root(self, node: int) -> int:
        parents = self._parents
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node
