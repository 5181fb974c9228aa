"""Best-fit bin packing of documents into training sequences, keeping related documents apart.

Documents are split only when they exceed the sequence length (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). Pieces are hash-partitioned into shards of a fixed expected size,
so each shard is a representative sample of the corpus regardless of source skew. Each shard is
packed independently using best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, least, lit, pmod, sequence, xxhash64
from pyspark.sql.functions import col

from rateboard.session import materialize

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 4096

PIECE_COLUMNS = ["doc_id", "source", "cluster", "doc_offset", "n_tokens"]
PLACED_SCHEMA = (
    "bin_id long, bin_offset long, doc_id long, source string, cluster long, "
    "doc_offset long, n_tokens long"
)


@dataclass
class Bin:
    """A training sequence being filled. `sources` and `clusters` are bitmasks of its contents."""

    number: int
    residual: int
    sources: int = 0
    clusters: int = 0


class OpenBins:
    """Bins that are not yet full, ordered by residual capacity.

    Bins with equal residual capacity are grouped by source bitmask, so a single check can skip a
    whole group that already contains a frequent source.
    """

    def __init__(self) -> None:
        self._residuals: list[int] = []
        self._groups: dict[int, dict[int, list[Bin]]] = {}

    def add(self, bin_: Bin) -> None:
        if bin_.residual not in self._groups:
            insort(self._residuals, bin_.residual)
        self._groups.setdefault(bin_.residual, {}).setdefault(bin_.sources, []).append(
            bin_
        )

    def take_tightest(
        self, size: int, source_mask: int, cluster_mask: int
    ) -> Bin | None:
        """Pop the fullest bin that fits `size` without a source or cluster conflict, if any."""
        for residual_index in range(
            bisect_left(self._residuals, size), len(self._residuals)
        ):
            for sources, bins in self._groups[self._residuals[residual_index]].items():
                if sources & source_mask:
                    continue
                for bin_index, bin_ in enumerate(bins):
                    if not bin_.clusters & cluster_mask:
                        return self._remove(residual_index, sources, bin_index)
        return None

    def _remove(self, residual_index: int, sources: int, bin_index: int) -> Bin:
        groups = self._groups[self._residuals[residual_index]]
        bin_ = groups[sources].pop(bin_index)
        if not groups[sources]:
            del groups[sources]
        if not groups:
            del self._groups[self._residuals.pop(residual_index)]
        return bin_


def _encode_bitmasks(labels: Iterable[Hashable]) -> Iterator[int]:
    """Encode each distinct label as a unique single-bit mask, and null as 0."""
    bit_positions: dict[Hashable, int] = {}
    return (
        0 if label is None else 1 << bit_positions.setdefault(label, len(bit_positions))
        for label in labels
    )


def best_fit(
    sizes: Iterable[int],
    sources: Iterable[Hashable],
    clusters: Iterable[Hashable],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Assign each piece in order to the fullest compatible bin; yield the bin number and offset."""
    open_bins, n_bins = OpenBins(), 0
    for size, source_mask, cluster_mask in zip(
        sizes, _encode_bitmasks(sources), _encode_bitmasks(clusters)
    ):
        bin_ = open_bins.take_tightest(size, source_mask, cluster_mask)
        if bin_ is None:
            bin_, n_bins = Bin(n_bins, capacity), n_bins + 1
        yield bin_.number, capacity - bin_.residual
        bin_.residual -= size
        bin_.sources |= source_mask
        bin_.clusters |= cluster_mask
        if bin_.residual:
            open_bins.add(bin_)


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Pack all document tokens into bins of at most `capacity` tokens.

    `docs` has `doc_id`, `n_tokens`, `source` and an integer `cluster` shared by duplicates. No bin
    contains two pieces from the same source or cluster. Each output row maps `n_tokens` tokens,
    starting at `doc_offset` in the document, to `bin_offset` in bin `bin_id`.

    A null source or cluster never conflicts, and a null id is packed like any other. Documents with
    a null or non-positive length are skipped; long ones are split into full bins plus a remainder.
    Duplicate rows are each packed. Length ties are broken by the other piece columns, so input
    order does not matter. Empty input gives empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    pieces = materialize(
        _split_into_pieces(docs, capacity).groupBy(*PIECE_COLUMNS).count()
    )
    n_pieces = pieces.agg(F.sum("count")).first()[0] or 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in PIECE_COLUMNS[:-1]),
        ]
        rows = shard.take(np.repeat(np.arange(len(shard)), shard["count"])).sort_by(
            sort_keys
        )
        columns = (rows[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
        bin_numbers, offsets = np.array(list(best_fit(*columns, capacity))).T
        placements = {
            "bin_id": (rows["shard"][0].as_py() << 32) + bin_numbers,
            "bin_offset": offsets,
        }
        return pa.table(placements | {name: rows[name] for name in PIECE_COLUMNS})

    shards = _assign_shards(pieces, ceil(n_pieces / shard_pieces))
    return shards.groupBy("shard").applyInArrow(pack_shard, PLACED_SCHEMA)


def _split_into_pieces(docs: DataFrame, capacity: int) -> DataFrame:
    length = col("n_tokens").cast("long")
    with_offsets = docs.filter(length > 0).select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("cluster").cast("long"),
        length,
        explode(sequence(lit(0), length - 1, lit(capacity))).alias("doc_offset"),
    )
    return with_offsets.withColumn(
        "n_tokens", least(length - col("doc_offset"), lit(capacity))
    )


def _assign_shards(pieces: DataFrame, n_shards: int) -> DataFrame:
    """Hash each piece to a shard, distributing its duplicates round-robin from that shard."""
    shard_offsets = sequence(lit(0), least("count", lit(n_shards)) - 1)
    base_shard = pmod(xxhash64(*PIECE_COLUMNS), lit(n_shards))
    return pieces.withColumn("turn", explode(shard_offsets)).select(
        *PIECE_COLUMNS,
        ((base_shard + col("turn")) % n_shards).alias("shard"),
        F.ceil((col("count") - col("turn")) / n_shards).alias("count"),
    )
