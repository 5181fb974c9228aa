"""Executor-side near-duplicate detection: MinHash, collision counting and Jaccard verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from rateboard.llm.hashing import iter_texts, hash_windows, hash_words

SHINGLES_PER_STEP = 2048
PAIRS_PER_STEP = 2**15

SIGNATURE_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.list_(pa.int64())}
)
CELL_KEY_FIELDS = {
    "coordinate": pa.int32(),
    "value": pa.int64(),
    "low": pa.int64(),
    "high": pa.int64(),
}
CANDIDATE_SCHEMA = pa.schema(
    CELL_KEY_FIELDS
    | {
        "node": pa.int64(),
        "label": pa.int64(),
        "slot": pa.int32(),
        "partners": pa.binary(),
    }
)
EDGE_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. The false negative probability is below `miss_chance` at the
    threshold and far lower above it. More `coordinates` give fewer candidates but more postings.
    """

    percent: int = 85
    shingle_words: int = 5
    coordinates: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.min_collisions < 1:
            raise ValueError("this similarity cannot be found with so few coordinates")

    @cached_property
    def min_collisions(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability < self.miss_chance for probability in binomial_cdf)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = hash_words(
            [b"%d" % coordinate for coordinate in range(self.coordinates)]
        )
        return (seeds | np.uint64(1))[:, None]

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. A text with too few words forms one shingle."""
        word_hashes = hash_words(text.lower().split())
        hashes = np.sort(
            hash_windows(word_hashes, min(self.shingle_words, len(word_hashes)) or 1)
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def sign(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the shingle count, digest and MinHash signature, or `(0, None, None)` if empty."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None
        chunk_minima = [
            (self._multipliers * shingles[start : start + SHINGLES_PER_STEP]).min(
                axis=1
            )
            for start in range(0, len(shingles), SHINGLES_PER_STEP)
        ]
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            np.min(chunk_minima, axis=0).view(np.int64),
        )


def count_collisions(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Find the candidate pairs in each cell that have at least `min_collisions` collisions.

    The input must be sorted by cell and block. Each member of a candidate pair is returned with
    its `slot` in the cell and a bitmap of the slots of its `partners`. Members with the same
    `label` are already in the same connected component and are not paired.
    """
    for members in _align_batches_to_cells(batches):
        cell_ids = _assign_cell_ids(members)
        slots = np.arange(len(members)) - np.searchsorted(cell_ids, cell_ids)
        labels, sizes = members["label"].to_numpy(), members["n_shingles"].to_numpy()
        posting_lists = _PostingLists(members, similarity)
        pair_matrix = np.zeros((len(members), slots.max() + 1), bool)
        is_candidate = np.zeros(len(members), bool)
        for left, right in _iter_block_pairs(members, cell_ids):
            smaller, larger = (
                func(sizes[left], sizes[right]) for func in (np.minimum, np.maximum)
            )
            is_eligible = labels[left] != labels[right]
            is_eligible &= 100 * smaller >= similarity.percent * larger
            left, right = posting_lists.merge(left[is_eligible], right[is_eligible])
            pair_matrix[left, slots[right]] = is_candidate[left] = is_candidate[
                right
            ] = True
        bitmaps = [
            row.tobytes().rstrip(b"\0")
            for row in np.packbits(pair_matrix[is_candidate], axis=1)
        ]
        candidates = members.select([*CELL_KEY_FIELDS, "node", "label"]).filter(
            is_candidate
        )
        yield pa.record_batch(
            [*candidates.columns, slots[is_candidate], bitmaps], schema=CANDIDATE_SCHEMA
        )


def _assign_cell_ids(members: pa.RecordBatch) -> np.ndarray:
    keys = np.column_stack([members[name].to_numpy() for name in CELL_KEY_FIELDS])
    return np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no cell is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        members = pa.concat_batches([*pending, batch])
        last_cell_start = int(_assign_cell_ids(members).argmax())
        pending = [members.slice(last_cell_start)]
        if last_cell_start:
            yield members.slice(0, last_cell_start)
    yield from pending


def _iter_block_pairs(
    members: pa.RecordBatch, cell_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row index pairs between each cell's low and high blocks, in bounded chunks."""
    blocks, low, high = (members[name].to_numpy() for name in ("block", "low", "high"))
    rows = np.arange(len(members))
    high_starts = np.searchsorted(2 * cell_ids + (blocks == high), 2 * cell_ids + 1)
    starts = np.maximum(high_starts, rows + 1)
    pair_counts = np.where(
        blocks == low, np.searchsorted(cell_ids, cell_ids, "right") - starts, 0
    )
    chunk_ids = np.cumsum(pair_counts) // PAIRS_PER_STEP
    for probes in np.split(rows, np.flatnonzero(np.diff(chunk_ids)) + 1):
        n_partners = pair_counts[probes]
        offsets = np.repeat(
            starts[probes] - (np.cumsum(n_partners) - n_partners), n_partners
        )
        yield np.repeat(probes, n_partners), np.arange(n_partners.sum()) + offsets


class _PostingLists:
    """Each member's shared posting lists, ordered rarest first, for membership lookups."""

    def __init__(self, members: pa.RecordBatch, similarity: SimilarityConfig):
        width = similarity.coordinates
        lengths = members["shared"].value_lengths().to_numpy()
        coordinates, values = (
            field.to_numpy() for field in members["shared"].flatten().flatten()
        )
        # Pad members that have fewer posting lists with a sentinel coordinate that always collides.
        order = np.full((len(members), width), width)
        order[np.arange(width) < lengths[:, None]] = coordinates
        self._signatures = np.zeros((len(members), width + 1), np.int64)
        self._signatures[np.repeat(np.arange(len(members)), lengths), coordinates] = (
            values
        )
        self._coordinates = order.T.copy()
        self._values = np.take_along_axis(self._signatures, order, axis=1).T.copy()
        self._ranks = members["rank"].to_numpy()
        self._spare_lists = lengths - similarity.min_collisions

    def merge(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the pairs where `right` is in at least `min_collisions` posting lists of `left`.

        A pair that collides in a list before the current one (at `rank`) is counted there instead.
        Lists are never scanned, only probed for the remaining pairs, and a pair is pruned as soon
        as it can no longer reach the threshold.
        """
        miss_budget = self._spare_lists[left]
        rank = self._ranks[left]
        for position, (coordinates, values) in enumerate(
            zip(self._coordinates, self._values)
        ):
            collides = self._signatures[right, coordinates[left]] == values[left]
            miss_budget -= ~collides
            active = np.flatnonzero(
                np.where(collides, position >= rank, miss_budget >= 0)
            )
            if len(active) < len(left):
                left = left[active]
                right = right[active]
                miss_budget = miss_budget[active]
                rank = rank[active]
        return left, right


def verify_edges(cell: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify candidates by exact Jaccard similarity and return a spanning forest of the matches.

    Pairs that are already connected are skipped, since they cannot change the components.
    """
    members = cell.sort_by("slot")
    slots = members["slot"].to_numpy()
    nodes = members["node"].to_pylist()
    labels = members["label"].to_numpy().copy()
    hashes = [similarity.shingles(text) for text in iter_texts(members["text"])]
    unique_hashes, shingle_ids = np.unique(np.concatenate(hashes), return_inverse=True)
    id_sets = np.split(
        shingle_ids, np.cumsum([len(doc_hashes) for doc_hashes in hashes])[:-1]
    )
    shingle_mask = np.zeros(len(unique_hashes), bool)
    edges = []
    for member, bitmap in enumerate(members["partners"].to_pylist()):
        partner_slots = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        partners = np.searchsorted(slots, partner_slots)
        shingle_mask[id_sets[member]] = True
        for partner in partners[labels[partners] != labels[member]].tolist():
            if labels[partner] == labels[member]:
                continue
            overlap = np.count_nonzero(shingle_mask[id_sets[partner]])
            if 100 * overlap >= similarity.percent * (
                len(id_sets[member]) + len(id_sets[partner]) - overlap
            ):
                edges.append({"node": nodes[member], "other": nodes[partner]})
                labels[labels == labels[partner]] = labels[member]
        shingle_mask[id_sets[member]] = False
    return pa.Table.from_pylist(edges, EDGE_SCHEMA)
