"""Count hashed text features per class, the only statistics needed to train the linear models."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateboard.llm.columns import text_bytes
from rateboard.llm.hashing import iter_text_groups

# Maps a batch of texts to the bucket indices of their features, in any number of arrays.
FeatureExtractor = Callable[[list[bytes]], Iterable[np.ndarray]]


def count_features(
    docs: DataFrame,
    label: Column,
    extract_features: FeatureExtractor,
    shape: tuple[int, int],
) -> np.ndarray:
    """Count occurrences of each feature bucket per class, where `label` is the class index.

    Counts are pre-aggregated within each partition. The result collected to the driver has a fixed
    `shape` of (classes, buckets), regardless of the number of documents.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_class = defaultdict(lambda: np.zeros(shape[1], np.int64))
        for batch in batches:
            labels = batch["label"].to_numpy()
            for class_id in np.unique(labels).tolist():
                texts = (
                    batch["text"][row].as_py()
                    for row in np.flatnonzero(labels == class_id)
                )
                for group in iter_text_groups(texts):
                    for buckets in extract_features(group):
                        np.add.at(counts_by_class[class_id], buckets, 1)
        for class_id, totals in counts_by_class.items():
            nonzero = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": class_id * shape[1] + nonzero, "n": totals[nonzero]}
            )

    sparse_counts = (
        docs.select(label.alias("label"), text_bytes().alias("text"))
        .mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    return counts
