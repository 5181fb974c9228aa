"""Quality filtering based on heuristic text metrics and similarity to trusted text.

Similarity is the log-likelihood ratio of two multinomials over hashed n-grams, one fitted on
trusted documents and one on the whole corpus (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). It is normalized by the n-gram count and compared with a fixed
threshold, so selection is deterministic and does not favor longer documents.
"""

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from rateboard.llm.columns import WHITESPACE, text_bytes, with_struct_fields
from rateboard.llm.feature_counts import count_features
from rateboard.llm.hashing import (
    hashes_to_buckets,
    iter_texts,
    split_and_hash_words,
    iter_text_groups,
    hash_windows,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

BUCKET_BITS = 16
# In nats per n-gram. Zero means equally likely under both models; the negative margin retains
# good text on topics that the trusted documents do not cover.
MIN_SCORE = -0.25

METRICS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "quality_score": pa.float64(),
    }
)

_PUNCTUATION_BYTES = punctuation.encode()
_STRIP_PUNCTUATION_TABLE = bytes(
    ord(" ") if byte in _PUNCTUATION_BYTES else byte for byte in range(256)
)
_PUNCTUATION_ONLY_TABLE = bytes(
    byte if byte in _PUNCTUATION_BYTES else ord(" ") for byte in range(256)
)
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WHITESPACE_AND_CONTINUATION_BYTES = WHITESPACE.encode() + _UTF8_CONTINUATION_BYTES
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(0xC0, 0x100)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 64,
)


def ngram_buckets(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Hash the unigrams and bigrams of each text's words, punctuation runs and word shapes.

    The shape of `Word,` is `Aaaa,`. Low-quality text differs most in punctuation and word shapes,
    while good prose follows the usual patterns even in languages absent from the trusted set.
    """
    return [buckets for buckets, _ in _iter_ngram_buckets(texts)]


def _iter_ngram_buckets(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the buckets concatenated across texts and the count per text."""
    for translate_args in (
        (_STRIP_PUNCTUATION_TABLE, b""),
        (_PUNCTUATION_ONLY_TABLE, b""),
        (_CHAR_SHAPE_TABLE, _UTF8_CONTINUATION_BYTES),
    ):
        word_hashes, counts = split_and_hash_words(
            [text.translate(*translate_args) for text in texts]
        )
        yield hashes_to_buckets(word_hashes, BUCKET_BITS), counts
        boundary_indices = np.cumsum(counts[counts > 0])[:-1] - 1
        bigram_hashes = np.delete(hash_windows(word_hashes, 2), boundary_indices)
        yield hashes_to_buckets(bigram_hashes, BUCKET_BITS), np.maximum(counts - 1, 0)


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 50_000
) -> DataFrame:
    """Sample documents that are unanimously labelled good (`quality` 1) and never `toxic`.

    At most `max_documents` ids are selected, in hash order. The limit keeps the ids small enough to
    broadcast, which avoids shuffling the texts. Null labels and null ids are ignored.
    """
    is_trusted = (F.min("quality") == 1) & ~F.max("toxic").eqNullSafe(1)
    trusted = labels.groupBy("doc_id").agg(is_trusted.alias("trusted")).where("trusted")
    sampled_ids = (
        trusted.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_log_ratios(
    trusted: DataFrame, corpus: DataFrame, smoothing: float = 4.0
) -> np.ndarray:
    """Return log(trusted probability / corpus probability) for each n-gram bucket.

    All texts in both tables are counted without truncation. Corpus counts are scaled to the trusted
    total before `smoothing` is added to both, so a low-count bucket gets a ratio near one. If
    either table has no n-grams, all ratios are one.
    """
    labelled_texts = trusted.select("text", lit(0).alias("label")).union(
        corpus.select("text", lit(1))
    )
    trusted_counts, corpus_counts = count_features(
        labelled_texts, col("label"), ngram_buckets, (2, 2**BUCKET_BITS)
    )
    expected_counts = (
        corpus_counts * (trusted_counts.sum() / corpus_counts.sum())
        if corpus_counts.any()
        else trusted_counts
    )
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing))


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add quality metrics and filter flags to every row, without a shuffle.

    - `n_words`, `word_chars`: the number of words and of code points in them.
    - `n_symbols`: characters that are in `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by any 8-gram that occurs more than once.
    - `quality_score`: the mean of `log_ratios` over the text's n-grams, or 0 if there are none.
    - `base_failed`: fewer than 20 words, or more than 30% of words in repeated 8-grams.
    - `kept`: not `base_failed`, and a score greater than or equal to `min_score`.

    Null text is treated as empty: its metrics are 0 and it fails. Long texts are not truncated. Rows
    are evaluated independently, so duplicate rows and null ids are preserved, and empty input gives
    empty output. Other columns pass through, unless they have one of the names above.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @arrow_udf(from_arrow_type(METRICS_TYPE))
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_metrics(group, broadcast_ratios.value)
            for group in iter_text_groups(iter_texts(texts))
        ]
        return pa.chunked_array(chunks, METRICS_TYPE).combine_chunks()

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return with_struct_fields(
        docs, compute_batch_metrics(text_bytes()), METRICS_TYPE.names
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("quality_score") >= min_score),
        }
    )


def _compute_metrics(texts: Sequence[bytes], log_ratios: np.ndarray) -> pa.StructArray:
    word_hashes, counts = split_and_hash_words(texts)
    window_hashes = hash_windows(word_hashes, REPEAT_WINDOW_WORDS)
    starts = np.cumsum(counts) - counts
    ends = starts + np.maximum(counts - REPEAT_WINDOW_WORDS + 1, 0)
    metrics = {
        "n_words": counts,
        "word_chars": [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": [
            _count_words_in_repeated_windows(window_hashes[span])
            for span in map(slice, starts, ends)
        ],
        "quality_score": _compute_scores(texts, log_ratios),
    }
    return pa.record_batch(metrics, pa.schema(METRICS_TYPE)).to_struct_array()


def _compute_scores(texts: Sequence[bytes], log_ratios: np.ndarray) -> np.ndarray:
    log_ratio_sums, ngram_counts = np.zeros((2, len(texts)))
    for buckets, counts in _iter_ngram_buckets(texts):
        starts = np.cumsum(counts) - counts
        log_ratio_sums[counts > 0] += np.add.reduceat(
            log_ratios[buckets], starts[counts > 0]
        )
        ngram_counts += counts
    return log_ratio_sums / np.maximum(ngram_counts, 1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_words_in_repeated_windows(window_hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(window_hashes)
    repeated_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(repeated_hashes):
        return 0
    starts = np.flatnonzero(np.isin(window_hashes, repeated_hashes))
    return (
        int(np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum())
        + REPEAT_WINDOW_WORDS
    )
