"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 bits. For each bit, a linear classifier over hashed
byte n-grams separates the positive languages from the negative ones. Loss-weighted decoding selects
the language whose codeword minimizes the loss against the classifier margins, weighting each bit by
its accuracy on that language (Escalera et al., "On the Decoding Process in Ternary Error-Correcting
Output Codes", 2010). This makes predictions robust to a few misclassified bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from rateboard.llm.columns import text_bytes, with_struct_fields
from rateboard.llm.feature_counts import count_features
from rateboard.llm.hashing import GOLDEN_RATIO_64, hashes_to_buckets, iter_texts
from rateboard.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 15
MAX_NGRAM_LENGTH = 4
CODEBOOK_TRIALS = 32
# Minimum gap between the top two scores for a prediction to be unambiguous.
MIN_SCORE_MARGIN = 0.2

PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)

_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


def ngram_buckets(text: bytes) -> np.ndarray:
    """Hash a text's byte 2- to 4-grams into buckets, ignoring ASCII digits and punctuation."""
    normalized = b" ".join([b"", *text.translate(_LETTERS_ONLY_TABLE).split(), b""])
    data = np.frombuffer(normalized, np.uint8).astype(np.uint64)
    ngrams = [data]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << np.uint64(8) | data[length:])
    return hashes_to_buckets(np.concatenate(ngrams[1:]) * GOLDEN_RATIO_64, BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    `codewords` and `bit_weights` have shape (languages, bits); `weights` has shape (buckets, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    def margins(self, text: bytes) -> np.ndarray:
        """Return each classifier's margin, about +1 or -1 for a typical text of either class."""
        buckets = ngram_buckets(text)
        counts = np.bincount(buckets, minlength=len(self.weights)).astype(np.float32)
        return counts @ self.weights / len(buckets)

    def decode(self, margins: np.ndarray) -> tuple[str, float, float]:
        """Return the lowest-loss language, its score and the gap to the second-best score.

        Scores are proportional to the inverse square of the loss.
        """
        if len(self.languages) == 1:
            return self.languages[0], 1.0, 1.0
        losses = (
            self.bit_weights * np.exp(-self.codewords * margins.clip(-20, 20))
        ).sum(axis=1)
        scores = losses**-2 / (losses**-2).sum()
        best, second = np.argsort(losses, kind="stable")[:2]
        return self.languages[best], scores[best], scores[best] - scores[second]


def make_codewords(num_languages: int) -> np.ndarray:
    """Sample dense random codebooks and return the one with the largest minimum Hamming distance.

    A codebook has 10 * log2(num_languages) distinct columns, rounded up. With five or fewer
    languages, it is exhaustive instead.
    """
    if num_languages < 2:
        return np.ones((num_languages, 0))
    num_bits = min(2 ** (num_languages - 1) - 1, ceil(10 * log2(num_languages)))
    rng = np.random.default_rng(0)

    def sample_codebook() -> np.ndarray:
        splits: set[tuple[int, ...]] = set()
        while len(splits) < num_bits:
            split = (1, *rng.choice([-1, 1], num_languages - 1).tolist())
            if -1 in split:
                splits.add(split)
        return np.array(sorted(splits), float).T

    def max_pairwise_similarity(codebook: np.ndarray) -> float:
        return (codebook @ codebook.T)[np.triu_indices(num_languages, 1)].max()

    return min(
        (sample_codebook() for _ in range(CODEBOOK_TRIALS)), key=max_pairwise_similarity
    )


def fit_language_model(
    labelled_docs: DataFrame, documents_per_language: int = 5000
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`.

    Languages with more than `documents_per_language` rows are downsampled to about that many by
    hashing `doc_id` and `text`. Texts are not truncated, and languages are weighted equally
    regardless of row count. Because the model is broadcast, more than `MAX_LANGUAGES` languages
    raises a `ValueError`.
    """
    valid_docs = labelled_docs.where(col("lang").isNotNull() & _has_letter())
    lang_counts = dict(
        valid_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    codewords = make_codewords(len(lang_counts))
    if len(lang_counts) < 2:
        return LanguageModel(
            tuple(lang_counts), codewords, np.ones((2**BUCKET_BITS, 0)), codewords
        )

    label = (array_position(lit(list(lang_counts)), col("lang")) - 1).cast("int")
    class_size = lit(list(lang_counts.values()))[label]
    is_sampled = pmod(xxhash64("doc_id", "text"), class_size) < documents_per_language
    sample = materialize(
        valid_docs.where(is_sampled).select(label.alias("label"), "text")
    )
    extractor = partial(map, ngram_buckets)
    counts = count_features(
        sample, col("label"), extractor, (len(lang_counts), 2**BUCKET_BITS)
    )
    model = LanguageModel(
        tuple(lang_counts),
        codewords,
        _fit_bit_classifiers(counts, codewords),
        abs(codewords),
    )
    accuracy = _compute_bit_accuracy(sample, model)
    return replace(model, bit_weights=accuracy / accuracy.sum(axis=1, keepdims=True))


def predict_language(
    docs: DataFrame, model: LanguageModel, min_score_margin: float = MIN_SCORE_MARGIN
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and an `ambiguous` flag, based only on `text`.

    A prediction is ambiguous if the top two scores differ by less than `min_score_margin`. Ties go
    to the language that sorts first. If the text is null or has no letters, or the model has no
    languages, the prediction is `und` with score 0 and is flagged as ambiguous.

    Long texts are not truncated. Rows are scored independently without a shuffle, so duplicates and
    null IDs are preserved, and empty input produces empty output. Other columns pass through unless
    an output column of the same name replaces them.
    """

    def predict_one(text: bytes | None) -> tuple[str, float, bool]:
        if text is None or not model.languages:
            return UNDETERMINED, 0.0, True
        language, score, score_margin = model.decode(model.margins(text))
        return language, score, bool(score_margin < min_score_margin)

    @arrow_udf(from_arrow_type(PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(predict_one, iter_texts(texts))), PREDICTION_TYPE)

    return with_struct_fields(
        docs, predict(when(_has_letter(), text_bytes())), PREDICTION_TYPE.names
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit naive Bayes per bit, scaled so the languages nearest the boundary score +1 and -1."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = 0.95 * frequencies + 0.05 / counts.shape[1]
    pos, neg = codewords > 0, codewords < 0
    log_ratios = np.log(smoothed.T @ (pos / pos.sum(0))) - np.log(
        smoothed.T @ (neg / neg.sum(0))
    )
    mean_margins = frequencies @ log_ratios
    min_pos = mean_margins.min(axis=0, where=pos, initial=np.inf)
    max_neg = mean_margins.max(axis=0, where=neg, initial=-np.inf)
    half_gap = np.maximum((min_pos - max_neg) / 2, 0.01)
    return np.asfortranarray(
        (log_ratios - (min_pos + max_neg) / 2) / half_gap, np.float32
    )


def _compute_bit_accuracy(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute each bit classifier's accuracy per language, Laplace-smoothed to avoid zeros."""

    def evaluate_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array(
                [model.margins(text) for text in iter_texts(batch["text"])]
            )
            is_correct = margins * model.codewords[batch["label"].to_numpy()] > 0
            yield pa.record_batch(
                {"label": batch["label"], "right": is_correct.tolist()}
            )

    accuracy_df = (
        sample.select("label", text_bytes().alias("text"))
        .mapInArrow(evaluate_bits, "label int, right array<boolean>")
        .select("label", posexplode("right").alias("bit", "right"))
        .groupBy("label", "bit")
        .agg((count_if("right") + 1) / (count("*") + 2))
    )
    accuracy = np.full(model.codewords.shape, 0.5)
    for label, bit, bit_accuracy in accuracy_df.collect():
        accuracy[label, bit] = bit_accuracy
    return accuracy
