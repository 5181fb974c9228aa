"""Count tokens for a unigram vocabulary without materialising them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. A Viterbi pass over
these matches stores only the best score and its token count at each position, with no back
pointers.
"""

from collections.abc import Mapping
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from sentencepiece import SentencePieceProcessor

from rateboard.llm.columns import text_bytes, with_struct_fields
from rateboard.llm.hashing import iter_texts
from rateboard.llm.segments import (
    WorkerTokenizerCache,
    SegmentCache,
    segment_texts,
    slice_batch,
)

# Unigram tokenizers score an unknown character this far below their lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
# SentencePiece's marker for a space.
SPACE_MARK = "▁"


class UnigramCounter:
    """Counts the tokens in the highest-scoring segmentation, following unigram tokenizer rules.

    - If two paths to a position have equal scores, the one with the longer last piece is used.
    - A character with no single-character piece is treated as unknown if that scores strictly higher.
    - With `byte_fallback`, an unknown character counts as one token per UTF-8 byte. Otherwise,
      consecutive unknown characters count as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._cuts = self._safe_cuts(scores)
        self._memo = SegmentCache(
            lambda segments: list(map(self._viterbi, segments)), pa.int64()
        )

    def count(self, texts: list[bytes]) -> np.ndarray:
        segments, offsets = segment_texts(
            texts, lambda data: self._cuts[data[:-1], data[1:]]
        )
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(self._memo.look_up(segments).to_numpy())]
        )
        return np.diff(cumulative_counts[offsets])

    def _safe_cuts(self, pieces: Mapping[str, float]) -> np.ndarray:
        """Build a lookup table of the byte pairs that always have a token boundary between them."""
        is_boundary = np.ones((256, 256), bool)
        if not self._byte_fallback:
            is_known = np.array(
                [byte < 128 and chr(byte) in self._characters for byte in range(256)]
            )
            is_boundary &= is_known[:, None] | is_known
        is_boundary[:, 0x80:0xC0] = False
        for piece in map(str.encode, pieces):
            is_boundary[list(piece[:-1]), list(piece[1:])] = False
        return is_boundary

    def _viterbi(self, text: str) -> int:
        best_scores = [0.0] + [-inf] * len(text)
        token_counts = [0] * (len(text) + 1)
        # Matches are ordered by end position, longest first, so only a strictly higher score replaces one.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unknown_matches = [
                (i, None) for i, char in enumerate(text) if char not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        unknown_end = -1
        for last_index, match in matches:
            length, score = match or (1, self._unknown_score)
            end = last_index + 1
            score += best_scores[end - length]
            if score <= best_scores[end]:
                continue
            best_scores[end] = score
            if match:
                token_counts[end] = token_counts[end - length] + 1
            elif self._byte_fallback:
                token_counts[end] = token_counts[last_index] + len(
                    text[last_index].encode()
                )
            else:
                token_counts[end] = token_counts[last_index] + (
                    unknown_end != last_index
                )
                unknown_end = end
        return token_counts[-1]


class SentencePieceCounter:
    """A `UnigramCounter` with the pieces, scores and normalisation of a SentencePiece model."""

    def __init__(self, model_file: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_file)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = range(model.get_piece_size())
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in piece_ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._counter = UnigramCounter(
            scores, byte_fallback=any(map(model.is_byte, piece_ids))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        normalised_texts = (
            self._model.normalize(text.decode()) for text in iter_texts(texts)
        )
        return self._counter.count(
            [text.replace(SPACE_MARK, " ").encode() for text in normalised_texts]
        )


def with_unigram_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of each text's best segmentation, without a shuffle.

    `model_path` points to a SentencePiece model. Its scores are treated as unigram scores and
    summed in double precision. For a BPE model, the result is not the token count after BPE merges.

    Null and empty texts have 0 tokens, and long texts are not truncated. Rows are processed
    independently, so duplicate rows and null ids are preserved, and empty input gives empty output.
    Other columns pass through; an existing `n_tokens` column is overwritten.
    """
    counter_cache = WorkerTokenizerCache(
        docs.sparkSession, SentencePieceCounter, model_path
    )

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            n
            for chunk in slice_batch(texts)
            for n in counter_cache.get().count(chunk).tolist()
        ]
        return pa.array(counts, pa.int64())

    return with_struct_fields(
        docs, struct(count_tokens(text_bytes()).alias("n_tokens")), ["n_tokens"]
    )
