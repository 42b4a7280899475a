"""Token counting for a unigram vocabulary, using Viterbi search without backpointers.

An Aho-Corasick automaton finds the pieces that end at each character, and the search tracks only the best score and
its token count. Behavior matches the unigram model in ``tokenizers``: scores are summed in double precision, ties go
to the longer final piece, and an out-of-vocabulary character scores 10 below the lowest-scoring piece.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from fractions import Fraction
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cashtide.llm.arrays import segment_sums
from cashtide.llm.memo import CACHE_BATCH_BYTES, ChunkCache
from cashtide.llm.tasks import with_text_columns
from cashtide.llm.text import Texts
from cashtide.llm.workers import kept_for_stage

_UNKNOWN_PENALTY = 10.0
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class UnigramVocabulary:
    """Subword pieces with their log probabilities.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte; otherwise consecutive unknown
    characters count as a single token. ``normalizer`` is a serialized SentencePiece model used to normalize the text
    first. Pieces use a plain space in place of the SentencePiece whitespace marker.
    """

    pieces: tuple[tuple[str, float], ...] = field(repr=False)
    byte_fallback: bool = False
    normalizer: bytes | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if not self.pieces or not all(piece for piece, _ in self.pieces):
            raise ValueError("a vocabulary needs pieces, and none may be empty")

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the non-special pieces and scores of a SentencePiece model, treating any model type as unigram."""
        model_proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(len(model))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        pieces = tuple(
            (model.id_to_piece(i).replace(_SPACE_MARK, " "), model.get_score(i))
            for i in normal_ids
        )
        return cls(pieces, any(map(model.is_byte, ids)), model_proto)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of each text's best segmentation, or 0 for a null or empty text.

    Rows are processed independently without a shuffle, so duplicate rows and null ids need no special handling. Each
    text is processed by a single task, however long it is, using memory proportional to its length.
    """
    return with_text_columns(
        docs,
        lambda texts: [_get_piece_counter(vocabulary).count(texts)],
        "n_tokens long",
        CACHE_BATCH_BYTES,
    )


class PieceCounter:
    """Viterbi token counter. Splits texts at boundaries that no piece can span and searches each distinct chunk once.

    Splitting is only correct while scores sum exactly. With floating-point rounding, the accumulated score can affect
    a later tie-break, so a text that is too long for exact sums is searched as a single chunk.
    """

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._byte_fallback = vocabulary.byte_fallback
        self._normalizer = vocabulary.normalizer and SentencePieceProcessor(
            model_proto=vocabulary.normalizer
        )
        self._characters = {piece for piece, _ in vocabulary.pieces if len(piece) == 1}
        self._unknown_score = (
            min(score for _, score in vocabulary.pieces) - _UNKNOWN_PENALTY
        )
        self._exact_steps = _exact_steps(
            [self._unknown_score, *(score for _, score in vocabulary.pieces)]
        )
        self._memo = ChunkCache(
            lambda chunks: [self._search(chunk) for chunk in chunks], pa.int32()
        )
        self._automaton = ahocorasick.Automaton()
        # Byte pairs that are safe to split. Never split a character, a piece or a run of fused unknown characters.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        if not vocabulary.byte_fallback:
            self._separable[
                [
                    byte >= 0x80 or chr(byte) not in self._characters
                    for byte in range(256)
                ]
            ] = False
        for piece, score in vocabulary.pieces:
            self._automaton.add_word(piece, (len(piece), score, 1))
        encoded_pieces = [piece.encode() for piece, _ in vocabulary.pieces]
        for pair in {
            pair
            for piece_bytes in encoded_pieces
            for pair in zip(piece_bytes, piece_bytes[1:])
        }:
            self._separable[pair] = False
        self._automaton.make_automaton()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text in a binary array."""
        if self._normalizer:
            normalized = (
                self._normalizer.normalize((text or b"").decode(errors="replace"))
                for text in texts.to_pylist()
            )
            texts = pa.array(
                [text.replace(_SPACE_MARK, " ").encode() for text in normalized],
                pa.binary(),
            )
        buffer = Texts.of(texts, after=b"")
        byte_pairs = np.ndarray(len(buffer.data) - 1, ">u2", buffer.data, strides=(1,))
        split_mask = np.append(True, self._separable.ravel()[byte_pairs])
        for text_index in np.flatnonzero(np.diff(buffer.offsets) > self._exact_steps):
            split_mask[buffer.offsets[text_index] : buffer.offsets[text_index + 1]] = (
                False
            )
        counts, offsets = self._memo.apply(buffer, split_mask)
        return segment_sums(counts.to_numpy(), offsets)

    def _search(self, chunk: str) -> int:
        best_scores = [0.0] + [-np.inf] * len(chunk)
        counts = [0] * (len(chunk) + 1)
        in_unknown_run = [False] * (len(chunk) + 1)
        for last_index, (length, score, n_tokens) in self._matches(chunk):
            end = last_index + 1
            start = end - length
            if best_scores[start] + score > best_scores[end]:
                best_scores[end], in_unknown_run[end] = (
                    best_scores[start] + score,
                    not n_tokens,
                )
                counts[end] = counts[start] + (n_tokens or not in_unknown_run[start])
        return counts[-1]

    def _matches(self, chunk: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """Return ``(last_index, (length, score, n_tokens))`` for each match, by end position and then longest first.

        Unknown characters that fuse into one token have an ``n_tokens`` of 0.
        """
        piece_matches = self._automaton.iter(chunk)
        if self._characters.issuperset(chunk):
            return piece_matches
        unknown_matches = [
            (
                position,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                ),
            )
            for position, character in enumerate(chunk)
            if character not in self._characters
        ]
        return sorted([*piece_matches, *unknown_matches], key=itemgetter(0))


def _exact_steps(scores: list[float]) -> int:
    """Return how many of these scores, in any combination, are guaranteed to sum exactly in double precision."""
    max_denominator = max(score.as_integer_ratio()[1] for score in scores)
    return 2**53 // max(1, Fraction(max(map(abs, scores))) * max_denominator)


@kept_for_stage
def _get_piece_counter(vocabulary: UnigramVocabulary) -> PieceCounter:
    return PieceCounter(vocabulary)
