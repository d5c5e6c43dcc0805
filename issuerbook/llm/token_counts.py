"""Token counting for unigram tokenizers without materialising the tokens.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character. The Viterbi
recurrence then stores only the best score and its token count per position, so no lattice or
backtracking is needed. When no piece crosses a word boundary, each distinct word is counted
once per task and then served from a cache.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from issuerbook.llm.shipping import broadcast
from issuerbook.llm.words import iter_text_slices

SPACE = "▁"
_WORD_PATTERN = re.compile(f"{SPACE}*+[^{SPACE}]+|{SPACE}+")
# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """Unigram pieces and their scores. With `byte_fallback`, an unknown character is one token per UTF-8 byte.

    `model` is a serialised SentencePiece model used to normalise text. Without one, a leading space is
    added and spaces are replaced with `SPACE`.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    model: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> Self:
        """Load the pieces, scores and normaliser from a model file. Control pieces are not matched in text."""
        model = Path(path).read_bytes()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(processor.is_byte, ids)), model)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`: the number of pieces in the best-scoring segmentation of the whole text.

    Follows the unigram models of SentencePiece and `tokenizers`. Ties are broken by the longest final piece.
    A character with no single-character piece may be treated as unknown, and consecutive unknown characters
    count as one token unless byte fallback is enabled. No BOS or EOS token is added, so null and empty
    texts have 0 tokens. Each row, including duplicates, is counted independently without a shuffle.
    """
    broadcast_vocabulary = broadcast(docs.sparkSession, vocabulary)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = make_token_counter(broadcast_vocabulary.value)
        for texts in batches:
            yield pa.array(
                [
                    count(text)
                    for chunk in iter_text_slices(texts)
                    for text in chunk.to_pylist()
                ],
                pa.int64(),
            )

    return docs.withColumn("n_tokens", arrow_udf(count_batches, "long")("text"))


def make_token_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text."""
    count = _make_viterbi_counter(vocabulary)
    count_cached = lru_cache(_WORD_CACHE_SIZE)(count)
    pieces_span_words = any(SPACE in piece.lstrip(SPACE) for piece in vocabulary.scores)
    normalise = _mark_spaces
    if vocabulary.model:
        normalise = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.model
        ).normalize

    def count_text(text: str) -> int:
        words = (
            [normalise(text)]
            if pieces_span_words
            else _WORD_PATTERN.findall(normalise(text))
        )
        return sum(
            [
                (
                    count_cached(word)
                    if len(word) <= _MAX_CACHED_WORD_LENGTH
                    else count(word)
                )
                for word in words
            ]
        )

    return count_text


def _mark_spaces(text: str) -> str:
    return text and SPACE + text.replace(" ", SPACE)


def _make_viterbi_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")
    scores = vocabulary.scores
    byte_fallback = vocabulary.byte_fallback
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
    automaton = ahocorasick.Automaton()
    for piece, score in scores.items():
        automaton.add_word(piece, (len(piece), score, False))
    automaton.make_automaton()
    alphabet = frozenset(piece for piece in scores if len(piece) == 1)

    def count(text: str) -> int:
        # Matches are ordered by end position, longest first, so a strict comparison keeps the longest on ties.
        matches = automaton.iter(text)
        if not alphabet.issuperset(text):
            unknown_matches = [
                (i, (1, unknown_score, True))
                for i, character in enumerate(text)
                if character not in alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        best_scores = [0.0] + [float("-inf")] * len(text)
        token_counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for last_idx, (length, score, is_unknown) in matches:
            end = last_idx + 1
            start = end - length
            if best_scores[start] + score > best_scores[end]:
                best_scores[end], token_counts[end] = (
                    best_scores[start] + score,
                    token_counts[start] + 1,
                )
                if is_unknown:
                    n_tokens = (
                        len(text[last_idx].encode())
                        if byte_fallback
                        else start not in unknown_ends
                    )
                    token_counts[end] = token_counts[start] + n_tokens
                    unknown_ends.add(end)
        return token_counts[-1]

    return count
