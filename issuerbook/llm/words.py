"""Tokenize batches of texts into 64-bit word and shingle hashes, working directly on the Arrow buffers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    trim,
)

from issuerbook.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_starts,
)

WORD = r"[^\x20\x09-\x0D]+"

# Texts are processed in slices of about this size, so that temporary arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Digits, ASCII letters, and every byte of a multi-byte UTF-8 sequence.
_ALPHANUMERIC = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Flattened [start, end) code point ranges for general, CJK and full-width punctuation.
_PUNCTUATION_RANGES = [
    0x2000,
    0x2070,
    0x3000,
    0x3040,
    0xFF00,
    0xFF10,
    0xFF1A,
    0xFF21,
    0xFF3B,
    0xFF41,
    0xFF5B,
    0xFF66,
]
# Same format, for scripts without spaces: Thai, Lao, Tibetan and Burmese; Khmer; kana; and three ideograph ranges.
_UNSPACED_SCRIPT_RANGES = [
    0x0E00,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0x3100,
    0x3400,
    0xA000,
    0xF900,
    0xFB00,
    0x20000,
    0x40000,
]
_LENGTH_BITS = 7
_PADDING = 8


class Words(NamedTuple):
    """A tokenized batch of texts. Text j starts at `data[offsets[j]]`, and word i is `data[starts[i]:ends[i]]`."""

    hashes: Lists
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null counts as 0."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    return trim(regexp_replace(coalesce(text, lit("")), r"\s{2,}|[\x09-\x0D]", " "))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into small slices of whole texts, replacing nulls with empty strings."""
    texts = texts.cast(pa.string()).fill_null("")
    offsets = sizes_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
    bounds = [*np.flatnonzero(run_starts(offsets // _SLICE_BYTES)), len(texts)]
    return (texts[start:end] for start, end in zip(bounds, bounds[1:]))


def iter_row_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slice each batch's `text` column with `iter_text_slices` and yield `(rows, texts)` per slice."""
    for batch in batches:
        offset = 0
        for texts in iter_text_slices(batch["text"]):
            yield batch.slice(offset, len(texts)), texts
            offset += len(texts)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap `func`, which maps a slice of texts to one result per text, as an Arrow UDF on a text column."""

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(map_slices, return_type)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, without normalization."""
    data, offsets = _to_padded_buffer(texts)
    return _split_words(data, offsets, _is_not_space(data))


def word_offsets(texts: pa.Array, with_end: bool = False) -> Lists:
    """Return the byte offset of each `tokenize_whitespace` word in its text, plus the text length if `with_end`."""
    data, offsets = _to_padded_buffer(texts)
    starts = np.flatnonzero(np.diff(_is_not_space(data), prepend=False))[::2]
    if with_end:
        starts = np.union1d(starts, offsets[1:] - _PADDING)
    bounds = np.searchsorted(starts, offsets)
    return Lists(starts - np.repeat(offsets[:-1], np.diff(bounds)), bounds)


def tokenize_normalized(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words, ignoring differences in case, punctuation and spacing.

    In scripts that are written without spaces, each character is a word.
    """
    data, offsets = _to_padded_buffer(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    )
    word_mask = _ALPHANUMERIC.take(data)
    # Lead bytes of the Latin-1 controls and symbols, U+0080 to U+00BF.
    symbol_starts = np.flatnonzero(data == 0xC2)
    starts, lengths, code_points = _decode_long_characters(data)
    is_punct, is_unspaced = (
        np.searchsorted(ranges, code_points, "right") % 2 == 1
        for ranges in (_PUNCTUATION_RANGES, _UNSPACED_SCRIPT_RANGES)
    )
    word_mask[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                concat_ranges(starts[is_punct], lengths[is_punct]),
            ]
        )
    ] = False
    boundaries = np.union1d(
        starts[is_unspaced], starts[is_unspaced] + lengths[is_unspaced]
    )
    return _split_words(
        data,
        offsets,
        word_mask,
        cuts=boundaries[word_mask[boundaries - 1] & word_mask[boundaries]],
    )


def _decode_long_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, length and code point of each three- or four-byte UTF-8 character."""
    starts = np.flatnonzero(data >= 0xE0)
    first, second, third, fourth = (data[starts + i].astype(np.int32) for i in range(4))
    three_byte_code = (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    is_four_byte = first >= 0xF0
    return (
        starts,
        3 + is_four_byte,
        np.where(is_four_byte, three_byte_code << 6 | fourth & 0x3F, three_byte_code),
    )


def _is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - 0x09 > 0x0D - 0x09)


def _to_padded_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, padding each text with newlines so an 8-byte read is safe at any word."""
    padded = pc.binary_join_element_wise(texts, "", "\n" * _PADDING)
    offsets = sizes_to_bounds(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def _split_words(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    cuts: Sequence[int] = (),
) -> Words:
    """Extract the runs of bytes selected by `word_mask` as words, splitting them further at the offsets in `cuts`."""
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    if len(cuts):
        boundaries = np.sort(np.concatenate([boundaries, cuts, cuts]), kind="stable")
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    hashes = Lists(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )
    return Words(hashes, data, offsets, starts, ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans of any length by summing the hashes of their 8-byte chunks."""
    chunks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
            + bytes_left.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    hashes[long_spans] += Lists(
        hash_chunks(
            starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
        ),
        sizes_to_bounds(n_extra_chunks),
    ).sums()
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of `size` consecutive hashes, indexed by its start position."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


def shingle_sets(texts: pa.Array, size: int) -> Lists:
    """Return each text's distinct `size`-word shingles after ASCII lowercasing. Fewer words form a single shingle.

    The high bits of a shingle's hash decrease as its byte length grows. Each ascending set therefore starts with
    its longest shingles, which tend to be the rarest.
    """
    words = tokenize_whitespace(pc.ascii_lower(texts))
    word_counts = words.hashes.sizes
    # Zero padding after each text stops shingles from spanning texts and completes the shingle of a short text.
    bounds = sizes_to_bounds(word_counts + size - 1)
    positions = concat_ranges(bounds[:-1], word_counts)
    hashes, lengths = np.zeros((2, bounds[-1]), np.uint64)
    hashes[positions], lengths[positions] = (
        words.hashes.values,
        words.ends - words.starts,
    )

    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    starts = concat_ranges(bounds[:-1], shingle_counts)
    cum_lengths = np.cumulative_sum(lengths, include_initial=True)
    inverted_lengths = ~np.minimum(
        cum_lengths[starts + size] - cum_lengths[starts], (1 << _LENGTH_BITS) - 1
    )
    shingles = (inverted_lengths << 64 - _LENGTH_BITS) | (
        hash_ngrams(hashes, size)[starts] >> _LENGTH_BITS
    )
    return Lists(shingles, sizes_to_bounds(shingle_counts)).as_sets()
