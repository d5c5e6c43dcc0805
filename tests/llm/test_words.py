"""Tests that word hashes and shingles match a pure-Python reference on arbitrary text."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from issuerbook.llm.arrays import Lists
from issuerbook.llm.words import (
    tokenize_normalized,
    shingle_sets,
    iter_text_slices,
    tokenize_whitespace,
)
from tests.llm.corpora import get_shingles

TEXTS = st.lists(
    st.text("aAb \t\n\x00\x1cé\xa0😀", max_size=40), min_size=1, max_size=6
)


def to_nested_lists(lists: Lists) -> list[list[int]]:
    return [
        lists.values[start:end].tolist()
        for start, end in zip(lists.bounds, lists.bounds[1:])
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = to_nested_lists(tokenize_whitespace(pa.array(texts)).hashes)
    words = [text.encode().split() for text in texts]
    assert list(map(len, hashes)) == list(map(len, words))
    pairs = set(zip(sum(words, []), sum(hashes, [])))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hash_depends_on_every_byte():
    word = "ab" * 500
    variants = [
        word,
        word + "a",
        *(word[:i] + "c" + word[i + 1 :] for i in range(len(word))),
    ]
    assert len(set(tokenize_whitespace(pa.array(variants)).hashes.values)) == len(
        variants
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingle_set_intersection_sizes_match_reference(texts, shingle_size):
    expected = [get_shingles(text, shingle_size) for text in texts]
    actual = to_nested_lists(shingle_sets(pa.array(texts), shingle_size))
    assert all(row == sorted(set(row)) for row in actual)
    assert [len({*a} & {*b}) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_normalized_tokens_ignore_case_punctuation_and_whitespace():
    first, second = to_nested_lists(
        tokenize_normalized(
            pa.array(["Élan — “groß”,\xa0¿x2?", "élan GROSS!!\nX2。"])
        ).hashes
    )
    assert first == second and len(first) == 3


def test_slices_keep_whole_texts_in_order():
    texts = ["x" * 400_000, None, "y" * 900_000, "", "z"]
    slices = list(iter_text_slices(pa.array(texts, pa.large_string())))
    assert len(slices) > 1 and pa.concat_arrays(slices).to_pylist() == [
        text or "" for text in texts
    ]


def test_unspaced_scripts_are_tokenized_per_character():
    unspaced, spaced = to_nested_lists(
        tokenize_normalized(
            pa.array(["x1東京はtokyo、𠮷！ไป 서울", "x1 東 京 は tokyo 𠮷 ไ ป 서울"])
        ).hashes
    )
    assert unspaced == spaced and len(unspaced) == 9
