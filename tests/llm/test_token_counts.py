"""Tests that token counts match those of reference unigram tokenizers."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from issuerbook.llm import queries
from issuerbook.llm.token_counts import (
    SPACE,
    Vocabulary,
    count_tokens,
    make_token_counter,
)
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    get_physical_plan,
    generate_random_text,
    with_colliding_columns,
)

# Appending these bytes to a SentencePiece model file sets its trainer's model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_sentencepiece(
        Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE
    )


def reference_token_counts(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[int]:
    pieces = [*vocabulary.scores.items(), ("<unknown piece>", 0.0)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256 * vocabulary.byte_fallback)
    ]
    tokenizer = Tokenizer(
        models.Unigram(pieces, len(vocabulary.scores), vocabulary.byte_fallback)
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend(SPACE), normalizers.Replace(" ", SPACE)]
    )
    return [len(tokenizer.encode(text or "").ids) for text in texts]


@given(
    st.dictionaries(
        st.text(f"abé{SPACE}", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
    ),
    st.booleans(),
    st.lists(st.text("abé 😀", max_size=25), max_size=8),
)
@settings(deadline=None, database=None, max_examples=400)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, byte_fallback, texts
):
    small_vocabulary = Vocabulary({SPACE: -2.0} | scores, byte_fallback)
    assert list(
        map(make_token_counter(small_vocabulary), texts)
    ) == reference_token_counts(small_vocabulary, texts)


def test_counts_match_reference_for_fractional_scores_on_long_texts():
    rng = random.Random(3)
    pieces = sorted(
        {"".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(600)}
    )
    small_vocabulary = Vocabulary(
        {
            prefix + piece: -rng.uniform(2, 12)
            for prefix in ("", SPACE)
            for piece in pieces
        }
        | {SPACE: -3.3}
    )
    texts = [
        " ".join(
            "".join(rng.choices("abcdefgh", k=rng.randint(1, 12))) for _ in range(n)
        )
        for n in (9, 30_000)
    ]
    assert list(
        map(make_token_counter(small_vocabulary), texts)
    ) == reference_token_counts(small_vocabulary, texts)


def test_report_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        queries.unigram_token_counts(None, "corpus")


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {SPACE: -1.0, "a": -1.0, "bc": -1.0, f"{SPACE}ab": -2.0, "c": -1.0}
    assert make_token_counter(Vocabulary(scores))("abc") == 3


def test_counts_match_sentencepiece(vocabulary):
    unigram_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=vocabulary.model + UNIGRAM_MODEL_TYPE_BYTES
    )
    texts = [
        "The quick brown fox jumps.",
        "Übermäßig große Häuser\nstehen dort",
        "El niño comió <s> mañana",
        "a𓀀b",
    ]
    assert list(map(make_token_counter(vocabulary), texts)) == list(
        map(len, unigram_tokenizer.encode(texts))
    )


def test_handles_edge_case_rows(spark, vocabulary):
    texts = [
        None,
        "",
        "   ",
        " two  spaces ",
        "漢字かな𓀀" * 40,
        "ab" * 50_000,
        generate_random_text(random.Random(1), 50_000),
        "twice",
        "twice",
    ]
    counts_df = count_tokens(
        with_colliding_columns(corpus(spark, [(None, text, None) for text in texts])),
        vocabulary,
    )
    result = counts_df.collect()
    assert [row.n_tokens for row in result] == reference_token_counts(vocabulary, texts)
    assert_other_columns_preserved(result, ["n_tokens"])
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(corpus(spark, []), vocabulary).collect() == []


def test_report_matches_reference_on_full_documents(spark, samples, vocabulary):
    sf_dir = str(samples / "sf0.01")
    texts = dict(
        queries.read_table(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = dict(
        zip(texts, reference_token_counts(vocabulary, list(texts.values())))
    )
    assert dict(queries.unigram_token_counts(spark, sf_dir).collect()) == expected
