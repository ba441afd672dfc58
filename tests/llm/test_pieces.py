"""Test encoding and decoding against the reference SentencePiece library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import pieces
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tallyhouse.llm.queries import default_piece_model, sentencepiece_round_trip
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, sha256
from tests.support import assert_same_rows, collect_rows

TEXTS = st.text() | st.text(" ▁=-*\r\n", max_size=70) | st.text("aeinrst ", max_size=70)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_piece_model())


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(PieceModel.read(default_piece_model()))


def assert_matches_reference_tokenizer(library, codec, texts):
    token_ids = codec.encode(
        pa.array(texts, pa.binary()), add_start=True, add_end=False
    )
    assert token_ids.to_pylist() == [
        library.encode(text, add_bos=True) for text in texts
    ]
    assert codec.decode(token_ids) == library.decode(token_ids.to_pylist())


@settings(deadline=None, max_examples=400)
@given(TEXTS.map(str.encode) | st.binary())
def test_arbitrary_bytes_match_reference(library, codec, text):
    assert_matches_reference_tokenizer(library, codec, [text])


def test_shuffled_vocabulary_matches_reference_with_cache_overflow(
    library, codec, monkeypatch
):
    monkeypatch.setattr(pieces, "_REMEMBERED", 1000)
    vocabulary = random.Random(3).sample(codec.model.texts, len(codec.model.texts))
    texts = [
        "".join(vocabulary[start : start + 4]) for start in range(0, len(vocabulary), 4)
    ]
    assert_matches_reference_tokenizer(
        library, codec, [*texts, *(text.replace("▁", "") for text in texts[:2000])]
    )


def test_merge_ties_in_repeated_characters_match_reference(library, codec):
    texts = [
        char * length + suffix
        for char in " =a"
        for length in range(70)
        for suffix in ("", "the", "🙂")
    ]
    assert_matches_reference_tokenizer(
        library, codec, [*texts, "ab" * 100_000, " " * 20_001 + "x"]
    )


def test_edge_case_rows_round_trip(spark, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "<s>nameless</s>")]
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, rows), default_piece_model()),
        default_piece_model(),
    )
    expected = [
        (doc_id, library.encode(text or "", add_eos=True), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(decoded_df, "doc_id token_ids decoded"), expected)
    assert encode_pieces(documents(spark, []), default_piece_model()).isEmpty()


def test_decode_handles_null_unknown_and_invalid_byte_tokens(spark, library):
    token_ids_df = make_df(
        spark, "token_ids array<long>", [(None,), ([None, 272],), ([0, 272, 200, 272],)]
    )
    expected = [("",), ("the",), (library.decode([0, 272, 200, 272]),)]
    assert (
        collect_rows(decode_pieces(token_ids_df, default_piece_model()), "decoded")
        == expected
    )


def test_rejects_non_bpe_model(tmp_path):
    # Append a synthetic trainer spec that overrides the real one and sets the model type to "unigram".
    (tmp_path / "other.model").write_bytes(
        Path(default_piece_model()).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.read(tmp_path / "other.model")


def test_round_trip_query_matches_reference_on_sample_corpus(
    spark, library, sample_folder, sample_corpus
):
    encoded = {
        doc_id: library.encode(text or "", add_eos=True)
        for doc_id, text in sample_corpus.items()
    }
    assert_same_rows(
        collect_rows(sentencepiece_round_trip(spark, sample_folder)),
        [
            (
                key,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(library.decode(ids)),
            )
            for key, ids in encoded.items()
        ],
    )
