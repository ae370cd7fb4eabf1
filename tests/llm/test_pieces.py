"""Tests that the transducer's token IDs and decoded text match the SentencePiece library."""

import os
import struct
import tracemalloc
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.support import collect_by_id, create_documents_df, generate_text
from tests.support.spark import create_df, collect_as_dict, collect_rows
from tidegate.llm import (
    piece_lattice,
    piece_model,
    piece_transducer,
    pieces,
    transducers,
)
from tidegate.llm.piece_model import PieceModel
from tidegate.llm.piece_transducer import Decoder, Encoder
from tidegate.llm.queries import PIECE_MODEL, document_tokens, default_piece_model_path


class TokenizerPair:
    """Loads one model into both the SentencePiece library and the transducer for comparison."""

    def __init__(self, model_proto):
        self.library = SentencePieceProcessor(model_proto=model_proto)
        model = PieceModel.parse(model_proto)
        self.encoder = Encoder(model)
        self.decoder = Decoder(model)

    def assert_agree(self, *texts):
        flat_ids, offsets = self.encoder.encode(texts)
        for text, actual_ids in zip(
            texts, np.split(flat_ids, offsets[1:-1]), strict=True
        ):
            expected_ids = self.library.encode(text)
            assert actual_ids.tolist() == expected_ids, repr(text)
            assert self.decoder.decode(actual_ids) == self.library.decode(
                expected_ids
            ), repr(text)

    def assert_agree_alone_and_together(self, texts):
        for text in texts:
            self.assert_agree(text)
        self.assert_agree(*texts)


@pytest.fixture(scope="module")
def standard():
    return TokenizerPair((Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL).read_bytes())


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def encode_proto_field(number, value):
    if isinstance(value, float):
        return encode_varint(number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(number * 8) + encode_varint(value)
    return encode_varint(number * 8 + 2) + encode_varint(len(value)) + value


def generate_random_model(
    seed, algorithm, with_bytes, squeezes, normaliser=b"", leading_space=1
):
    """Return a serialized model with a random vocabulary, including pieces unreachable by BPE."""
    rng = Random(seed)
    candidates = [
        "".join(chars) for size in (2, 3, 4) for chars in product("abc▁", repeat=size)
    ]
    candidates = [piece for piece in candidates if seed % 2 or "▁" not in piece[1:]]
    normal_pieces = [
        *"abc▁",
        *(piece for piece in candidates if rng.random() < 1.5 / len(piece)),
    ]
    sample_score = (
        (lambda: rng.randrange(20)) if algorithm == piece_model.BPE else rng.random
    )
    entries = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    entries += [("<x>", 0.0, piece_model.USER_DEFINED)]
    entries += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE) for byte in range(256 * with_bytes)
    ]
    entries += [
        (piece, -1 - round(sample_score() * 4096) / 4096, piece_model.NORMAL)
        for piece in normal_pieces
    ]
    serialized_pieces = (
        encode_proto_field(
            1,
            b"".join(
                map(encode_proto_field, (1, 2, 3), (piece.encode(), score, piece_type))
            ),
        )
        for piece, score, piece_type in entries
    )
    trainer_spec = encode_proto_field(3, algorithm) + encode_proto_field(35, with_bytes)
    normaliser_spec = (
        encode_proto_field(2, normaliser)
        + encode_proto_field(3, leading_space)
        + encode_proto_field(4, squeezes)
    )
    return (
        b"".join(serialized_pieces)
        + encode_proto_field(2, trainer_spec)
        + encode_proto_field(3, normaliser_spec)
    )


def compiled_rules():
    spec = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    return dict(piece_model._fields(dict(piece_model._fields(spec))[3]))[2]


def random_texts(seed, fragments, count, size_limit):
    rng = Random(seed)
    return ["".join(rng.choices(fragments, k=i % size_limit)) for i in range(count)]


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("the ringa▁\n\t0é梦😀<s>"))
def test_standard_model_matches_library_on_arbitrary_text(standard, text):
    standard.assert_agree(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 400) | st.integers(0, 31_999), max_size=8))
def test_standard_model_matches_library_on_arbitrary_ids(standard, ids):
    assert standard.decoder.decode(np.array(ids, int)) == standard.library.decode(ids)


@pytest.mark.parametrize("algorithm", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize("seed", range(8))
def test_random_models_match_library(algorithm, seed):
    tokenizers = TokenizerPair(
        generate_random_model(
            seed, algorithm, with_bytes=seed // 2 % 2, squeezes=seed // 4
        )
    )
    tokenizers.assert_agree_alone_and_together(
        random_texts(seed, [*"aaabbbccc  zé", "<x>"], 600, 20)
    )


@pytest.mark.parametrize("squeezes", [0, 1])
def test_precompiled_normaliser_matches_library(monkeypatch, squeezes):
    tokenizers = TokenizerPair(
        generate_random_model(
            0, piece_model.BPE, 1, squeezes, normaliser=compiled_rules()
        )
    )
    characters = "abce \t\n ​\x01̣́̂ａﬁ㍿ｶﾞ각¨é"
    texts = random_texts(1, characters, 2000, 9)
    tokenizers.assert_agree_alone_and_together(texts)
    monkeypatch.setattr(transducers, "_BLOCK", 3)
    tokenizers.assert_agree(*texts[:500])


@pytest.mark.parametrize("algorithm", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize(("squeezes", "leading_space"), list(product([0, 1], repeat=2)))
def test_block_size_does_not_affect_encoding(
    monkeypatch, algorithm, squeezes, leading_space
):
    tokenizers = TokenizerPair(
        generate_random_model(1, algorithm, 0, squeezes, leading_space=leading_space)
    )
    for block_size in (1, 2, 7, 500):
        monkeypatch.setattr(transducers, "_BLOCK", block_size)
        texts = random_texts(block_size, [*"aabbcc   ▁zz", "<x>"], 80, 40)
        flat_ids, offsets = tokenizers.encoder.encode(texts)
        assert [
            ids.tolist() for ids in np.split(flat_ids, offsets[1:-1])
        ] == tokenizers.library.encode(texts)


def test_cache_eviction_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(piece_lattice, "_MEMORY_BITS", 4)
    monkeypatch.setattr(piece_transducer, "_REMEMBERED", 40)
    monkeypatch.setattr(transducers, "_BLOCK", 500)
    tokenizers = TokenizerPair(
        (Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL).read_bytes()
    )
    tokenizers.assert_agree(generate_text(1, 500), "", generate_text(2, 500))
    assert len(tokenizers.encoder._machines[-1]._known) <= 40


def test_peak_memory_is_bounded_for_long_text(standard):
    text = generate_text(2, 1000) * 1000
    tracemalloc.start()
    standard.encoder.encode([text])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * len(text)


def test_encodes_empty_batch_and_texts_without_word_boundaries(standard):
    assert [part.tolist() for part in standard.encoder.encode([])] == [[], [0]]
    standard.assert_agree(
        *("a" * size for size in range(100)), "=" * 5001, "梦想" * 3000, " " * 999
    )


def test_round_trips_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        generate_text(1, 100_000),
        "a" * 500_000,
        (None, "twice 😀"),
        (None, "twice 😀"),
    ]
    docs_df = create_documents_df(
        spark, [*texts, (7, "a▁b")], "source", "ids", "N_TOKENS"
    )
    encoded_df = pieces.encode(docs_df, default_piece_model_path())
    assert encoded_df.columns == ["doc_id", "ids", "n_tokens", "round_trip", "source"]
    decoded_df = pieces.decode(encoded_df, default_piece_model_path())
    expected = collect_rows(
        create_documents_df(spark, texts).selectExpr("*", "true")
    ) | {(7, "a b", False): 1}
    assert collect_rows(decoded_df, "doc_id", "text", "round_trip") == expected
    assert (
        pieces.encode(
            create_documents_df(spark, []), default_piece_model_path()
        ).count()
        == 0
    )


def test_out_of_vocabulary_ids_decode_as_unknown(spark):
    encoded_df = create_df(
        spark, [(1, [None, -1, 99_999])], "doc_id long, ids array<int>"
    )
    decoded_df = pieces.decode(encoded_df, default_piece_model_path())
    assert collect_as_dict(decoded_df, "doc_id", "text") == {1: " ⁇ " * 3}


def test_query_matches_library_on_sample_documents(
    spark, sample_dir, sample_texts, standard
):
    rows_by_id = collect_by_id(document_tokens(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        expected_ids = standard.library.encode(text)
        assert rows_by_id[doc_id] == (doc_id, expected_ids, len(expected_ids), True)
