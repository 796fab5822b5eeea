import os
import random
import struct
from itertools import product

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, frame, text, with_conflicting_columns
from tests.support import values
from tillhouse.llm import tokenizing
from tillhouse.llm.piece_model import PieceType, parse_model
from tillhouse.llm.transducer import Transducer

UNIGRAM, BPE, WORD = 1, 2, 3


@pytest.fixture(scope="module")
def transducer():
    return tokenizing.load_transducer()


@pytest.fixture(scope="module")
def library():
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], tokenizing.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def make_random_model(model_type: int, seed: int = 0) -> bytes:
    """Build a serialized model with random pieces, NFKC normalization and no byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(
        piece: str, score: float, piece_type: PieceType = PieceType.NORMAL
    ) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(seed)
    ngrams = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab▁", repeat=size)
    ]
    pieces = [*"ab▁", *rng.sample(ngrams, 70)]
    # Frequent BPE score ties exercise merge order. Unigram paths tie only when they are permutations.
    scores = [-rng.randint(1, 12 if model_type == BPE else 9999) for _ in pieces]
    special_pieces = encode_piece("<unk>", 0, PieceType.UNKNOWN) + encode_piece(
        "<x>", 0, PieceType.USER_DEFINED
    )
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model_specs = (
        encode_field(2, bytes([0x18, model_type])) + normalizer.serialized_model_proto()
    )
    return special_pieces + b"".join(map(encode_piece, pieces, scores)) + model_specs


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("the ingr.\n\r=-é日本😀▁"), min_size=1, max_size=8))
def test_encoding_matches_sentencepiece_for_arbitrary_text(transducer, library, texts):
    ids = transducer.encode([value.encode() for value in texts])
    assert ids.to_pylist() == [library.encode(value) for value in texts]
    assert transducer.decode(ids) == [
        value.replace("▁", " ").encode() for value in texts
    ]


def test_encoding_matches_sentencepiece_for_random_piece_sequences(transducer, library):
    rng = random.Random(0)
    texts = [
        library.decode(rng.choices(range(259, 32_000), k=30)) for _ in range(2_000)
    ]
    ids = transducer.encode([value.encode() for value in texts])
    assert ids.to_pylist() == library.encode(texts)


@pytest.mark.parametrize("model_type, seed", list(product([BPE, UNIGRAM], range(4))))
def test_encoding_matches_sentencepiece_for_random_models(model_type, seed):
    model = make_random_model(model_type, seed)
    rng = random.Random(seed)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    symbols = [*"aaabbb  \tａｂ?é", "<x>"]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(30))) for _ in range(300)]
    actual_ids = (
        Transducer(parse_model(model))
        .encode([value.encode() for value in texts])
        .to_pylist()
    )
    normalize_order = list if model_type == BPE else sorted
    assert list(map(normalize_order, actual_ids)) == list(
        map(normalize_order, reference.encode(texts))
    )


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="other than BPE or unigram"):
        parse_model(make_random_model(WORD))


def test_edge_case_documents_round_trip(spark, transducer, library):
    texts = [
        None,
        "",
        "  ",
        "<s> a\0b ",
        text(0, 30_000),
        "=" * 3_000,
        "a▁b",
        "twin",
        "twin",
    ]
    docs_df = documents(spark, [(None, value) for value in texts])
    encoded_df = tokenizing.encode(
        with_conflicting_columns(docs_df, "token_ids n_tokens round_trip"), transducer
    )
    expected_ids = [library.encode(value or "") for value in texts]
    assert values(encoded_df, "token_ids", "n_tokens", "round_trip") == [
        (ids, len(ids), value != "a▁b") for ids, value in zip(expected_ids, texts)
    ]
    decoded_df = tokenizing.decode(
        with_conflicting_columns(encoded_df, "text"), transducer
    )
    assert values(decoded_df, "text") == [
        (value or "").replace("▁", " ") for value in texts
    ]
    assert (
        tokenizing.decode(
            tokenizing.encode(docs_df.limit(0), transducer), transducer
        ).count()
        == 0
    )


def test_decode_handles_null_control_and_invalid_ids(spark, transducer, library):
    hello_ids = library.encode("Hello")
    partial_char_ids = library.encode("𠀀")[:3]
    rows = [
        [None],
        [[]],
        [[1, *hello_ids, 2]],
        [partial_char_ids],
        [[*hello_ids, None, -5, 10**6]],
    ]
    decoded_df = tokenizing.decode(
        frame(spark, rows, "token_ids array<int>"), transducer
    )
    assert values(decoded_df, "text") == [None, "", "Hello", "��", "Hello" + " ⁇ " * 3]
