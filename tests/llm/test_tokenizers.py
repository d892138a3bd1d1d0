"""Test token counts, SentencePiece IDs and token files against the reference tokenizer libraries."""

import io
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creditloom.llm import batches, queries
from creditloom.llm.elias_fano import EliasFano
from creditloom.llm.sentence_pieces import with_decoded_text, with_piece_ids
from creditloom.llm.token_counts import with_token_counts
from creditloom.llm.token_files import read_token_files, write_token_files
from creditloom.llm.word_encoder import WordEncoder
from creditloom.llm.words import ChunkCache
from tests.helpers import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, make_fuzz_texts

TEXTS = [*EDGE_CASE_TEXTS, *make_fuzz_texts(1500), "ab" * 1500]
PIECE_MODEL_PATH = queries.resolve_tokenizer_path(queries.PIECE_MODEL)
WORD_TOKENIZER_PATH = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
BYTE_TOKENIZER_PATH = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)


def encode_with_reference_tokenizer(path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model directly in protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unknown_piece = encode_field(1, b"<unk>") + b"\x18\x02"
    pieces = [
        unknown_piece,
        *(
            encode_field(1, piece.encode()) + struct.pack("<Bf", 0x15, score)
            for piece, score in scores.items()
        ),
    ]
    return (
        b"".join(encode_field(1, piece) for piece in pieces)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


def test_token_counts_match_reference(corpus):
    actual = rows_of(
        with_token_counts(corpus(TEXTS), BYTE_TOKENIZER_PATH).select(
            "doc_id", "n_bytes", "n_tokens"
        )
    )
    expected = [
        (len((text or "").encode()), len(ids))
        for text, ids in zip(
            TEXTS, encode_with_reference_tokenizer(BYTE_TOKENIZER_PATH, TEXTS)
        )
    ]
    assert [row[1:] for row in actual] == expected


def test_counts_tokens_and_flags_long_documents_on_sample_data(
    spark, medium_dir, sample_texts
):
    counts = [
        len(ids)
        for ids in encode_with_reference_tokenizer(
            BYTE_TOKENIZER_PATH, sample_texts.values()
        )
    ]
    assert [row[2:] for row in rows_of(queries.token_counts(spark, medium_dir))] == [
        (n, n > 512) for n in counts
    ]


def test_token_counts_reject_non_byte_level_tokenizer(corpus):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        with_token_counts(corpus([]), WORD_TOKENIZER_PATH)


def test_bpe_piece_ids_match_reference_and_round_trip(corpus):
    texts = [text or "" for text in TEXTS]
    encoded_df = with_piece_ids(corpus(TEXTS), PIECE_MODEL_PATH).checkpoint()
    expected = SentencePieceProcessor(model_file=PIECE_MODEL_PATH).encode(texts)
    assert [row[2:] for row in rows_of(encoded_df)] == [(ids, True) for ids in expected]
    assert [
        row[1] for row in rows_of(with_decoded_text(encoded_df, PIECE_MODEL_PATH))
    ] == texts


def test_piece_ids_match_reference_for_long_text_without_whitespace(corpus):
    rng = random.Random(0)
    texts = [
        "-" * 200_000,
        "".join(rng.choices("ACGT", k=200_000)),
        "".join(rng.choices("aeinrst", k=20_000)),
    ]
    expected = SentencePieceProcessor(model_file=PIECE_MODEL_PATH).encode(texts)
    assert [
        row[2:] for row in rows_of(with_piece_ids(corpus(texts), PIECE_MODEL_PATH))
    ] == [(ids, True) for ids in expected]


def test_piece_ids_match_reference_on_sample_data(spark, medium_dir, sample_texts):
    expected = SentencePieceProcessor(model_file=PIECE_MODEL_PATH).encode(
        list(sample_texts.values())
    )
    actual = rows_of(queries.sentence_pieces(spark, medium_dir))
    assert [row[1:] for row in actual] == [(ids, len(ids), True) for ids in expected]


def test_unigram_piece_ids_match_reference(corpus, tmp_path):
    pieces = "▁ a e t n s h i g th he the ▁t ▁the in ing an ta tea ▁a es at ht".split()
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model(
            dict(zip(pieces, np.random.default_rng(0).uniform(-9, -2, len(pieces))))
        )
    )
    texts = [*make_fuzz_texts(500), "tea" * 20, "teath" * 3000]
    actual = rows_of(with_piece_ids(corpus(texts), str(path)))
    assert [row[2] for row in actual] == SentencePieceProcessor(
        model_file=str(path)
    ).encode(texts)


def test_flags_text_that_does_not_round_trip(corpus):
    assert [
        row[3]
        for row in rows_of(with_piece_ids(corpus(["a▁b", "a b"]), PIECE_MODEL_PATH))
    ] == [False, True]


def test_decoding_handles_edge_case_ids(table):
    id_lists = [None, [], [1, 2], [None], [-1], [10**6], [3 + 0xC3]]
    decoded_df = with_decoded_text(
        table(enumerate(id_lists), "doc_id long, piece_ids array<int>"),
        PIECE_MODEL_PATH,
    )
    assert [row[2] for row in rows_of(decoded_df)] == [
        "",
        "",
        "",
        "⁇ ",
        "⁇ ",
        "⁇ ",
        "�",
    ]


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), min_size=1),
    st.integers(1, 40),
    st.data(),
)
def test_elias_fano_selects_any_range_after_serialization(values, copies, data):
    values = np.array(sorted(values * copies), np.uint64)
    stream = io.BytesIO()
    EliasFano.of(values).write(stream)
    start = data.draw(st.integers(0, len(values) - 1))
    end = data.draw(st.integers(start + 1, len(values)))
    assert (
        EliasFano.read(io.BytesIO(stream.getvalue())).select(start, end).tolist()
        == values[start:end].tolist()
    )


def test_elias_fano_bits_per_offset_are_near_log2_of_mean_document_length():
    offsets = np.random.default_rng(0).integers(1, 2048, 50_000).cumsum()
    stream = io.BytesIO()
    EliasFano.of(offsets).write(stream)
    assert 8 * stream.tell() / len(offsets) < np.log2(1024) + 2.2


@pytest.mark.parametrize(
    "path", [WORD_TOKENIZER_PATH, BYTE_TOKENIZER_PATH], ids=["word ends", "separators"]
)
def test_batched_word_encoding_matches_individual_encoding(path):
    encoder = WordEncoder.from_file(path)
    chars = list(map(chr, range(1, 400)))
    mixed_chunks = [
        f"{separator}{char}e{char}" for char in chars for separator in ("", " ", "\n")
    ]
    for chunks in (
        [],
        [""],
        ["Word"],
        [" 12"],
        ["a\x00b", " c"],
        ["end\n", " it's"],
        chars,
        mixed_chunks,
    ):
        assert encoder.encode_chunks(
            pa.array(chunks, pa.string())
        ).to_pylist() == encode_with_reference_tokenizer(path, chunks)


def test_chunk_cache_computes_only_cache_misses(spark):
    cache, cache_misses = ChunkCache(spark), []

    def to_upper(words: pa.StringArray) -> pa.StringArray:
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.string())

    for words in ("ab", "cba", "bc", "dac"):
        assert cache.apply(to_upper, pa.array(list(words))).to_pylist() == list(
            words.upper()
        )
    assert cache_misses == list("abcd")


@pytest.mark.parametrize(
    "path, by_word, end_id",
    [
        (WORD_TOKENIZER_PATH, True, 2),
        (BYTE_TOKENIZER_PATH, True, 70_000),
        (WORD_TOKENIZER_PATH, False, 2),
    ],
)
def test_token_files_store_reference_ids_in_order(
    spark, corpus, tmp_path, monkeypatch, path, by_word, end_id
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10_000)
    doc_ids = [-(2**63), *range(-5, 7 * (len(TEXTS) - 1) - 5, 7), 2**63 - 1]
    texts = dict(zip(doc_ids, [*TEXTS, "a\x00b \x00"], strict=True))
    output_dir = tmp_path / "token files"
    shards_df = write_token_files(
        corpus(texts), str(output_dir), path, end_id, by_word, shard_tokens=5_000
    )
    expected = [
        [*ids, end_id] for ids in encode_with_reference_tokenizer(path, texts.values())
    ]

    shards = shards_df.orderBy("first_token").collect()
    arrays = [
        np.fromfile(output_dir / f"{shard.name}.ids", f"<u{shard.id_bytes}")
        for shard in shards
    ]
    assert (
        len(shards) > 3
        and np.concatenate(arrays).tolist() == np.concatenate(expected).tolist()
    )

    offsets = np.cumsum([0, *map(len, expected)])
    expected_rows = [
        (*id_and_offset, len(ids), np.array(ids, "<u4").tobytes())
        for *id_and_offset, ids in zip(doc_ids, offsets, expected)
    ]
    assert rows_of(read_token_files(spark, str(output_dir))) == expected_rows
    assert rows_of(read_token_files(spark, str(output_dir), (2, 3000))) == [
        row for row in expected_rows if 2 <= row[0] <= 3000
    ]


def test_rerun_ignores_stale_token_files(
    spark, medium_dir, small_dir, sample_texts, tmp_path
):
    queries.token_files(spark, small_dir, str(tmp_path))
    expected = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference_tokenizer(
            WORD_TOKENIZER_PATH, sample_texts.values()
        )
    ]
    offsets = np.cumsum([0, *map(len, expected)])
    digests = [
        (offset, len(ids), zlib.crc32(ids)) for offset, ids in zip(offsets, expected)
    ]
    assert [
        row[1:]
        for row in rows_of(queries.token_files(spark, medium_dir, str(tmp_path)))
    ] == digests
