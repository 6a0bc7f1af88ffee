"""Tests for pre-tokenization, encoding, decoding and counting against tiktoken and tokenizers."""

import base64
import json
import random
from functools import cache
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from martkit.llm import bpe, jobs
from martkit.llm.buffers import WINDOW_BYTES, Texts, all_unicode_characters, prefix_scan
from martkit.llm.pretokenizer import CharClass, _character_classes, piece_bounds
from martkit.llm.token_counts import _get_token_counter, count_tokens
from martkit.llm.transducer import CountingTransducer
from martkit.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.comparing import sort_rows, get_physical_plan, rows_of, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = resolve_tokenizer_path(jobs.RANKS_FILE)
TOKENIZER = resolve_tokenizer_path(jobs.TOKENIZER_FILE)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "é" + generate_text(1, 20_000, "é 's ré 漢 \n 1 the") * 12,
    "one",
]
IDS = [None, *range(len(TEXTS) - 2), 3]


@cache
def encoding(path: str = RANKS) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_counts(texts) -> list[int]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def pretokenize_strings(strings: list[str], window_bytes: int) -> list[str]:
    texts = Texts.of(pa.array(strings))
    windows = (
        texts.slices(bounds).to_pylist() for bounds in piece_bounds(texts, window_bytes)
    )
    return [piece.decode() for window in windows for piece in window]


@pytest.mark.parametrize("length, window_bytes", [(5, 1 << 20), (3, 1), (4, 37)])
def test_pretokenizer_matches_regex_on_short_strings(length, window_bytes):
    strings = [
        "".join(c) for n in range(length + 1) for c in product("'srel é1!\n", repeat=n)
    ]
    strings += ["", "x'r", ""]
    expected = [piece for string in strings for piece in regex.findall(PATTERN, string)]
    assert pretokenize_strings(strings, window_bytes) == expected


@pytest.mark.parametrize(
    "pattern, chars",
    [
        (
            r"\p{L}",
            [
                CharClass.LETTER,
                CharClass.S_T_M_D,
                CharClass.R_V,
                CharClass.E,
                CharClass.L,
            ],
        ),
        (r"\p{N}", [CharClass.NUMBER]),
        (r"\s", [CharClass.SPACE, CharClass.BLANK]),
    ],
)
def test_unicode_character_classes_match_tiktoken(pattern, chars):
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_encoding = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched_chars = bytes(
        class_encoding.encode_ordinary("".join(all_unicode_characters().to_pylist()))
    ).decode()
    assert np.flatnonzero(np.isin(_character_classes(), chars)).tolist() == [
        *map(ord, matched_chars)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 21])
def test_prefix_scan_preserves_operand_order(count):
    items = [chr(97 + n) for n in range(count)]
    assert prefix_scan(np.array(items, object), np.add).tolist() == list(
        accumulate(items)
    )


@pytest.mark.parametrize("name", [jobs.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_and_offsets_match_tiktoken(spark, name):
    ranks_path = resolve_tokenizer_path(name)
    encoded_df = bpe.encode(
        with_conflicting_columns(make_documents(spark, TEXTS, IDS)).coalesce(2),
        ranks_path,
    )
    expected = []
    for doc_id, text in zip(IDS, TEXTS):
        token_ids = encoding(ranks_path).encode_ordinary(text or "")
        end_offsets = list(
            accumulate(map(len, encoding(ranks_path).decode_tokens_bytes(token_ids)))
        )
        expected.append((doc_id, len(token_ids), token_ids, end_offsets))
    assert rows_of(encoded_df) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(encoded_df)


@pytest.mark.parametrize("block", [1, 7, 1 << 12])
def test_blockwise_merge_of_long_pieces_matches_tiktoken(monkeypatch, block):
    monkeypatch.setattr("martkit.llm.codec._MERGED_AT_ONCE", block)
    codec = bpe._get_codec(Path(RANKS).read_bytes())
    rng = random.Random(block)
    for alphabet in ("a", "=", "-=*", "thein", "漢字かな", "0123456789"):
        piece = "".join(rng.choices(alphabet, k=max(600, 3 * block)))
        token_ids = codec.encode(Texts.of(pa.array([piece])))
        assert token_ids.tolist() == encoding().encode_ordinary(piece)


def test_batched_merge_of_pieces_matches_tiktoken():
    rng = random.Random(0)
    text = " ".join(
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "=", "-=*", "thein", "漢字かな", "0123456789")
        for length in range(1, 80)
    )
    token_ids = bpe._get_codec(Path(RANKS).read_bytes()).encode(
        Texts.of(pa.array([text]))
    )
    assert token_ids.tolist() == encoding().encode_ordinary(text)


def test_full_cache_evicts_pieces_without_changing_token_ids(monkeypatch):
    monkeypatch.setattr("martkit.llm.codec._CACHED_BYTES", 300)
    codec = bpe._get_codec(Path(RANKS).read_bytes())
    for text in (generate_text(seed, 60) for seed in range(20)):
        assert codec.encode(
            Texts.of(pa.array([text]))
        ).tolist() == encoding().encode_ordinary(text)
        assert 0 < len(Texts.of(codec._cached_pieces).data) <= 300


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip_is_lossless(spark, packed):
    encoded_df = bpe.encode(
        make_documents(spark, TEXTS).coalesce(2), RANKS, packed=packed
    )
    assert rows_of(bpe.decode(encoded_df, RANKS)) == [
        (n, (text or "").encode()) for n, text in enumerate(TEXTS)
    ]


def test_decode_skips_nulls_and_rejects_unknown_ids(spark):
    def decode_ids(*token_id_lists):
        tokens_df = table(
            spark, "doc_id long, token_ids array<int>", enumerate(token_id_lists)
        )
        return rows_of(bpe.decode(tokens_df.coalesce(1), RANKS))

    assert decode_ids(None, [], [64, None, 65]) == [(0, b""), (1, b""), (2, b"ab")]
    for unknown_id in (-1, 50_256, 10**6):
        with pytest.raises(
            PythonException, match=f"{unknown_id} is not in the vocabulary"
        ):
            decode_ids([unknown_id])


def test_token_counts_match_reference_tokenizer(spark):
    docs_df = with_conflicting_columns(make_documents(spark, TEXTS, IDS)).coalesce(1)
    byte_lengths = [len((text or "").encode()) for text in TEXTS]
    expected = sort_rows(zip(IDS, byte_lengths, reference_token_counts(TEXTS)))
    assert rows_of(count_tokens(docs_df, TOKENIZER)) == expected


def test_transducer_counts_tokens_in_periodic_and_random_pieces():
    vocabulary = Vocabulary.from_json(Path(TOKENIZER).read_bytes())
    transducer = CountingTransducer(vocabulary, max_states=500)
    rng = random.Random(0)
    runs = [
        unit * n
        for unit in "a = - . 0 ab é 漢 ÃÂ".split()
        for n in (1, 31, 32, 33, 65, 700)
    ]
    random_pieces = [rng.randbytes(rng.randrange(1, 150)) for _ in range(150)]
    random_pieces += [
        bytes(rng.choices(b"=-*_eth", k=rng.randrange(1, 400))) for _ in range(150)
    ]
    for pieces in (
        [run.encode() for run in runs],
        random_pieces,
        list(vocabulary.ids)[::20],
    ):
        counts = transducer.count(Texts.of(pa.array(pieces)))
        assert counts.tolist() == [len(vocabulary.merge(piece)) for piece in pieces]


def test_piece_longer_than_window_is_encoded_and_counted_without_splitting():
    text = "x" + " " * (2 * WINDOW_BYTES + 9) + "y"
    expected = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    texts = Texts.of(pa.array(["", text]))
    assert bpe._get_codec(Path(RANKS).read_bytes()).encode(texts).tolist() == expected
    assert _get_token_counter(Path(TOKENIZER).read_bytes()).count(texts).tolist() == [
        0,
        len(expected),
    ]


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(Path(TOKENIZER).read_bytes()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary.from_json(json.dumps(spec).encode())


def test_invalid_utf8_is_read_as_the_replacement_character(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(x'61FF62' AS string) AS text")
    assert (
        bpe.encode(docs_df, RANKS, with_decoded=True).first().decoded
        == "a\ufffdb".encode()
    )
    assert [
        count_tokens(docs_df, TOKENIZER).first().n_tokens
    ] == reference_token_counts(["a\ufffdb"])


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_produces_no_tokens(spark, texts):
    docs_df = make_documents(spark, texts).coalesce(1)
    for result_df in (
        bpe.encode(docs_df, RANKS, with_decoded=True),
        count_tokens(docs_df, TOKENIZER),
    ):
        assert rows_of(result_df, "n_tokens") == [(0,)] * len(texts)


def test_jobs_match_reference_tokenizers(spark, sample_dir):
    texts = dict(rows_of(jobs.read_corpus_table(spark, sample_dir), "doc_id", "text"))
    token_ids = [
        np.array(encoding().encode_ordinary(text), "<u4") for text in texts.values()
    ]
    assert rows_of(jobs.encode_documents(spark, sample_dir)) == [
        (
            doc_id,
            len(tokens),
            sha256(tokens).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), tokens in zip(texts.items(), token_ids)
    ]
    assert rows_of(jobs.count_document_tokens(spark, sample_dir)) == [
        (doc_id, len(text.encode()), count, count > 1_024)
        for (doc_id, text), count in zip(
            texts.items(), reference_token_counts(texts.values())
        )
    ]
