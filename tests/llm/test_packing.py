"""Tests that packing puts each token in exactly one piece of a full, cost-balanced sequence."""

import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hemline.llm.packing import (
    PackingConfig,
    assemble_sequences,
    balance,
    pack_documents,
)
from hemline.llm.queries import packed_pieces, tokenizer_path
from hemline.llm.tokenizing import CachingEncoder, TokenizerFile
from hemline.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, shuffled_rows, read_table_rows

FRAGMENTS = [*"aZé1.,'s!😀\n\t\x1c\x85  　", " ", " ", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_file = TokenizerFile.read(Path(tokenizer_path()).with_name(request.param))
    assert (
        tokenizer_file.encodes_by_word
        == bool(tokenizer_file.ranks)
        == request.param.startswith("byte")
    )
    return CachingEncoder(tokenizer_file), Tokenizer.from_str(tokenizer_file.content)


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [list(part) for part in np.split(ids, offsets[1:-1])] == expected


def sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return lengths


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_caching_encoder_matches_tokenizer(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_caching_encoder_matches_tokenizer_on_newlines_and_long_words(encoders):
    newline_texts = [
        "a\n\n",
        "b",
        "a\n\n\nb",
        "a \n'll",
        ".\n",
        "",
        "\n",
        "c\r\nd",
        "\n\n<|endoftext|>",
    ]
    assert_same_ids(
        *encoders, [*newline_texts, *("a" * n for n in (255, 256, 257, 20_000))]
    )


def test_caching_encoder_matches_tokenizer_on_unicode_characters(encoders):
    assert_same_ids(
        *encoders, [f"the{chr(code)} {chr(code) * 2}s" for code in range(0xA000)]
    )


def test_reordered_vocabulary_falls_back_to_tokenizer(tmp_path):
    spec = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    vocab = spec["model"]["vocab"]
    vocab["in"], vocab["ing"] = vocab["ing"], vocab["in"]
    (tmp_path / "swapped.json").write_text(json.dumps(spec))
    tokenizer_file = TokenizerFile.read(tmp_path / "swapped.json")
    assert tokenizer_file.encodes_by_word and tokenizer_file.ranks is None
    assert_same_ids(
        CachingEncoder(tokenizer_file),
        Tokenizer.from_str(tokenizer_file.content),
        ["ing in xinging"],
    )


def test_vocabulary_with_unreachable_token_falls_back_to_tokenizer(tmp_path):
    spec = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    alphabet = [token for token in spec["model"]["vocab"] if len(token) == 1]
    spec["model"]["vocab"] = {
        token: n for n, token in enumerate([*alphabet, "bc", "ab", "abc"])
    }
    spec["model"]["merges"], spec["added_tokens"] = ["b c", "a b", "ab c"], []
    (tmp_path / "unreachable.json").write_text(json.dumps(spec))
    tokenizer_file = TokenizerFile.read(tmp_path / "unreachable.json")
    assert_same_ids(
        CachingEncoder(tokenizer_file),
        Tokenizer.from_str(tokenizer_file.content),
        ["abc", "ab bc abc"],
    )


def test_reads_vocabulary_without_instantiating_tokenizer(monkeypatch):
    monkeypatch.delattr("hemline.llm.tokenizing.Tokenizer")
    assert TokenizerFile.read(tokenizer_path()).ranks


@settings(deadline=None)
@given(st.lists(st.integers(1, 16)))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    config = PackingConfig(capacity=16, attention_break_even=4, slack=0)
    n_sequences = -(-sum(lengths) // 16)
    used_capacity = [0] * n_sequences
    costs = [0] * n_sequences
    packed_lengths = [0] * len(lengths)
    for item, start, length, sequence, offset in balance(lengths, config):
        remaining = lengths[item] - start
        assert remaining == max(
            total - packed for total, packed in zip(lengths, packed_lengths)
        )
        assert (start, offset) == (packed_lengths[item], used_capacity[sequence])
        if candidate_costs := [
            cost for cost, n in zip(costs, used_capacity) if n + remaining <= 16
        ]:
            assert (length, costs[sequence]) == (remaining, min(candidate_costs))
        packed_lengths[item] += length
        used_capacity[sequence] += length
        costs[sequence] += config.cost(length)
    assert packed_lengths == lengths
    assert max(used_capacity, default=0) <= 16


def test_documents_can_be_reconstructed_from_packed_pieces(spark, ids_of):
    rng = random.Random(8)
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(150)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, " a" * 63, generate_text(rng, 5000)]),
        (None, "no id"),
    ]
    rows += [(0, texts[0])] * 150
    config = PackingConfig(capacity=64, pool_docs=60)
    docs = add_conflicting_columns(documents(spark, rows), "pool", "ids", "offset")
    packed_df = pack_documents(docs, tokenizer_path(), config)
    pieces = collect_rows(packed_df)

    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4"), piece["start"]
        )
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (n, len(ids), *indexed_token)
        for n, ids in encoded
        for indexed_token in enumerate(ids)
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths.values()) == 64
    assert lengths.total() > 0.98 * 64 * len(lengths)

    repacked_df = pack_documents(docs.repartition(7), tokenizer_path(), config)
    assert_same_rows(collect_rows(repacked_df), pieces)
    for sequence in collect_rows(assemble_sequences(packed_df, 64, pad_id=9)):
        ids, n_tokens = (
            np.frombuffer(sequence["ids"], "<u4"),
            lengths[sequence["sequence_id"]],
        )
        assert sum(sequence["piece_lengths"]) == sequence["n_tokens"] == n_tokens
        assert list(ids[n_tokens:]) == [9] * (
            0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        )


@pytest.mark.parametrize("hot_id", [7, None])
def test_heavily_duplicated_row_does_not_cause_task_skew(spark, monkeypatch, hot_id):
    monkeypatch.setattr("hemline.llm.packing._COPIES_PER_RUN", 700)
    rows = [(n, f"text {n}") for n in range(500)] + [(hot_id, "the same again")] * 5000
    docs = materialize(documents(spark, rows))
    with shuffled_rows(spark) as stages:
        pieces = collect_rows(
            pack_documents(
                docs, tokenizer_path(), PackingConfig(capacity=64, pool_docs=50)
            )
        )
    assert max(map(max, stages.values())) < len(rows) / 5
    first_piece_counts = Counter(
        piece["doc_id"] for piece in pieces if piece["start"] == 0
    )
    assert first_piece_counts == Counter(doc_id for doc_id, _ in rows)


def test_piece_checksums_match_tokenizer_output(spark, small_dir, ids_of):
    pieces = collect_rows(packed_pieces(spark, small_dir).orderBy("start"))
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece["doc_id"]].append(piece)
    for row in read_table_rows(small_dir, "documents"):
        doc_pieces = pieces_by_doc[row["doc_id"]]
        ids = np.array(ids_of(row["text"]), "<u4")
        parts = np.split(ids, [piece["start"] for piece in doc_pieces[1:]])
        expected = [(len(part), zlib.crc32(part)) for part in parts]
        assert [
            (piece["length"], piece["ids_crc32"]) for piece in doc_pieces
        ] == expected
    lengths = sequence_lengths(pieces)
    assert 0.99 * 1024 * len(lengths) < lengths.total()


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), tokenizer_path()).isEmpty()
