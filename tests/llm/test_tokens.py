"""Test token counts and token files against full-text encoding by the tokenizers library."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_df, generate_words
from tillbook.llm import pieces, queries
from tillbook.llm.grammar import Grammar
from tillbook.llm.pieces import PieceCache, get_tokenizer_path
from tillbook.llm.token_counts import RankMerger, count_tokens
from tillbook.llm.token_files import LibraryEncoder, write_tokens

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00\x85\xa0    　​̸́",
    *"aasStT01'’.,!?<>|=_-éßΣİà中😀",
    *("  ", "'s", "'ll", "the", " the", "aaaa"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_edge_case_texts(count: int) -> list[str | None]:
    rng = random.Random(7)
    random_texts = (
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    )
    return [
        None,
        "",
        "a" * 20_001,
        " " * 5000,
        "".join(generate_words(rng, 900)),
        *random_texts,
    ]


@pytest.mark.parametrize(
    ("name", "encoder"),
    [(BYTES, RankMerger), (BYTES, LibraryEncoder), (WORDS, LibraryEncoder)],
)
def test_piece_encoding_matches_full_text_encoding_under_cache_pressure(
    monkeypatch, name, encoder
):
    monkeypatch.setattr(pieces, "_SLOT_BITS", 8)
    monkeypatch.setattr(pieces, "_POOL_IDS", 30_000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    cache = PieceCache(tokenizer, encoder(tokenizer))
    texts = make_edge_case_texts(20_000)
    actual = []
    for start in range(0, len(texts), 500):
        ids, offsets = cache.encode(pa.array(texts).slice(start, 500))
        actual += [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(name, texts)


@pytest.mark.parametrize(
    ("name", "added"), [(BYTES, []), (WORDS, []), (WORDS, ["pra"])]
)
def test_bypassing_normalizer_preserves_token_ids(name, added):
    rng = random.Random(12)
    chars = [*map(chr, range(0x600))]
    words = [f"{char}a{char}" for char in chars] + generate_words(rng, 300)
    words += ["".join(rng.choices(chars, k=3)) for _ in range(3000)]
    words = [rng.choice(["", " ", "\n", "  "]) + word for word in words]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.add_tokens(added)
    ids, counts = LibraryEncoder(tokenizer)(words)
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [
        tokenizer.encode(word, add_special_tokens=False).ids for word in words
    ]


def test_counts_tokens_for_every_row(spark):
    texts = [
        *make_edge_case_texts(40),
        " ".join(generate_words(random.Random(8), 200_000)),
    ]
    doc_ids = [None, 1, 1, *range(3, len(texts))]
    result = count_tokens(
        make_df(spark, zip(doc_ids, texts)), get_tokenizer_path(BYTES)
    ).collect()
    byte_counts = [len((text or "").encode()) for text in texts]
    assert result == list(
        zip(doc_ids, byte_counts, map(len, reference_token_ids(BYTES, texts)))
    )


def test_count_tokens_rejects_normalizing_tokenizer(spark):
    with pytest.raises(ValueError, match="plain byte-level"):
        count_tokens(make_df(spark, []), get_tokenizer_path(WORDS))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 70_000]), max_size=60),
    st.integers(1, 40),
    st.data(),
)
def test_grammar_round_trips_any_range(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.int32)
    grammar = Grammar.from_fields(Grammar.compress(ids).to_fields())
    start, stop = (data.draw(st.integers(0, len(ids) + 3)) for _ in range(2))
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_compresses_repeated_sequence_with_many_distinct_ids():
    ids = np.tile(np.random.default_rng(9).permutation(70_000), 10)
    grammar = Grammar.from_fields(Grammar.compress(ids).to_fields())
    assert len(grammar.sequence) < 100
    assert (grammar.expand() == ids).all()


def test_token_files_round_trip_in_order_and_support_range_reads(spark, tmp_path):
    texts = [
        *make_edge_case_texts(200),
        " ".join(generate_words(random.Random(10), 200_000)),
    ]
    rows = list(enumerate(texts, -7))
    rows = [*rows[:50], rows[49], *rows[50:], (None, "last")]
    shuffled_df = make_df(spark, random.Random(11).sample(rows, len(rows)))
    dataset = write_tokens(
        shuffled_df, f"{tmp_path}/ids", get_tokenizer_path(WORDS), 2, shard_tokens=99
    )
    expected = [
        [*ids, 2] for ids in reference_token_ids(WORDS, [text for _, text in rows])
    ]
    stored_rows = dataset.documents().orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected))
    )
    token_bytes = b"".join(row.ids for row in stored_rows)
    for start, stop in [
        (0, 1),
        (4000, 9000),
        (300_000, 300_003),
        (5, 10**9),
        (10**9, 10**10),
    ]:
        parts = sorted(dataset.between(start, stop).collect())
        assert b"".join(part.ids for part in parts) == token_bytes[4 * start : 4 * stop]


def test_empty_input_yields_no_tokens_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    docs_df = make_df(spark, [])
    path = str(tmp_path / "ids")
    assert count_tokens(docs_df, get_tokenizer_path(BYTES)).collect() == []
    assert (
        write_tokens(docs_df, path, get_tokenizer_path(WORDS), 2).documents().collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, path, get_tokenizer_path(WORDS), 2)


def test_queries_match_reference_tokenizer_on_sample_data(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    counts = [(len(ids), len(ids) > 1024) for ids in reference_token_ids(BYTES, texts)]
    assert [
        row[2:] for row in sorted(queries.token_counts(spark, sample_dir).collect())
    ] == counts
    checksums = [
        zlib.crc32(np.array([*ids, 2], "<u4"))
        for ids in reference_token_ids(WORDS, texts)
    ]
    stored_rows = sorted(queries.token_shards(spark, sample_dir).collect())
    assert [row.ids_crc32 for row in stored_rows] == checksums
