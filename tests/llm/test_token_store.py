"""Round-trip tests for the token store, covering full scans and single-token lookups."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import random_text, with_conflicting_columns
from tests.support import make_df, collect_sorted
from tillbook.llm import dac, token_store
from tillbook.llm.tokenizing import WordEncoder


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_page(ids: np.ndarray, read_sizes: list[int]) -> dac.Page:
    encoded = dac.encode_page(np.array([7]), ids, np.array([0, len(ids)]))

    def read(size: int, offset: int) -> bytes:
        read_sizes.append(size)
        return encoded[offset : offset + size]

    return dac.Page(read)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9), min_size=1),
    st.integers(1, 300),
)
def test_page_round_trips_arbitrary_ids(values, repeats):
    ids = np.tile(np.array(values, np.uint32), repeats)
    page = make_page(ids, [])
    start = len(ids) * 2 // 3
    assert page.ids(0, len(ids)).tolist() == ids.tolist()
    assert page.ids(start, len(ids) - start).tolist() == ids[start:].tolist()


def test_token_lookup_reads_few_bytes_and_small_ids_compress_well():
    ids = np.random.default_rng(1).zipf(1.3, 500_000).clip(0, 50_000).astype(np.uint32)
    read_sizes = []
    page = make_page(ids, read_sizes)
    for position in (
        0,
        1023,
        1024,
        499_999,
        *np.flatnonzero(ids == 50_000)[-20:].tolist(),
    ):
        read_sizes.clear()
        assert page.ids(position, 1)[0] == ids[position] and sum(read_sizes) < 700
    assert len(dac.find_optimal_widths(ids)) > 2
    assert len(dac.encode_page(np.array([7]), ids, np.array([0, len(ids)]))) < len(ids)


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr("tillbook.llm.tokenizing.REMEMBERED_BYTES", 2000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    encoder = WordEncoder(tokenizer.to_str())
    edge_cases = [
        " ",
        "\n",
        "\x1c",
        "\x85",
        " ",
        "́",
        "e",
        "'s",
        "Σ",
        "1",
        "<|endoftext|>",
    ]
    text_strategy = st.lists(st.sampled_from(edge_cases) | st.text(max_size=3)).map(
        "".join
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(text_strategy, min_size=1))
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected

    assert_encodings_match()


@pytest.mark.parametrize("by_word", [True, False])
def test_store_matches_concatenated_token_stream(
    spark, as_if_large, monkeypatch, tmp_path, by_word
):
    tokenizer_name = "word_bpe_49k.json" if by_word else "byte_bpe_50k.json"
    monkeypatch.setattr(token_store, "PAGE_BYTES", 1000)
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, rng.randrange(40)))
        for doc_id in rng.sample(range(-50, 900), 80)
    ]
    rows += [
        rows[0],
        (1000, None),
        (1001, ""),
        (1002, random_text(rng, 30_000)),
        (1003, "Ж 🦊\n\n"),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    stream, expected = [], []
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids

    docs = with_conflicting_columns(
        make_df(spark, [*rows, (None, "no id")], "doc_id long, text string")
    )
    store_path = str(tmp_path / "100% odd name")
    token_store.write_tokens(
        docs, store_path, get_tokenizer_path(tokenizer_name), 2, by_word=by_word
    )
    assert collect_sorted(token_store.read_documents(spark, store_path)) == expected

    valid_positions = sorted(
        {0, len(stream) - 1, *rng.sample(range(len(stream)), 300), *range(500)}
    )
    positions_df = make_df(
        spark, list(zip([*valid_positions, 0, -1, len(stream), None])), "position long"
    )
    assert collect_sorted(token_store.lookup_tokens(positions_df, store_path)) == [
        (n, stream[n]) for n in valid_positions
    ]
    with pytest.raises(FileExistsError):
        token_store.write_tokens(
            docs, store_path, get_tokenizer_path(tokenizer_name), 2
        )


def test_word_encoder_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="whole texts"):
        WordEncoder(
            Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).to_str()
        )
