"""Test packing against full-text tokenization and a brute-force best-fit search."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barograph.llm import jobs, tokenizing
from barograph.llm.packing import (
    OpenWindows,
    assemble_sequences,
    tokenise_and_chunk,
    pack_chunks,
)
from barograph.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(jobs.TOKENIZER_FILE)


def tokenize_full_texts(definition, texts):
    tokenizer = Tokenizer.from_str(definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def compute_expected_chunks(definition, rows, window):
    for (doc_id, _), ids in zip(
        rows, tokenize_full_texts(definition, [text for _, text in rows])
    ):
        ids = np.array([*ids, 2], "<u4")
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            yield doc_id, start, len(chunk), chunk.tobytes(), len(ids)


def get_sequence_lengths(packed_df, window):
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == lengths[sequence_id] and offset + length <= window
        lengths[sequence_id] += length
    return list(lengths.values())


@given(
    st.sampled_from([1, 7, 8, 20]).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_place_selects_best_fit_window(case):
    capacity, lengths = case
    windows = OpenWindows(capacity)
    used = defaultdict(int)
    for length in lengths:
        expected_offset = max(
            (size for size in used.values() if size + length <= capacity), default=0
        )
        window_id, offset = windows.place(length)
        assert offset == used[window_id] == expected_offset
        used[window_id] += length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_WORDS_REMEMBERED", 50)
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0\u2003\u0301\u030c'sSdJÉΣ7.,!😀",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "Word",
        "ab",
    ]
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(fragments, size)) for size in rng.integers(0, 12, 3000)]
    texts += [
        f"{char} x{char} {char}x Ab{char}{char}." for char in map(chr, range(0x250))
    ]
    encode = Encoder(read_tokenizer(name))
    actual = [
        ids.tolist()
        for start in range(0, len(texts), 20)
        for ids in encode(pa.array(texts[start : start + 20]))
    ]
    assert actual == tokenize_full_texts(read_tokenizer(name), texts)


def test_job_packs_every_token_once_with_little_padding(
    spark, sample_dir, sample_rows, definition
):
    chunks = compute_expected_chunks(
        definition, sample_rows("documents", "doc_id", "text"), 4096
    )
    packed_df = jobs.packed_sequences(spark, sample_dir)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*c[:3], zlib.crc32(c[3]), c[4]) for c in chunks],
    )
    lengths = get_sequence_lengths(packed_df, 4096)
    assert sum(lengths) > 0.99 * 4096 * len(lengths)


def test_edge_case_and_long_documents_round_trip_through_sequences(
    documents, definition
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 15),
        (2, "a " * 16),
        (3, generate_text("long", 3000)),
        *((n, generate_text(n, 3)) for n in range(60)),
    ]
    packed_df = pack_chunks(
        tokenise_and_chunk(documents(rows), definition, window=16),
        window=16,
        shard_pieces=100,
    )
    expected = list(compute_expected_chunks(definition, rows, 16))
    assert_same_rows(
        packed_df.select("doc_id", "start", "length", "ids", "doc_tokens"), expected
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, window=16, pad_id=9).collect()
    }
    assert sorted(row.n_tokens for row in sequences.values()) == sorted(
        get_sequence_lengths(packed_df, 16)
    )
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in sequence.offsets and sequence.ids[
            4 * chunk.offset :
        ].startswith(chunk.ids)
    for row in sequences.values():
        n_padding = 0 if math.log2(row.n_tokens).is_integer() else 16 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * n_padding


def test_packing_distributes_duplicate_rows_and_handles_empty_input(
    documents, definition
):
    packed_df = pack_chunks(
        tokenise_and_chunk(documents([(None, "same")] * 600), definition),
        shard_pieces=50,
    )
    chunk_counts = Counter(
        sequence_id for (sequence_id,) in collect_rows(packed_df.select("sequence_id"))
    )
    assert chunk_counts.total() == 600 and max(chunk_counts.values()) < 100
    assert pack_chunks(tokenise_and_chunk(documents([]), definition)).isEmpty()
