"""Check the vectorized text helpers against per-text reference implementations."""

from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from millrace.llm.text import Words, slice_batches
from millrace.llm.tokenizer import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode,
    random_text,
    tokenizer_file,
    words_of,
)

FRAGMENTS = [
    *" \n\t\r.,'ab1é漢😀  \x1c",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
    "abcdefgh",
    "\0",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


def to_sliced_array(texts):
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


@cache
def encoder(name):
    return Encoder(Path(tokenizer_file(name)).read_text())


@given(TEXTS)
@example(EDGE_CASE_TEXTS)
@settings(deadline=None)
def test_words_and_lines_match_python_split(texts):
    words = Words(to_sliced_array(texts))

    def decode_span(start, end):
        return words.data[start:end].tobytes().decode()

    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert list(map(decode_span, words.starts, words.ends)) == [
        word for text in texts for word in words_of(text)
    ]
    lines = [
        (row, n, line)
        for row, text in enumerate(texts)
        for n, line in enumerate((text or "").split("\n"))
    ]
    for trimmed in (False, True):
        expected = [
            (row, n, line.strip(" \t\r\v\f" * trimmed))
            for row, n, line in lines
            if words_of(line)
        ]
        assert [
            (row, n, decode_span(start, end))
            for row, n, start, end in zip(*words.lines(trimmed))
        ] == expected


@given(TEXTS, st.integers(1, 4))
@example(["a b", "b a", "a", "a\0", "abcdefgh12345678", "12345678abcdefgh", "a b"], 3)
@settings(deadline=None)
def test_window_hashes_match_iff_words_match(texts, width):
    hashes, counts = Words(to_sliced_array(texts)).windows(width)
    ngrams_per_text = [
        [tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))]
        for w in map(words_of, texts)
    ]
    assert counts.tolist() == list(map(len, ngrams_per_text))
    ngrams = sum(ngrams_per_text, [])
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_slice_batches_limits_size_without_splitting_texts():
    texts = [None, *("x" * size for size in (3000, 3000, 50_000, 1, 0, 9000))]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 4096)
    ]
    assert sum(batches, []) == texts and len(batches) > 2
    assert all(sum(len(text or "") for text in batch[:-1]) <= 4096 for batch in batches)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS)
@example(texts=[None])
@settings(deadline=None, max_examples=300)
def test_encoder_ids_and_offsets_match_reference_tokenizer(name, texts):
    expected = [encode(text, name) for text in texts]
    ids, counts = encoder(name).ids(to_sliced_array(texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum((encoding.ids for encoding in expected), []),
        list(map(len, expected)),
    )

    text_starts = accumulate((len(text or "") for text in texts), initial=0)
    offsets = [
        (start + shift, end + shift)
        for encoding, shift in zip(expected, text_starts)
        for start, end in encoding.offsets
    ]
    spans = encoder(name).spans(to_sliced_array(texts))
    assert list(zip(spans.starts.tolist(), spans.ends.tolist())) == offsets


def test_encoder_evicts_cached_pieces_to_bound_memory(monkeypatch):
    monkeypatch.setattr("millrace.llm.tokenizer.REMEMBERED_BYTES", 500)
    for text in (random_text(seed % 4, 30) for seed in range(10)):
        assert (
            encoder("byte_bpe_50k.json").ids(pa.array([text]))[0].tolist()
            == encode(text).ids
        )
    assert encoder("byte_bpe_50k.json")._pieces.nbytes < 1000
