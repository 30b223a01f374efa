import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from millrace.llm.hilbert import hilbert_keys
from millrace.llm.packing import assemble_sequences, pack_by_hilbert_order
from millrace.llm.queries import curve_packed_pieces
from millrace.session import session_settings
from tests.llm.corpus import (
    documents,
    encode,
    make_documents,
    edge_case_documents,
    random_text,
)


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packing_is_contiguous_lossless_and_deterministic(spark):
    rows = (
        make_documents([random_text(n % 40, n % 40) for n in range(400)])
        + edge_case_documents()
    )
    pieces = collect_sorted_pieces(
        pack_by_hilbert_order(documents(spark, rows), sequence_length=100)
    )

    end_offsets = itertools.accumulate(piece.length for piece in pieces)
    assert [
        piece.sequence_id * 100 + piece.offset + piece.length for piece in pieces
    ] == list(end_offsets)
    assert all(0 < piece.length <= 100 - piece.offset for piece in pieces)
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )

    unpacked = Counter()
    for (_, doc_id, doc_tokens), doc_pieces in itertools.groupby(
        pieces, lambda p: (p.doc_position, p.doc_id, p.doc_tokens)
    ):
        token_ids = []
        for piece in doc_pieces:
            assert piece.start == len(token_ids)
            token_ids += unpack_token_ids(piece.ids)
        assert len(token_ids) == doc_tokens
        unpacked[doc_id, *token_ids] += 1
    assert unpacked == Counter(
        (row["doc_id"], *encode(row["text"]).ids, 1) for row in rows
    )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_pieces(
                pack_by_hilbert_order(
                    documents(spark, rows[::-1]).repartition(5), sequence_length=100
                )
            )
            == pieces
        )


def test_packing_clusters_documents_by_topic(spark):
    rng = random.Random(1)
    topic_vocabularies = [
        random_text(f"topic {topic_id}", 30).split() for topic_id in range(6)
    ]
    texts = [
        " ".join(rng.choices(topic_vocabularies[doc_id % 6], k=300))
        for doc_id in range(240)
    ]
    topic_order = [
        piece.doc_id % 6
        for piece in collect_sorted_pieces(
            pack_by_hilbert_order(documents(spark, make_documents(texts)))
        )
    ]
    assert sum(a != b for a, b in itertools.pairwise(topic_order)) < 40


@pytest.mark.parametrize(("n_tokens", "padded"), [(19, 16), (20, 4)])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, n_tokens, padded):
    pieces_df = pack_by_hilbert_order(
        documents(spark, make_documents([""] * n_tokens)),
        sequence_length=16,
        end_id=70_000,
    )
    full_sequence, last_sequence = (
        assemble_sequences(pieces_df, sequence_length=16, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert (unpack_token_ids(full_sequence.ids), full_sequence.offsets) == (
        [70_000] * 16,
        list(range(16)),
    )
    assert unpack_token_ids(last_sequence.ids) == [70_000] * last_sequence.n_tokens + [
        9
    ] * (padded - last_sequence.n_tokens)
    assert sorted(full_sequence.doc_ids + last_sequence.doc_ids) == list(
        range(n_tokens)
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(pack_by_hilbert_order(documents(spark, []))).collect() == []
    )


def test_piece_checksums_match_token_ids_on_sample_corpus(spark, sample_tables):
    rows = (
        spark.read.parquet(f"{sample_tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    token_ids_by_doc = {
        doc_id: np.array([*encode(text).ids, 1], "<u4") for doc_id, text in rows
    }
    pieces = curve_packed_pieces(spark, sample_tables).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert all(
        p.ids_crc32
        == zlib.crc32(
            token_ids_by_doc[p.doc_id][p.start : p.start + p.length].tobytes()
        )
        for p in pieces
    )
