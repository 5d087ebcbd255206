"""Test sequence packing with an exact token round trip and against brute-force subset sums."""

import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from duesbook.llm import queries
from duesbook.llm.bin_slack import Piece, PiecePool
from duesbook.llm.packing import DEFAULT_TOKENIZER, pack_sequences
from tests.llm.support import (
    make_documents,
    read_input_rows,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.rows import physical_plan


@cache
def tokenizer(name):
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


def encode_with_eos(text, name=DEFAULT_TOKENIZER):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def assert_manifest_covers(pieces, texts):
    """Assert that each token is in exactly one piece and sequences are contiguous. Return the padding ratio."""
    pieces_by_doc = {
        key: list(group)
        for key, group in groupby(sorted(pieces), lambda piece: piece.doc_id)
    }
    assert pieces_by_doc.keys() == texts.keys()
    for doc_id, group in pieces_by_doc.items():
        ids = np.array(encode_with_eos(texts[doc_id]), "<u4")
        assert [*[piece.start for piece in group], len(ids)] == list(
            accumulate([p.length for p in group], initial=0)
        )
        assert all(
            (p.ids_crc32, p.doc_tokens)
            == (zlib.crc32(ids[p.start :][: p.length]), len(ids))
            for p in group
        )
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= 2048
    return (
        sum(2048 - length for length in lengths.values() if length.bit_count() > 1)
        / lengths.total()
    )


@pytest.mark.parametrize(
    ("name", "capacity"), [(DEFAULT_TOKENIZER, 128), ("byte_bpe_50k.json", 100)]
)
def test_sequences_contain_each_token_exactly_once(spark, name, capacity):
    rows = (
        [(n, generate_text(n, n % 70)) for n in range(300)]
        + [(300, "It's  ÉTÉ,\x1c é ́\x0b12!")]
        + edge_case_rows()
    )
    docs = with_colliding_columns(make_documents(spark, rows)).repartition(3)
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    sequences = pack_sequences(
        docs, path, capacity, max_slack=2, pool_tokens=3000
    ).collect()
    packed_tokens = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert sum(piece.length for piece in sequence.pieces) == len(ids) <= capacity
        assert sequence.padding <= 2 and (
            len(ids) + sequence.padding == capacity or len(ids).bit_count() == 1
        )
        for p in sequence.pieces:
            packed_tokens.update(
                (p.doc_id, p.doc_tokens, p.start + i, ids[p.offset + i])
                for i in range(p.length)
            )
    encoded = [(doc_id, encode_with_eos(text, name)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_take_window_minimizes_slack():
    rng = random.Random(0)
    for _ in range(300):
        pool = PiecePool()
        remaining = [
            rng.randint(rng.choice([1, 12]), 39) for _ in range(rng.randint(1, 14))
        ]
        for length in remaining:
            pool.add(Piece(0, length, 0, bytes(4 * length)))
        while remaining:
            subset_sums = {0}
            for length in remaining:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 40
                }
            window = pool.take_window(40, max_slack=40)
            assert sum(piece.length for piece in window) == max(subset_sums)
            for piece in window:
                remaining.remove(piece.length)


def test_take_window_splits_pieces_to_avoid_excess_padding():
    pool = PiecePool()
    for doc_id in range(10):
        pool.add(Piece(doc_id, 60, 0, bytes(240)))
    assert [
        sum(piece.length for piece in pool.take_window(100, max_slack=4))
        for _ in range(6)
    ] == [100] * 6


def test_packed_pieces_on_sample_documents(spark, folders):
    manifest = queries.packed_pieces(spark, folders["medium"])
    pieces = manifest.collect()
    texts = dict(read_input_rows(folders["medium"], "documents", "doc_id", "text"))
    assert assert_manifest_covers(pieces, texts) < 0.001
    assert len(
        {p.doc_id for p in pieces if p.length < p.doc_tokens <= 2048}
    ) < 0.03 * len(texts)
    assert "Exchange" not in physical_plan(manifest)
