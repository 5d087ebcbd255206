"""Tokenise documents and pack them into training sequences using minimum bin slack bin packing.

Each document is split into as many full windows as possible. The remainder is buffered in a per-task pool, from which
windows are filled by subset-sum search. A pool of a few thousand pieces nearly always contains an exact fit, so a
larger one would not help. Each partition is therefore tokenised and packed locally, in one pass and in bounded memory:
there is no shuffle, a mixed corpus keeps its order to within one pool, and a failed task can simply be retried.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duesbook.llm.batches import apply_batch_defaults
from duesbook.llm.bin_slack import ID_BYTES, Piece, PiecePool
from duesbook.llm.expressions import text_or_empty
from duesbook.llm.tokens import BatchEncoder

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_SEQUENCES_PER_BATCH = 512


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 1,
    max_slack: int = 8,
    pool_tokens: int = 2**23,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence, with ``sequence_id``, ``token_ids``, ``pieces`` and ``padding``. Each document is
    terminated with ``eos_token_id``, and every token belongs to exactly one piece. ``token_ids`` encodes the sequence
    as little-endian unsigned 32-bit integers. ``pieces`` are structs of ``doc_id``, ``doc_tokens``, ``start`` in the
    document, ``length`` and ``offset`` in the sequence. Sequence ids are unique but not consecutive.

    A sequence needs padding to ``capacity`` unless its length is a power of two. A document that fits in one window is
    split only if the best fit would leave more than ``max_slack`` tokens unused, or at the end of a partition, where
    the remaining tokens go into power-of-two windows. ``pool_tokens`` limits the tokens buffered per task. The
    tokenizer is a local JSON file, by default ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory.

    Null or empty text produces only ``eos_token_id``, and long text is not truncated. Rows with null or duplicate ids
    are treated as separate documents. Other columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    apply_batch_defaults(docs.sparkSession)
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    piece_ddl = f"doc_id {texts.dtypes[0][1]}, doc_tokens long, start long, length long, offset long"
    schema = StructType.fromDDL(
        f"token_ids binary, pieces array<struct<{piece_ddl}>>, padding long"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(batches, BatchEncoder(tokenizer_json), capacity, eos_token_id)
        sequences = (
            _build_sequence(window, capacity)
            for window in _pack_windows(pieces, capacity, max_slack, pool_tokens)
        )
        while rows := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return texts.mapInArrow(pack_partition, schema).select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, with its ``token_ids`` slice and CRC-32 checksum."""
    byte_offset, byte_length = (
        (ID_BYTES * F.col(name)).cast("int") for name in ("offset", "length")
    )
    return (
        sequences.select("sequence_id", "token_ids", F.inline("pieces"))
        .withColumn("token_ids", F.substring("token_ids", byte_offset + 1, byte_length))
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "token_ids",
        )
    )


def _pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: BatchEncoder,
    capacity: int,
    eos_token_id: int,
) -> Iterator[Piece]:
    eos = np.array([eos_token_id], "<u4")
    for batch in batches:
        encoded = encoder.encode(batch["text"])
        ids_per_doc = np.split(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
        )
        for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), ids_per_doc):
            token_ids = np.concatenate([text_ids, eos], dtype="<u4")
            for start in range(0, len(token_ids), capacity):
                yield Piece(
                    doc_id,
                    len(token_ids),
                    start,
                    token_ids[start : start + capacity].tobytes(),
                )


def _pack_windows(
    pieces: Iterable[Piece], capacity: int, max_slack: int, pool_tokens: int
) -> Iterator[list[Piece]]:
    pool = PiecePool()
    for piece in pieces:
        if piece.length == capacity:
            yield [piece]
        else:
            pool.add(piece)
        if pool.tokens >= pool_tokens:
            # Don't drain the pool: the last pieces offer few combinations, so keep them until more arrive.
            while pool.tokens >= max(capacity, pool_tokens // 16):
                yield pool.take_window(capacity, max_slack)
    while pool.tokens >= max(1, capacity - max_slack):
        yield pool.take_window(capacity, max_slack)
    while pool.tokens:
        yield pool.take_window(1 << (pool.tokens.bit_length() - 1), max_slack=0)


def _build_sequence(window: list[Piece], capacity: int) -> dict:
    *offsets, length = accumulate((piece.length for piece in window), initial=0)
    return {
        "token_ids": b"".join(piece.ids for piece in window),
        "pieces": [
            (p.doc_id, p.doc_tokens, p.start, p.length, offset)
            for p, offset in zip(window, offsets)
        ],
        "padding": 0 if length.bit_count() == 1 else capacity - length,
    }
