"""Pack documents into training sequences so that similar documents share a context window.

Each document's token counts are hashed to a low-dimensional point. Sorting the points along a Hilbert curve keeps
nearby points adjacent. The documents are concatenated in that order, and the token stream is split into sequences.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.hilbert import hilbert_keys
from gaugecast.llm.rows import (
    limit_arrow_batch_size,
    deduplicate_by_id,
    sanitize_text,
    add_exclusive_prefix_sum,
)
from gaugecast.llm.tokenizing import TokenEncoder, default_tokenizer_path
from gaugecast.llm.words import (
    to_binary_array,
    to_bytes_and_offsets,
    offsets_to_segment_ids,
    mix64,
    chunk_by_bytes,
)
from gaugecast.scratch import materialize

_ID_BYTES = 4
_SLICE_BYTES = 4 << 20
_TOKENIZED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 1024,
    eos_id: int = 0,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize full texts with a `tokenizers` file, append `eos_id` to each, and return the packed segments.

    A segment holds `length` token ids from position `start` of a document with `doc_tokens` tokens, placed at `offset`
    in `sequence_id`. Its `ids` are little-endian uint32 values. Sequences are numbered from 0 and only the last can be
    short. The layout is independent of input partitioning, and Hilbert key ties are broken by `doc_id`.

    A null or empty text yields only `eos_id`. Rows with a null id are dropped, rows are deduplicated by id, other
    columns are ignored, and empty input produces no segments.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 16:
        raise ValueError(
            "sequences need a positive length, and the curve 1 to 16 dimensions"
        )
    limit_arrow_batch_size(docs_df.sparkSession)
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    id_type = TokenEncoder(tokenizer_json).id_type
    texts_df = deduplicate_by_id(
        docs_df.select(F.col("doc_id").cast("long"), sanitize_text().alias("text")),
        "doc_id",
    )
    tokenized_df = materialize(_tokenize(texts_df, tokenizer_json, dimensions))
    # Sort only keys and lengths. The token ids are shuffled once, in the join with their positions.
    lengths_df = tokenized_df.select("curve_key", "doc_id", "doc_tokens")
    positions_df = add_exclusive_prefix_sum(
        lengths_df, ["curve_key", "doc_id"], F.col("doc_tokens"), "position"
    )

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches, "ids"):
            ids, offsets = to_bytes_and_offsets(chunk["ids"])
            token_stream = np.insert(
                ids.view(id_type).astype("<u4"), offsets[1:] // id_type.itemsize, eos_id
            )
            yield _split_into_segments(chunk, token_stream, sequence_length)

    return tokenized_df.join(
        positions_df.select("doc_id", "position"), "doc_id"
    ).mapInArrow(build_segments, _SEGMENT_SCHEMA)


def assemble_sequences(
    segments_df: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate segments into rows of `sequence_id`, `length`, padded `ids`, and `doc_ids` with their `offsets`."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        segments_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.rpad(
                concatenated_ids,
                _ID_BYTES * sequence_length,
                F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for chunk in chunk_by_bytes(batch[column], _SLICE_BYTES):
            yield batch.slice(start, len(chunk))
            start += len(chunk)


def _tokenize(texts_df: DataFrame, tokenizer_json: str, dimensions: int) -> DataFrame:
    # Workers reuse broadcast values across tasks, so this list keeps one encoder, and its word cache, per worker.
    encoder_cache = texts_df.sparkSession.sparkContext.broadcast([])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encoder_cache.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder_cache.value.append(TokenEncoder(tokenizer_json))
        (encoder,) = encoder_cache.value
        hashes = mix64(
            np.arange(1, encoder.vocabulary_size * dimensions + 1, dtype=np.uint64)
        )
        projection = np.where(hashes & 1, np.float32(1), np.float32(-1)).reshape(
            -1, dimensions
        )
        for chunk in _split_batches(batches, "text"):
            ids, offsets = encoder.encode(chunk["text"])
            keys = _compute_hilbert_keys(ids, offsets, projection)
            columns = [
                chunk["doc_id"],
                keys,
                np.diff(offsets) + 1,
                to_binary_array(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "curve_key", "doc_tokens", "ids"])

    return texts_df.mapInArrow(tokenize_batches, _TOKENIZED_SCHEMA)


def _compute_hilbert_keys(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Return each document's Hilbert key.

    The square roots of its relative token frequencies form a unit vector, which is projected and mapped onto the grid
    with tanh.
    """
    points = np.zeros((len(offsets) - 1, projection.shape[1]))
    for point, document in zip(points, np.split(ids.astype(np.int32), offsets[1:-1])):
        tokens, counts = np.unique(document, return_counts=True)
        point[:] = np.sqrt(counts / max(len(document), 1)) @ projection.take(
            tokens, axis=0
        )
    bits = min(63 // projection.shape[1], 16)
    return hilbert_keys((1 + np.tanh(points)) / 2 * (2**bits - 1), bits)


def _split_into_segments(
    documents: pa.RecordBatch, token_stream: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries. `token_stream` holds their concatenated token ids."""
    doc_start = documents["position"].to_numpy()
    doc_length = documents["doc_tokens"].to_numpy()
    first_sequence_id = doc_start // sequence_length
    segment_offsets = np.concatenate(
        (
            [0],
            np.cumsum(
                (doc_start + doc_length - 1) // sequence_length - first_sequence_id + 1
            ),
        )
    )
    doc_idx = offsets_to_segment_ids(segment_offsets)
    sequence_id = (
        first_sequence_id[doc_idx] + np.arange(len(doc_idx)) - segment_offsets[doc_idx]
    )
    segment_start = np.maximum(doc_start[doc_idx], sequence_id * sequence_length)
    segment_length = (
        np.minimum(
            (doc_start + doc_length)[doc_idx], (sequence_id + 1) * sequence_length
        )
        - segment_start
    )
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_idx),
            "start": segment_start - doc_start[doc_idx],
            "length": segment_length,
            "doc_tokens": doc_length[doc_idx],
            "sequence_id": sequence_id,
            "offset": segment_start % sequence_length,
            "ids": to_binary_array(
                token_stream, np.concatenate(([0], np.cumsum(segment_length)))
            ),
        }
    )
