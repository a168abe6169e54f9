"""Tests that sequence packing round-trips token IDs exactly."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugecast.llm.packing import assemble_sequences, pack_documents
from gaugecast.llm.queries import segment_checksums
from gaugecast.llm.tokenizing import TokenEncoder, default_tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u0085\x1c.,!?'sé7<\0😀",
    " ",
    " ",
    "'ll",
    "word",
    "<|endoftext|>",
    "...",
    "日本",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = Path(default_tokenizer_path()).with_name(request.param)
    return TokenEncoder(path.read_text()), Tokenizer.from_file(str(path))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_packs_each_token_exactly_once_into_full_sequences(spark):
    texts = [
        None,
        "",
        generate_text(0, 30_000),
        "tie",
        "tie",
        *(generate_text(i, 37 * i) for i in range(1, 30)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, "tie", "no id"], [*range(len(texts)), 3, None])
    )
    segments_df = pack_documents(docs_df)
    tokens_by_doc = defaultdict(list)
    token_stream = []
    for segment in (
        segment_checksums(segments_df, "ids").orderBy("sequence_id", "offset").collect()
    ):
        token_ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert (segment.sequence_id, segment.offset) == divmod(len(token_stream), 1024)
        assert (segment.start, segment.length) == (
            len(tokens_by_doc[segment.doc_id]),
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(segment.ids)
        assert (
            segment.offset + segment.length == 1024
            or segment.start + segment.length == segment.doc_tokens
        )
        tokens_by_doc[segment.doc_id] += token_ids
        token_stream += token_ids
    reference_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert tokens_by_doc == dict(enumerate(expected))

    sequences = (
        assemble_sequences(segments_df, pad_id=9).orderBy("sequence_id").collect()
    )
    padded_ids = np.vstack([np.frombuffer(row.ids, "<u4") for row in sequences])
    assert padded_ids.shape[1] == 1024
    assert padded_ids.ravel().tolist() == token_stream + [9] * (
        -len(token_stream) % 1024
    )


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark, configure):
    topics = [
        "rain cloud storm wind snow ",
        "goal match team score league ",
        "bread flour yeast oven salt ",
    ]
    docs_df = documents(
        spark, [topics[i % 3] * 40 + generate_text(i, 1) for i in range(90)]
    )
    segments = pack_documents(docs_df).toArrow()
    ordered_doc_ids = segments.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    )["doc_id"].to_numpy()
    assert np.count_nonzero(np.diff(ordered_doc_ids % 3)) < 15
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(pack_documents(docs_df.repartition(5)), segments)


def test_empty_table(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).collect() == []
