"""Derive word counts and coarse topic labels for corpora that lack them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm.rows import limit_arrow_batch_size, sanitize_text
from gaugecast.llm.words import offsets_to_segment_ids, chunk_by_bytes, split_words

_CONTENT_WORD_BYTES = 7


def length_and_topic(spark: SparkSession, num_topics: int = 8) -> Column:
    """Return a struct with the word count (`n_tokens`) and `topic` of the `text` column.

    Long words are hashed into `num_topics` buckets, and the topic is the most frequent bucket, so texts with the same
    vocabulary are grouped together. Ties go to the lowest bucket. The topic is null if the text is null or has no
    long words.
    """

    def profile_chunk(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        is_content_word = words.ends - words.starts >= _CONTENT_WORD_BYTES
        flat_indices = offsets_to_segment_ids(words.bounds)[
            is_content_word
        ] * num_topics + (words.hashes[is_content_word] % num_topics).astype(np.int64)
        counts = np.bincount(flat_indices, minlength=len(texts) * num_topics).reshape(
            -1, num_topics
        )
        topic = pa.array(
            counts.argmax(axis=1).astype(np.int32), mask=~counts.any(axis=1)
        )
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(words.bounds)), topic], ["n_tokens", "topic"]
        )

    @F.arrow_udf("n_tokens long, topic int")
    def profile(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [profile_chunk(chunk) for chunk in chunk_by_bytes(texts)]
        )

    limit_arrow_batch_size(spark)
    return profile(sanitize_text())
