"""Detect license texts and notices in documents.

Each template's word trigrams are winnowed to fingerprints (Schleimer, Wilkerson and Aiken, 2003) and stored in an
inverted index. Every document trigram is looked up in the index, and enough hits at nearby offsets form a candidate.
A banded local alignment around the candidate's offset then gives the template coverage and the matched span.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gaugecast.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from gaugecast.llm.rows import limit_arrow_batch_size, sanitize_text
from gaugecast.llm.words import (
    ASCII_ALPHANUMERIC,
    TokenizedTexts,
    to_bytes_and_offsets,
    chunk_by_bytes,
    split_words,
)

# Any NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1 consecutive words of a template contain at least one of its fingerprints.
NGRAM_SIZE = 3
WINNOW_WINDOW_SIZE = 2
_MIN_FINGERPRINT_OVERLAP = 0.15
_MAX_BAND = 64
_FILTER_MASK = (1 << 20) - 1
# Alignment scoring: the reward for a matching word, and the penalty for a substitution, insertion or deletion.
_REWARD, _PENALTY = 2, 1
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class LicenseMatch(NamedTuple):
    """A template match spanning word positions `first` to `last`, inclusive. Better matches compare greater."""

    score: int
    coverage: float
    license: str
    first: int
    last: int


@dataclass(frozen=True)
class _CompiledTemplate:
    license: str
    words: np.ndarray
    key_phrases: list[bytes]
    fingerprints: int

    @property
    def band(self) -> int:
        return min(len(self.words) // 2, _MAX_BAND)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add or replace the `licenses` column, which lists the matches in each document's full text by position.

    Each match has a `license`, a `coverage` (the fraction of template words matched in order), and zero-based `start`
    (inclusive) and `end` (exclusive) offsets in code points. Matching is case-insensitive and uses only ASCII letters
    and digits, so line breaks and comment markers are ignored. Overlaps are resolved by alignment score, then coverage.

    A match must contain its template's key phrases and reach `min_coverage`. The default templates include each grant
    and its conditions as a separate template, so a license is also detected without its warranty disclaimer.

    Null or empty text has no matches. Rows are scanned independently, duplicates included, and other columns are kept.
    """
    limit_arrow_batch_size(docs.sparkSession)
    index = LicenseIndex(templates, min_coverage)

    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def match_licenses(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                matches
                for chunk in chunk_by_bytes(texts)
                for matches in index.scan(chunk)
            ],
            _MATCHES_TYPE,
        )

    return docs.withColumn("licenses", match_licenses(sanitize_text()))


class LicenseIndex:
    """Compiled templates and an inverted index from each fingerprint to its (template, position) postings."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._min_coverage = min_coverage
        self._patterns: list[_CompiledTemplate] = []
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._maybe_indexed = np.zeros(_FILTER_MASK + 1, bool)
        for template_idx, (name, text) in enumerate(templates):
            words = _tokenize_words(pa.array([text]))
            if len(words.hashes) < NGRAM_SIZE:
                raise ValueError(
                    f"a template of {name} has fewer than {NGRAM_SIZE} words"
                )
            ngrams = words.shingles(NGRAM_SIZE)[0]
            fingerprint_positions = winnow(ngrams, WINNOW_WINDOW_SIZE)
            for position in fingerprint_positions.tolist():
                self._postings.setdefault(int(ngrams[position]), []).append(
                    (template_idx, position)
                )
            self._maybe_indexed[ngrams[fingerprint_positions] & _FILTER_MASK] = True
            key_phrases = [
                _tokenize_words(pa.array([phrase])).hashes.tobytes()
                for phrase in re.findall(r"{([^}]*)}", text)
            ]
            self._patterns.append(
                _CompiledTemplate(
                    name, words.hashes, key_phrases, len(fingerprint_positions)
                )
            )

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the matches in each text as (license, coverage, start, end) tuples."""
        words = _tokenize_words(texts)
        ngrams = words.ngrams(NGRAM_SIZE)
        filter_hits = np.flatnonzero(self._maybe_indexed[ngrams & _FILTER_MASK])
        text_indices = np.searchsorted(words.bounds, filter_hits, "right") - 1
        votes: dict[int, dict[int, Counter]] = defaultdict(lambda: defaultdict(Counter))
        text_positions = filter_hits - words.bounds[text_indices]
        for text_idx, text_pos, ngram in zip(
            text_indices.tolist(), text_positions.tolist(), ngrams[filter_hits].tolist()
        ):
            for template_idx, template_pos in self._postings.get(ngram, ()):
                votes[text_idx][template_idx][text_pos - template_pos] += 1

        data, offsets = to_bytes_and_offsets(texts)
        results = [[] for _ in range(len(texts))]
        for text_idx, votes_by_template in votes.items():
            word_slice = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
            matches = [
                match
                for template_idx, votes_by_offset in votes_by_template.items()
                for match in self._matches(
                    self._patterns[template_idx],
                    words.hashes[word_slice],
                    votes_by_offset,
                )
            ]
            char_starts = (
                np.flatnonzero(
                    data[offsets[text_idx] : offsets[text_idx + 1]] & 0xC0 != 0x80
                )
                + offsets[text_idx]
            )
            for match in _remove_overlaps(matches):
                span = np.searchsorted(
                    char_starts,
                    [
                        words.starts[word_slice][match.first],
                        words.ends[word_slice][match.last],
                    ],
                )
                results[text_idx].append(
                    (match.license, match.coverage, *span.tolist())
                )
        return results

    def _matches(
        self, template: _CompiledTemplate, word_hashes: np.ndarray, votes: Counter
    ) -> Iterator[LicenseMatch]:
        """Yield matches by aligning the template once per cluster of nearby offsets with enough fingerprint votes."""
        for offset, _ in votes.most_common():
            if offset not in votes:
                continue
            support = sum(
                votes.pop(nearby, 0)
                for nearby in range(offset - template.band, offset + template.band + 1)
            )
            search_window = word_hashes[
                max(offset - template.band, 0) : offset
                + len(template.words)
                + template.band
            ]
            if (
                support < _MIN_FINGERPRINT_OVERLAP * template.fingerprints
                or not _has_key_phrases(template, search_window)
            ):
                continue
            score, matched = banded_local_align(
                template.words, word_hashes, offset, template.band
            )
            coverage = len(matched) / len(template.words)
            span = (
                word_hashes[matched[0] : matched[-1] + 1]
                if matched
                else word_hashes[:0]
            )
            if (
                matched
                and coverage >= self._min_coverage
                and _has_key_phrases(template, span)
            ):
                yield LicenseMatch(
                    score, coverage, template.license, matched[0], matched[-1]
                )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def banded_local_align(
    template: np.ndarray, text: np.ndarray, offset: int, band: int
) -> tuple[int, list[int]]:
    """Return the score of the best local alignment and the text positions of its matching words.

    Template word `i` can only align with text words within `band` of `offset + i`. The score matrix has one row per
    template word and one column per diagonal, so a match or substitution stays in the same column.
    """
    columns = np.arange(2 * band + 1)
    text_positions = np.arange(len(template))[:, None] + columns + (offset - band)
    is_match = (
        (text_positions >= 0)
        & (text_positions < len(text))
        & (text.take(text_positions, mode="clip") == template[:, None])
    )
    pair_scores = np.where(is_match, _REWARD, -_PENALTY)
    gap_costs = columns * _PENALTY
    scores = np.zeros((len(template) + 1, len(columns) + 1), np.int64)
    for row, row_pair_scores in enumerate(pair_scores):
        from_prev_row = np.maximum(
            np.maximum(scores[row, :-1] + row_pair_scores, scores[row, 1:] - _PENALTY),
            0,
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(from_prev_row + gap_costs) - gap_costs
        )

    row, column = divmod(int(scores.argmax()), scores.shape[1])
    best_score, matched = int(scores[row, column]), []
    while scores[row, column]:
        if (
            scores[row, column]
            == scores[row - 1, column] + pair_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                matched.append(int(text_positions[row, column]))
        elif scores[row, column] == scores[row - 1, column + 1] - _PENALTY:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return best_score, matched[::-1]


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), ASCII_ALPHANUMERIC)


def _has_key_phrases(template: _CompiledTemplate, word_hashes: np.ndarray) -> bool:
    return all(phrase in word_hashes.tobytes() for phrase in template.key_phrases)


def _remove_overlaps(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    selected, covered_positions = [], set()
    for match in sorted(matches, reverse=True):
        if covered_positions.isdisjoint(span := range(match.first, match.last + 1)):
            covered_positions.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
