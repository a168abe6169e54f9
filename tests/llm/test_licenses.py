"""Tests for license scanning. The notices below are synthetic, and some are deliberately corrupted."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugecast.llm.license_templates import DEFAULT_TEMPLATES
from gaugecast.llm.licenses import (
    LicenseIndex,
    banded_local_align,
    scan_licenses,
    winnow,
)
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

LICENSE_INDEX = LicenseIndex(DEFAULT_TEMPLATES, 0.7)
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def scan(text):
    return LICENSE_INDEX.scan(pa.array([text]))[0]


def render_template(template):
    return template.text.replace("{", "").replace("}", "")


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_wide_band_alignment_matches_full_smith_waterman_score(template, text):
    score_matrix = np.zeros((len(template) + 1, len(text) + 1), int)
    for row, template_token in enumerate(template):
        for column, text_token in enumerate(text):
            diagonal_score = score_matrix[row, column] + (
                2 if template_token == text_token else -1
            )
            score_matrix[row + 1, column + 1] = max(
                0,
                diagonal_score,
                score_matrix[row, column + 1] - 1,
                score_matrix[row + 1, column] - 1,
            )
    score, matches = banded_local_align(np.array(template), np.array(text), 0, 12)
    assert score == score_matrix.max() <= 2 * len(matches)
    assert matches == sorted(set(matches))


def test_winnow_selects_minimum_of_each_window():
    assert winnow(np.array([7, 3, 9, 8, 5, 6, 1]), 3).tolist() == [1, 4, 6]


def test_each_template_matches_only_its_own_license():
    for template in DEFAULT_TEMPLATES:
        matches = scan(
            f"{generate_text(1, 30)}\n{render_template(template)}\n{generate_text(2, 30)}"
        )
        assert [match[:2] for match in matches] == [
            (template.license, 1.0)
        ], template.text


def test_edited_license_in_comments_has_partial_coverage_and_full_span():
    original_words = render_template(
        next(template for template in DEFAULT_TEMPLATES if template.license == "MIT")
    ).split()
    edited_license = "\n# ".join(
        original_words[:40]
        + ["and", "its", "heirs"]
        + original_words[40:70]
        + original_words[82:]
    ).upper()
    text = f"é😀 intro\n{edited_license} outro"
    [(name, coverage, start, end)] = scan(text)
    assert name == "MIT"
    assert coverage == pytest.approx(0.93, abs=0.01)
    assert text[start:end] == edited_license.removesuffix(".")
    assert scan(" ".join(original_words[:60])) == []


@pytest.mark.parametrize(
    "name, disclaimer",
    [
        ("MIT", "THE SOFTWARE"),
        ("ISC", "THE SOFTWARE"),
        ("BSD-2-Clause", "THIS SOFTWARE"),
        ("BSD-3-Clause", "THIS SOFTWARE"),
        ("Apache-2.0", "Unless required"),
        *(
            (name, "This program is distributed")
            for name in ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0")
        ),
    ],
)
def test_detects_grant_and_conditions_without_disclaimer(name, disclaimer):
    full_license = max(
        (
            render_template(template)
            for template in DEFAULT_TEMPLATES
            if template.license == name
        ),
        key=len,
    )
    grant = full_license[: full_license.index(disclaimer)].rstrip(". \n")
    text = f"{generate_text(1, 30)}\n{grant}.\n{generate_text(2, 200)}"
    assert [
        (license_id, coverage, text[start:end])
        for license_id, coverage, start, end in scan(text)
    ] == [(name, 1.0, grant)]
    assert [match[:2] for match in scan(f"{grant}. {full_license} {grant}")] == [
        (name, 1.0)
    ] * 3


def test_rejects_near_misses_and_matches_all_adjacent_notices():
    assert (
        scan(
            "Released under the Beerware License. Licensed under the Apache License, Version 1.1."
        )
        == []
    )
    assert [match[2] for match in scan("All rights reserved. " * 3)] == [0, 21, 42]
    assert LICENSE_INDEX.scan(pa.array(["so all rights", "reserved"])) == [[], []]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(3, 300_000)
    texts = [
        None,
        "",
        f"{long_text} released under the MIT license",
        "All rights reserved",
        "All rights reserved",
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, texts, [None, 1, 2, 3, 3]))
    ).orderBy("doc_id")
    rights_reserved_matches = [("LicenseRef-All-Rights-Reserved", 1.0, 0, 19)]
    expected = [
        [],
        [],
        [("MIT", 1.0, len(long_text) + 1, len(texts[2]))],
        rights_reserved_matches,
        rights_reserved_matches,
    ]
    assert [
        list(map(tuple, row.licenses))
        for row in scanned_df.select("licenses").collect()
    ] == expected
    assert scan_licenses(documents(spark, [])).collect() == []
