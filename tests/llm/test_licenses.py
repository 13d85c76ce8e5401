"""Test winnowing and alignment against their definitions, and license scans on synthetic text."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitedelta.llm import licenses, queries
from sitedelta.llm.license_templates import TEMPLATES, LicenseTemplate
from sitedelta.llm.licenses import (
    MIN_COVERAGE,
    TemplateIndex,
    align,
    scan_licenses,
    winnow,
)
from tests.checks import assert_rows
from tests.llm.corpus import documents, prose, read_rows

WORDS = st.lists(st.integers(0, 3), min_size=4, max_size=14).map(np.array)
RESERVED = "LicenseRef-All-Rights-Reserved"


def scan_license_matches(spark, texts, **options):
    matches = dict(
        scan_licenses(documents(spark, list(enumerate(texts))), **options).collect()
    )
    return [
        [
            (match.license, match.coverage, text[match.start : match.end])
            for match in matches[i]
        ]
        for i, text in enumerate(texts)
    ]


@given(WORDS, st.integers(1, 4))
@settings(deadline=None)
def test_winnow_selects_minimum_hash_of_every_window(hashes, window):
    positions = winnow(hashes, window)
    for start in range(len(hashes) - window + 1):
        in_window = positions[(positions >= start) & (positions < start + window)]
        assert hashes[start : start + window].min() in hashes[in_window]


@given(WORDS, WORDS, st.integers(-3, 6), st.integers(0, 14))
@settings(deadline=None)
def test_alignment_is_optimal_within_band(template, text, diagonal, band):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        if abs(j - i - diagonal) <= band:
            match_score = scores[i, j] + (2 if template[i] == text[j] else -1)
            scores[i + 1, j + 1] = max(
                0, match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    alignment = align(template, text, diagonal, band)
    assert alignment.score == scores.max() <= 2 * len(alignment.in_text)
    assert list(template[alignment.in_template]) == list(text[alignment.in_text])


def test_detects_every_template_inside_a_comment(spark):
    notices = [template.text.upper().replace("\n", "\n * ") for template in TEMPLATES]
    texts = [
        f"😀 {prose(n, 50)} “{notice}” {prose(-n, 50)}"
        for n, notice in enumerate(notices)
    ]
    expected = [
        [(t.license, 1.0, notice.rstrip("./>!]"))]
        for t, notice in zip(TEMPLATES, notices)
    ]
    assert scan_license_matches(spark, texts) == expected


def test_edits_reduce_coverage_and_low_coverage_is_not_reported(spark):
    words = [f"w{n}" for n in range(100)]
    edited = " ".join(
        [*words[:20], "extra", "words", *words[20:50], "other", *words[55:]]
    )
    templates = [LicenseTemplate("T", " ".join(words))]
    actual = scan_license_matches(
        spark, [edited, " ".join(words[:70])], templates=templates
    )
    assert actual == [[("T", 95 / 102, edited)], []]


def test_detects_repeated_notices_without_false_positives(spark):
    texts = [
        "All rights reserved. " * 300,
        "Licensed under the Apache License, Version 1.0",
    ]
    texts += ["Released under the Zlib License", "All rights", "reserved"]
    texts += ["Distributed under the MIT license."]
    assert scan_license_matches(spark, texts) == [
        [(RESERVED, 1.0, "All rights reserved")] * 300,
        *[[]] * 4,
        [("MIT", 0.8, "under the MIT license")],
    ]


def test_qualifiers_resolve_to_correct_license_or_no_match(spark):
    full_texts = {template.license: template.text for template in TEMPLATES}
    notices = {
        "Creative Commons Attribution-Non-Commercial 4.0 License": ["CC-BY-NC-4.0"],
        "Creative Commons Attribution-NoDerivs 3.0 License": ["CC-BY-ND-3.0"],
        "Creative Commons Attribution-Share Alike 3.0 Unported Licence": [
            "CC-BY-SA-3.0"
        ],
        "Creative Commons Attribution-Noncommercial-No Derivative Works 2.5": [
            "CC-BY-NC-ND-2.5"
        ],
        "Creative Commons Attribution-ShareAlike-NoDerivs 4.0 License": [],
        "Licensed under the GNU Lesser General Public License, version 2": ["LGPL-2.0"],
        "Licensed under the GNU Library General Public License v2.1": ["LGPL-2.1"],
        "Licensed under the GNU Affero General Public License, version 2": [],
        "It is not distributed under the MIT License": [],
        "/* SPDX-License-Identifier: MIT-0 */": ["MIT-0"],
        "SPDX-License-Identifier: (GPL-2.0+ WITH Some-note) OR 0BSD.": [
            "GPL-2.0+",
            "0BSD",
        ],
        full_texts["Apache-2.0"].partition("APPENDIX")[0]: ["Apache-2.0"],
        full_texts["GPL-3.0"].replace("GNU General", "GNU Affero General"): [
            "AGPL-3.0"
        ],
        full_texts["GPL-3.0"].replace("Preamble", prose(1, 200).replace(".", "")): [
            "GPL-3.0"
        ],
    }
    actual = scan_license_matches(spark, list(notices))
    assert [[match[0] for match in matches] for matches in actual] == list(
        notices.values()
    )


def test_repeated_full_license_is_aligned_once_per_occurrence():
    longest = max(TEMPLATES, key=lambda template: len(template.text))
    with mock.patch.object(licenses, "align", wraps=align) as align_spy:
        ((matches,),) = TemplateIndex([longest], MIN_COVERAGE).scan(
            pa.array([longest.text * 10])
        )
    assert len(matches) == align_spy.call_count == 10


def test_ties_resolve_to_alphabetically_last_license(spark):
    templates = [LicenseTemplate(name, "one and the same") for name in "BCA"]
    assert (
        scan_license_matches(spark, ["one and the same"], templates=templates)[0][0][0]
        == "C"
    )


def test_scan_matches_exhaustive_alignment_on_edited_notices():
    rng = random.Random(1)
    notices = [t for t in TEMPLATES if len(t.text) < 1000]
    index = TemplateIndex(notices, MIN_COVERAGE)
    n_matches = 0
    for seed, template in enumerate(
        notices + [t for t in notices if len(t.text) > 100] * 4
    ):
        words = template.text.split()
        for _ in range(rng.randint(0, len(words) // 8)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], [words[pos], "more"]])
        text = f"{prose(seed, 9)} {' '.join(words)} {prose(-seed, 9)}"
        hashes, accepted = index.split([text])[0].hashes, []
        for n, template_words in enumerate(index.words):
            result = align(template_words, hashes, 0, len(template_words) + len(hashes))
            if index.accepts(n, hashes, result):
                accepted.append(
                    (
                        result.score,
                        result.coverage(len(template_words)),
                        index.licenses[n],
                    )
                )
        ((result,),) = index.scan(pa.array([text]))
        assert [match[1::-1] for match in result] == [
            best[1:] for best in sorted(accepted)[-1:]
        ]
        n_matches += len(result)
    assert n_matches > 130


def test_edge_case_rows_have_no_license_matches(spark, rows):
    assert_rows(
        scan_licenses(documents(spark, rows)), [(doc_id, []) for doc_id, _ in rows]
    )


def test_rejects_template_below_minimum_length(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("T", "too short")])


def test_scan_agrees_with_substring_search_on_corpus(spark, large_shop_dir):
    notices = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "general public license",
        RESERVED: "all rights reserved",
        "MIT": "mit license",
    }
    texts = dict(read_rows(large_shop_dir, "documents", "doc_id", "text"))
    n_exact = 0
    for row in queries.license_matches(spark, large_shop_dir).collect():
        expected = [
            name
            for name, notice in notices.items()
            if notice in texts[row.doc_id].lower()
        ]
        assert all(name in row.licenses for name in expected)
        n_exact += row.licenses == ",".join(expected)
    # The few mismatches are notices that were edited or contain extra symbols.
    assert n_exact >= 0.998 * len(texts)
