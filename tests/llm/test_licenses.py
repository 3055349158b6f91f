"""Tests that license detection with LSH banding matches a brute-force search over all templates and positions."""

import re
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from readingpacks.llm import jobs, licenses
from readingpacks.llm.license_bands import (
    HASH_MASK,
    SHINGLE_MASK,
    WINDOW,
    choose_bands,
    generate_segment_matches,
)
from readingpacks.llm.license_templates import NOTICES, FULL_TEXTS, LicenseTemplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    documents,
    edited,
    generate_text,
)
from tests.support import read_table, tuples


def extract_bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(re.findall(r"[^\W_]*[^\W\d_]-0\b|[^\W_]+", text.lower())))


LICENSE_BIGRAMS = [
    (name, extract_bigrams(text), extract_bigrams(re.search(r"\[(.*)]", text)[1]))
    for name, text, _ in NOTICES
]


def expected_containment_scores(text: str) -> dict[str, float]:
    doc_bigrams = extract_bigrams(text)
    best_scores = {}
    for name, template_bigrams, key_phrase in LICENSE_BIGRAMS:
        if (
            score := len(template_bigrams & doc_bigrams) / len(template_bigrams)
        ) >= 0.8 and key_phrase <= doc_bigrams:
            best_scores[name] = max(score, best_scores.get(name, 0))
    return best_scores


def test_detects_exact_and_edited_notices_at_every_offset(spark):
    rng = Random(0)
    texts = [
        f"{generate_text(rng, offset)} {edited(rng, template.text, offset % 3)} {generate_text(rng, rng.randrange(9))}"
        for template in NOTICES
        for offset in range(10)
    ]
    expected = sorted(
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in expected_containment_scores(text).items()
    )
    assert any(score < 1 for _, _, score in expected)
    actual = licenses.find_licenses(documents(spark, texts))
    assert tuples(actual, "doc_id", "license", "containment") == expected
    assert_no_python_or_cross_join(actual)


def test_each_notice_matches_only_its_own_license():
    for template in NOTICES:
        assert expected_containment_scores(template.text) == {template.license: 1}


def test_exact_and_edited_full_texts_do_not_match_related_or_quoted_licenses(spark):
    rng, cases = Random(2), []
    for name, text, _ in FULL_TEXTS:
        reworded = edited(rng, " ".join(text.split()), len(text.split()) // 25)
        cases += [
            (name, text, text),
            (
                name,
                text,
                f"{generate_text(rng, 50)}\n{reworded}\n{generate_text(rng, 50)}",
            ),
        ]
    actual = tuples(
        licenses.find_licenses(documents(spark, [case[2] for case in cases])),
        "doc_id",
        "license",
    )
    assert actual == [(doc_id, case[0]) for doc_id, case in enumerate(cases)]


def test_full_text_containment_is_exact_and_allows_multiple_licenses_per_document(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(licenses, "_small", lambda df: df)
    full_texts = {name: " ".join(text.split()) for name, text, _ in FULL_TEXTS}
    templates = [
        LicenseTemplate("CC0", full_texts["CC0-1.0"], True),
        *(template for template in FULL_TEXTS if template.license[:3] in "MIT ISC"),
    ]
    template_bigrams = extract_bigrams(full_texts["CC0-1.0"])
    rng = Random(3)
    texts = [
        edited(rng, full_texts["CC0-1.0"], n_edits) for n_edits in range(0, 400, 20)
    ]
    scores = [
        len(template_bigrams & extract_bigrams(text)) / len(template_bigrams)
        for text in texts
    ]
    docs = documents(
        spark,
        [f"{full_texts['MIT']} {full_texts['ISC']}", *texts],
        [None, *range(len(texts))],
    )
    actual = tuples(
        licenses.find_licenses(docs, [NOTICES[0], *templates]),
        "doc_id",
        "license",
        "containment",
    )
    expected = [
        (doc_id, "CC0", score) for doc_id, score in enumerate(scores) if score >= 0.8
    ]
    assert min(scores) < 0.8 and actual == [
        (None, "ISC", 1),
        (None, "MIT", 1),
        *expected,
    ]


def test_detects_spdx_identifiers_and_older_versions(spark):
    cases = {
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "SPDX-License-Identifier: MIT-0": "MIT-0",
        "SPDX-License-Identifier: MIT": "MIT",
        "Photo: A. Nobody, CC BY-SA 3.0": "CC-BY-SA-3.0",
    }
    actual = licenses.find_licenses(documents(spark, list(cases)))
    assert tuples(actual, "doc_id", "license") == list(enumerate(cases.values()))


def test_distinguishes_identifiers_with_shared_prefix(spark):
    short = "SPDX-License-Identifier: MIT"
    long = "SPDX-License-Identifier: MIT-0"
    texts = [
        f"{short}\n{long}",
        f"{long}\n{short}\n{long}",
        f"{long}\n{long}",
        f"{short}\n0 errors",
        "cc-by-sa-4-0",
    ]
    expected = [
        (0, "MIT"),
        (0, "MIT-0"),
        (1, "MIT"),
        (1, "MIT-0"),
        (2, "MIT-0"),
        (3, "MIT"),
        (4, "CC-BY-SA-4.0"),
    ]
    assert (
        tuples(licenses.find_licenses(documents(spark, texts)), "doc_id", "license")
        == expected
    )


def test_edge_case_rows_and_non_contiguous_phrases(spark):
    filler = generate_text(Random(1), 200)
    texts = [
        f"all rights {filler} rights reserved",
        f"{EDGE_CASE_TEXTS[-1]}ALL\nrights, reserved",
    ]
    texts += ["All rights reserved"] * 3
    actual = licenses.find_licenses(
        documents(spark, [*EDGE_CASE_TEXTS, *texts], [*range(8), 9, 9, None])
    )
    assert tuples(actual, "doc_id", "license") == [
        (doc_id, "All-Rights-Reserved") for doc_id in (None, 7, 9)
    ]


def test_empty_input(spark):
    assert tuples(licenses.find_licenses(documents(spark, []))) == []


@pytest.mark.parametrize(("length", "n_sightings"), [(1, 1), (2, 1), (5, 4), (40, 10)])
def test_chosen_bands_meet_target_recall(length, n_sightings):
    rng = np.random.default_rng(length)
    template = rng.integers(SHINGLE_MASK, size=length).tolist()
    multipliers = np.array(choose_bands([template], 0.8, 0.01))[:, :, None]
    cases = list(generate_segment_matches(template, 0.8))
    assert len(cases) == n_sightings
    for segment, matched_shingles in cases:
        windows = rng.integers(SHINGLE_MASK, size=(10_000, 1, 1, WINDOW))
        windows[..., : len(matched_shingles)] = list(matched_shingles)
        segment_minhashes, window_minhashes = (
            (multipliers * shingles & HASH_MASK).min(axis=-1)
            for shingles in (list(segment), windows)
        )
        assert (segment_minhashes == window_minhashes).all(axis=2).any(
            axis=1
        ).mean() > 0.985


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        licenses.find_licenses(documents(spark, []), [LicenseTemplate("MIT", "MIT")])


def test_sample_corpus_matches_brute_force(spark, sample):
    expected = [
        (doc["doc_id"], ",".join(sorted(expected_containment_scores(doc["text"]))))
        for doc in read_table(sample, "documents")
    ]
    assert tuples(jobs.license_report(spark, sample), "doc_id", "licenses") == sorted(
        expected
    )
