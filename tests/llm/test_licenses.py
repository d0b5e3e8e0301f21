import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from betaloom.llm.license_templates import TEMPLATES
from betaloom.llm.licenses import (
    WORD_PATTERN,
    align_words,
    find_licenses,
    longest_increasing_subsequence,
)
from betaloom.llm.queries import license_report
from tests.llm.corpus_cases import (
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
    write_corpus,
)

LICENSE_BY_NOTICE = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(0)
    for _ in range(50):
        pairs = list(enumerate(rng.sample(range(9), rng.randint(0, 9))))
        subsequences = [
            seq for size in range(len(pairs) + 1) for seq in combinations(pairs, size)
        ]
        increasing = [
            list(seq)
            for seq in subsequences
            if all(a[1] < b[1] for a, b in pairwise(seq))
        ]
        assert longest_increasing_subsequence(pairs) in increasing and len(
            longest_increasing_subsequence(pairs)
        ) == len(increasing[-1])


def test_repeated_words_are_aligned_within_gaps():
    text = "x the cat y sat on z the q mat".split()
    template = "the cat sat on the mat".split()
    assert align_words(text, template) == [
        (1, 0),
        (2, 1),
        (4, 2),
        (5, 3),
        (7, 4),
        (9, 5),
    ]
    assert align_words(list("abab"), list("abab")) == [(i, i) for i in range(4)]


def test_alignment_is_monotonic_and_pairs_equal_words():
    rng = random.Random(0)
    for _ in range(300):
        text, template = (
            rng.choices("abcdefgh", k=rng.randint(0, 25)) for _ in range(2)
        )
        pairs = align_words(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


def test_distinguishes_similar_templates_despite_edits(spark):
    def perturb_text(text):
        words = text.split()
        return "\n * ".join(
            " ".join(words[i : i + 16] + ["indeed"]) for i in range(0, len(words), 16)
        ).upper()

    rows = [
        (
            i,
            f"{generate_prose(i, 40)}\n{perturb_text(template.text)}\n{generate_prose(-i, 40)}",
        )
        for i, template in enumerate(TEMPLATES)
    ]
    actual_df = find_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "array_join(notices.license, ',')"
    )
    assert_rows(
        actual_df, [(i, template.license) for i, template in enumerate(TEMPLATES)]
    )


def test_detects_common_notices_and_multiple_licenses_per_document(spark):
    full_text_by_license = {
        template.license: template.text
        for template in TEMPLATES
        if not template.key_words
    }
    bundled_licenses = ["LGPL-3.0", "GPL-3.0", "MPL-2.0", "LGPL-3.0"]
    expected_by_text = {
        "Work under way. Distributed under the terms of the MIT License.": "MIT",
        "// SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "GNU General Public License v3.0": "GPL-3.0",
        "Text is available under CC BY-SA 3.0.": "CC-BY-SA-3.0",
        " ".join(map(full_text_by_license.get, bundled_licenses)): ",".join(
            bundled_licenses
        ),
    }
    actual_df = find_licenses(documents(spark, list(enumerate(expected_by_text))))
    assert_rows(
        actual_df.selectExpr("doc_id", "array_join(notices.license, ',')"),
        enumerate(expected_by_text.values()),
    )


def test_edited_license_coverage_matches_optimal_alignment(spark):
    def compute_lcs_length(text, template):
        lengths = np.zeros(len(template) + 1, int)
        for word in text:
            lengths[1:] = np.maximum.accumulate(
                np.maximum(lengths[1:], lengths[:-1] + (template == word))
            )
        return lengths[-1]

    rng = random.Random(1)
    template = next(
        candidate for candidate in TEMPLATES if candidate[:2] == ("LGPL-3.0", "")
    )
    words = WORD_PATTERN.findall(template.text.lower())
    texts = [
        [rng.choice(words) if rng.random() < edit_rate else word for word in words]
        for edit_rate in (0, 0.05, 0.15)
    ]
    actual_df = find_licenses(
        documents(spark, list(enumerate(map(" ".join, texts)))), [template]
    ).orderBy("doc_id")
    optimal_coverage = [
        compute_lcs_length(text, np.array(words)) / len(words) for text in texts
    ]
    assert [
        notice.coverage for row in actual_df.collect() for notice in row.notices
    ] == pytest.approx(optimal_coverage, abs=0.01)


def test_reports_offsets_and_coverage_including_edge_cases(spark, tmp_path):
    long_text = generate_prose(1, 30_000)
    texts = [
        "İ𝒳 under the MIT License under the MIT License",
        "under the Apache Licence, Version 2.0",
        "The license of the pilot from MIT; rights are not reserved at all.",
        f"{long_text} CC0 1.0",
    ]
    expected = [
        (0, 2, "MIT", 1.0, "MIT:3:24,MIT:25:46"),
        (1, 1, "Apache-2.0", 6 / 7, "Apache-2.0:0:37"),
        (2, 0, "", 0.0, ""),
        (3, 1, "CC0-1.0", 1.0, f"CC0-1.0:{len(long_text) + 1}:{len(long_text) + 8}"),
        *((doc_id, 0, "", 0.0, "") for doc_id, _ in make_edge_case_documents()),
    ]
    assert_rows(
        license_report(
            spark,
            write_corpus(tmp_path, [*enumerate(texts), *make_edge_case_documents()]),
        ),
        expected,
    )


def test_detects_sample_notices_without_false_positives(spark, sample_dir):
    rows = read_sample_documents(sample_dir)
    expected = [
        (
            doc_id,
            ",".join(
                license_id
                for notice, license_id in LICENSE_BY_NOTICE.items()
                if notice in text
            ),
        )
        for doc_id, text in rows
    ]
    assert_rows(
        license_report(spark, sample_dir).select("doc_id", "licenses"), expected
    )
