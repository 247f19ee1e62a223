import random
import re

import pytest

from bronzegate.llm.license_texts import common_templates
from bronzegate.llm.licenses import (
    GUARANTEE_THRESHOLD,
    LicenseIndex,
    align,
    scan_licenses,
    winnow,
)
from bronzegate.llm.queries import find_licenses
from tests.helpers import bag, records
from tests.llm.corpus import documents, edited, generate_text

TEMPLATES = common_templates()
INDEX = LicenseIndex(TEMPLATES, 0.8)


def scan(text):
    matches = INDEX.scan(text.encode())
    return [
        (match["license"], text[match["start"] : match["end"]], match["coverage"])
        for match in matches
    ]


def test_every_template_matches_its_own_license():
    for seed, (license, template) in enumerate(TEMPLATES):
        license_text = template.strip().rstrip("/.").upper()
        assert scan(
            f"😀 {generate_text(seed, 50)}. {license_text}\n{generate_text(-seed, 30)}"
        ) == [(license, license_text, 1.0)]


def test_common_substring_yields_common_fingerprint():
    rng = random.Random(0)
    for _ in range(200):
        shared, *affixes = (
            "".join(rng.choices("abcdef", k=size))
            for size in (GUARANTEE_THRESHOLD, 40, 33, 21, 9)
        )
        left, right = (
            set(winnow((prefix + shared + suffix).encode())[0])
            for prefix, suffix in (affixes[:2], affixes[2:])
        )
        assert left & right


def test_wide_band_alignment_matches_full_smith_waterman():
    rng = random.Random(0)
    for _ in range(100):
        template = rng.choices("abc", k=12)
        words = rng.choices("abc", k=15)
        scores = [[0] * 16 for _ in range(13)]
        for i in range(12):
            for j in range(15):
                diagonal_score = scores[i][j] + (2 if template[i] == words[j] else -1)
                scores[i + 1][j + 1] = max(
                    0, diagonal_score, scores[i][j + 1] - 1, scores[i + 1][j] - 1
                )
        assert align(template, words, 0, 20).score == max(map(max, scores))


def test_edited_license_grant_matches_with_lower_coverage():
    grant = " ".join(TEMPLATES[0][1].split())
    [(license, _, coverage)] = scan(
        f"{generate_text(1, 90)} {edited(grant, 6, 1)} {generate_text(2, 90)}"
    )
    assert license == "MIT" and 0.85 < coverage < 0.95
    assert scan(grant[: len(grant) // 2]) == []


@pytest.mark.parametrize(
    "license, ending",
    [
        ("MIT", "OTHER DEALINGS IN THE SOFTWARE"),
        ("ISC", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("Unlicense", "unlicense.org"),
    ],
)
def test_full_text_span_and_coverage_include_disclaimer(license, ending):
    full_text = " ".join(
        max((text for name, text in TEMPLATES if name == license), key=len).split()
    ).rstrip("/.")
    assert full_text.endswith(ending)
    assert scan(f"{generate_text(1, 90)} {full_text}. {generate_text(2, 90)}") == [
        (license, full_text, 1.0)
    ]
    # This wording change is synthetic, not a real license variant.
    altered_text = full_text.replace("IN NO EVENT", "AT ALL TIMES")
    [(detected_license, span, coverage)] = scan(altered_text)
    assert (detected_license, span) == (license, altered_text) and 0.95 < coverage < 1


def test_distinguishes_similar_notices_and_reports_each_occurrence():
    text = "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0. Licensed under CC BY 9.9. "
    text += "All rights reserved. " * 3
    assert [match[0] for match in scan(text)] == ["CC-BY-NC-4.0", "CC-BY-4.0"] + [
        "LicenseRef-All-Rights-Reserved"
    ] * 3


def test_index_agrees_with_brute_force_alignment():
    def tokenize(text):
        return re.findall("[a-z0-9]+", text.lower())

    templates = [
        (license, tokenize(text))
        for license, text in TEMPLATES
        if len(tokenize(text)) < 110
    ]
    num_detected = 0
    for seed, (_, template) in enumerate(templates):
        text = f"{generate_text(seed, 6)} {edited(' '.join(template), len(template) // 20 * (seed % 4), seed)} end"
        expected = {
            license
            for license, tokens in templates
            if len(set(tokens) & set(tokenize(text))) >= len(set(tokens)) / 2
            and align(tokens, tokenize(text), 0, 10_000).matched
            >= len(tokens) * (1 if len(tokens) < 20 else 0.8)
        }
        actual = {license for license, _, _ in scan(text)}
        assert actual <= expected and bool(actual) == bool(expected)
        num_detected += bool(expected)
    assert num_detected > len(templates) * 0.9


def test_notice_requires_full_match_unless_disabled(spark):
    templates = [
        (
            "Shop",
            "This catalogue may be copied by registered distributors for their own use only",
        )
    ]
    docs = documents(spark, [(1, templates[0][1].replace("registered", "approved"))])
    for options, expected_coverages in (({}, []), ({"notice_words": 0}, [12 / 13])):
        (row,) = records(scan_licenses(docs, templates, **options))
        assert [match["coverage"] for match in row["matches"]] == expected_coverages


def test_sample_data_licenses_are_detected_only_where_mentioned(
    spark, sample_dir, sample_docs
):
    license_by_keyword = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    licenses_by_doc = {
        row["doc_id"]: row["licenses"].split(",")
        for row in records(find_licenses(spark, sample_dir))
    }
    for keyword, license in license_by_keyword.items():
        expected_ids = {
            row["doc_id"] for row in sample_docs if keyword in (row["text"] or "")
        }
        detected_ids = {
            doc_id
            for doc_id, licenses in licenses_by_doc.items()
            if license in licenses
        }
        assert (
            detected_ids <= expected_ids
            and len(detected_ids) >= 0.9 * len(expected_ids) > 0
        )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    scanned_df = scan_licenses(odd_docs)
    assert bag(scanned_df, "doc_id") == bag(odd_docs, "doc_id") and not any(
        row["matches"] for row in records(scanned_df)
    )
    assert scan_licenses(no_docs).isEmpty()


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError):
        LicenseIndex([("short", "MIT")], 0.8)
