"""Test seed-based fuzzy license matching against brute-force edit distance over all word spans."""

import random
from itertools import combinations

import pytest

from starworks.llm.licenses import LicenseNotice, find_license_notices
from starworks.llm.queries import license_notices
from tests.helpers import multiset, collect_rows
from tests.llm.texts import (
    make_documents_df,
    split_normalized_words,
    make_edge_case_rows,
    generate_text,
)

BASE_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def brute_force_matches(text, notice):
    words = split_normalized_words(text)
    matched_positions = set()
    spans = combinations(range(len(words) + 1), 2)
    candidates = (
        (edit_distance(" ".join(words[i:j]), notice.phrase), i, j) for i, j in spans
    )
    for edits, start, end in sorted(candidates):
        if edits == 0 or (
            edits <= notice.max_edits
            and matched_positions.isdisjoint(range(start, end))
        ):
            matched_positions.update(range(start, end))
            yield start, end, notice.label, edits


def expected_base_columns(doc_id, text):
    words = split_normalized_words(text)
    matches = {
        start: label
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    position_bounds = min(matches, default=None), max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *position_bounds,
        ",".join(sorted(set(matches.values()))),
    )


def test_fuzzy_search_matches_brute_force(spark):
    notices = [
        LicenseNotice("reserved", "all rights reserved", 3),
        LicenseNotice("echo", "ab ab ab", 1),
    ]
    rng, texts = random.Random(3), []
    for _ in range(400):
        # Simulate typos by deleting, replacing and inserting letters and spaces.
        chars = list(f"so {rng.choice(notices).phrase} {rng.choice(notices).phrase}")
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", " ", "a", "s", "é"])
        texts.append("".join(chars))
    for row in find_license_notices(
        make_documents_df(spark, list(enumerate(texts))), notices
    ).collect():
        expected = [
            match
            for notice in notices
            for match in brute_force_matches(texts[row.doc_id], notice)
        ]
        actual = [
            (match.first_word, match.end_word, match.label, match.edits)
            for match in row.findings
        ]
        assert actual == sorted(expected)


def test_match_offsets_refer_to_original_text(spark):
    text = f"{generate_text(1, 20_000)} 😀 GNU Genera1\n * Public  Licence; acc by, permit license"
    (row,) = find_license_notices(make_documents_df(spark, [(1, text)])).collect()
    (match,) = row.findings
    assert text[match.start : match.end] == "Genera1\n * Public  Licence"
    assert (row.labels, match.edits, row.score) == (["gpl"], 2, 1 - 2 / 22)


def test_notice_phrase_must_be_longer_than_max_edits(spark):
    with pytest.raises(ValueError, match="longer"):
        find_license_notices(
            make_documents_df(spark, []), [LicenseNotice("any", "ab", 2)]
        )


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_base_columns_match_exact_search(spark, tmp_path, sample_texts, corpus):
    notice_row = (
        50,
        "CC-BY cc by_nc; ALL RIGHTS\nRESERVED. General Public Licenses, cc by",
    )
    rows = {
        "sample": sample_texts.items(),
        "odd": [*make_edge_case_rows(), notice_row],
        "empty": [],
    }[corpus]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = license_notices(spark, str(tmp_path))
    assert collect_rows(result_df, *result_df.columns[:6]) == multiset(
        *(expected_base_columns(*row) for row in rows)
    )
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0 < row.score <= 1) if row.labels else row.score == 0
