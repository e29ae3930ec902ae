"""License detection: fuzzy-match short notices, tolerating typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so any match contains at least one seed
exactly. One pass over the normalised text finds the seeds. Only the few word spans around a seed
are then verified with the regex library's fuzzy matching, which is far too slow for the full text.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    length,
    lit,
    transform,
)

from starworks.llm.blocks import map_documents
from starworks.llm.words import NormalizedText, to_utf8_bytes


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the maximum character edit distance for a match."""

    label: str
    phrase: str
    max_edits: int


# Common license notice phrases. Short ones must match exactly to avoid false positives.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "bsd license", 0),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("cc-by", "cc by", 0),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0 1 0", 0),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license", 0),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "into the public domain", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
)

_FINDINGS_SCHEMA = (
    "n_words long, findings array<struct<first_word: long, end_word: long, start: long, end: long,"
    " label: string, phrase: string, edits: int>>"
)


def find_license_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return each row's ``n_words``, its ``findings`` in text order, their ``labels`` and a score.

    Notices match whole normalised words, so case, punctuation and line breaks do not count as
    edits. A finding has half-open ranges of word indices and of code points in the original text.
    Every exact match is reported; overlapping fuzzy matches of a notice are resolved by fewest
    edits, then earliest position. ``score`` is the highest ``1 - edits / len(phrase)`` among the
    findings. Texts without findings, including null and empty texts, score 0. Rows are scanned
    independently, so duplicates do not affect each other.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(_NoticeScanner(notices))

    def scan_texts(texts: pa.Array) -> list[tuple]:
        normalized_docs = map(NormalizedText, to_utf8_bytes(texts))
        return [(doc.n_words, scanner.value.scan(doc)) for doc in normalized_docs]

    similarities = transform(
        "findings", lambda match: 1 - match.edits / length(match.phrase)
    )
    summary_columns = {
        "labels": extract_labels(col("findings")),
        "score": coalesce(array_max(similarities), lit(0.0)),
    }
    return map_documents(docs, scan_texts, _FINDINGS_SCHEMA).withColumns(
        summary_columns
    )


def extract_labels(findings: Column) -> Column:
    """Return the sorted, distinct labels of an array of findings."""
    return array_sort(array_distinct(findings.label))


class _NoticeScanner:
    """Fuzzy matcher that indexes each seed with the offset of its last character in its notice."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        seed_index = defaultdict(list)
        for label, phrase, max_edits in notices:
            padded = NormalizedText(phrase.encode()).text
            if not 0 <= max_edits < len(padded) - 2:
                raise ValueError(
                    f"The notice {phrase!r} must be longer than its edits."
                )
            bounds = [len(padded) * i // (max_edits + 1) for i in range(max_edits + 2)]
            for start, end in pairwise(bounds):
                seed_index[padded[start:end]].append(
                    (LicenseNotice(label, padded[1:-1], max_edits), end - 1)
                )
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, doc: NormalizedText) -> list[tuple]:
        verified = []
        for notice, start, end in set(self._candidates(doc)):
            words = doc.text[doc.gaps[start] + 1 : doc.gaps[end]]
            if (edits := _min_edit_distance(notice, words)) is not None:
                verified.append((edits, start, end, notice))

        findings, covered_words = [], defaultdict(set)
        for edits, start, end, notice in sorted(verified):
            if edits == 0 or covered_words[notice].isdisjoint(range(start, end)):
                covered_words[notice].update(range(start, end))
                span = doc.original_span(start, end)
                findings.append((start, end, *span, notice.label, notice.phrase, edits))
        return sorted(findings)

    def _candidates(
        self, doc: NormalizedText
    ) -> Iterator[tuple[LicenseNotice, int, int]]:
        """Yield word spans with boundaries within ``max_edits`` of those a seed match implies."""

        def find_boundaries(offset: int, tolerance: int) -> range:
            return range(
                doc.gap_from(offset - tolerance), doc.gap_from(offset + tolerance + 1)
            )

        for match_pos, entries in self._seeds.iter(doc.text) if self._seeds else ():
            for notice, seed_pos in entries:
                starts = find_boundaries(match_pos - seed_pos, notice.max_edits)
                ends = find_boundaries(
                    match_pos - seed_pos + len(notice.phrase) + 1, notice.max_edits
                )
                yield from (
                    (notice, *span)
                    for span in product(starts, ends)
                    if span[0] < span[1]
                )


@lru_cache(maxsize=1 << 14)
def _min_edit_distance(notice: LicenseNotice, words: str) -> int | None:
    for edits in range(abs(len(words) - len(notice.phrase)), notice.max_edits + 1):
        if regex.fullmatch(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}", words):
            return edits
    return None
