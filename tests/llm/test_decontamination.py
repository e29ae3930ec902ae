"""Tests that leaks match a brute-force n-gram search and spans index into the original text."""

import pytest

from starworks.llm.decontamination import (
    MAX_PATTERN_BYTES,
    find_leaks,
    remove_contaminated_docs,
)
from starworks.llm.queries import benchmark_leaks
from starworks.plain_sql import get_plain_sql
from tests.helpers import (
    assert_same_table,
    multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from tests.llm.texts import (
    make_documents_df,
    split_normalized_words,
    make_edge_case_rows,
    generate_text,
)

# Synthetic benchmark items: long, short, nested, without words, duplicated and with a null ID.
QUESTION = generate_text(20, 25)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, " ".join(QUESTION.split()[5:17])),
    (11, "Same, LINE"),
    (11, "Same, LINE"),
    (12, None),
    (13, " ?! "),
    (None, "two words"),
]
ROWS = [
    *make_edge_case_rows(),
    (100, f"😀 é {QUESTION.replace(' ', ' -- ')} and {QUESTION}"),
    (101, " ".join(QUESTION.split()[:9])),
    (102, "x" + " ".join(QUESTION.split()[:10])),
    (103, " ".join(QUESTION.split()[-10:]) + " same line"),
]
PARAMETRIZE_PATTERN_LIMITS = pytest.mark.parametrize(
    "limit", [MAX_PATTERN_BYTES, 500], ids=["whole", "divided"]
)


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", items)


def brute_force_contamination(text):
    words = split_normalized_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = split_normalized_words(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return words, matched_positions, sorted(map(str, item_ids - {None}))


@PARAMETRIZE_PATTERN_LIMITS
def test_find_leaks_matches_brute_force(spark, limit):
    results = find_leaks(
        make_documents_df(spark, ROWS),
        make_benchmark_df(spark),
        max_pattern_bytes=limit,
    ).collect()
    assert len(results) == len(ROWS)
    for row in results:
        text = dict(ROWS)[row.doc_id]
        words, matched_positions, item_ids = brute_force_contamination(text)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(matched_positions),
            item_ids,
        )
        assert [span.first_word for span in row.spans] == sorted(
            matched_positions - {pos + 1 for pos in matched_positions}
        )
        for span in row.spans:
            passage = text[span.start : span.end]
            assert (
                split_normalized_words(passage)
                == words[span.first_word : span.end_word]
            )
            assert passage == passage.strip(" -.,\n")


@PARAMETRIZE_PATTERN_LIMITS
def test_removes_contaminated_docs_and_preserves_schema(spark, limit):
    docs_df = make_documents_df(spark, ROWS)
    clean_df = remove_contaminated_docs(
        docs_df, make_benchmark_df(spark), max_pattern_bytes=limit
    )
    assert clean_df.dtypes == docs_df.dtypes
    expected_rows = (row for row in ROWS if not brute_force_contamination(row[1])[1])
    assert collect_rows(clean_df, "doc_id", "text") == multiset(*expected_rows)


def test_questions_and_answers_are_searched_separately(spark):
    benchmark_df = make_df(
        spark, "item_id string, question string, answer string", [("q", "a b", "c d")]
    )
    docs_df = make_documents_df(spark, [(1, "x C D"), (2, "b c")])
    leaks_df = find_leaks(docs_df, benchmark_df, ["question", "answer"])
    assert collect_rows(leaks_df, "doc_id", "n_hit") == multiset((1, 2), (2, 0))


def test_empty_tables(spark):
    assert (
        find_leaks(make_documents_df(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert remove_contaminated_docs(
        make_documents_df(spark, ROWS), make_benchmark_df(spark, [])
    ).count() == len(ROWS)


def test_query_matches_plain_sql_without_shuffle(spark, sample_dir):
    leaks_df = benchmark_leaks(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert_same_table(
        leaks_df.toArrow(), run_sql(sample_dir, get_plain_sql(benchmark_leaks))
    )
