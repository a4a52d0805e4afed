import random
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from fleetlens.llm import frames
from fleetlens.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, table
from tests.support.tables import values


def brute_force_line_dedup(
    texts: list[str], min_lines: int, min_words: int
) -> list[tuple]:
    """Deduplicate by comparing each run of lines with every run in earlier documents."""
    seen_runs, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed, doc_runs = text.split("\n"), set(), set()
        non_blank_lines = [
            (line_number, tuple(line.split()))
            for line_number, line in enumerate(lines)
            if line.split()
        ]
        starts = [line_number for line_number, _ in non_blank_lines] + [len(lines)]
        for first, last in combinations_with_replacement(
            range(len(non_blank_lines)), 2
        ):
            run = tuple(words for _, words in non_blank_lines[first : last + 1])
            doc_runs.add(run)
            if run in seen_runs and (
                len(run) >= min_lines or sum(map(len, run)) >= min_words
            ):
                removed.update(range(starts[first], starts[last + 1]))
        seen_runs |= doc_runs
        deduplicated_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results.append((doc_id, deduplicated_text, sorted(removed)))
    return results


@pytest.mark.parametrize(
    ("min_lines", "min_words", "lookup_rows"), [(3, 50, 10**6), (5, 70, 1), (1, 9, 1)]
)
def test_line_dedup_matches_brute_force(
    spark, monkeypatch, min_lines, min_words, lookup_rows
):
    monkeypatch.setattr(frames, "MAX_LOOKUP_ROWS", lookup_rows)
    rng = random.Random(2)
    line_pool = [
        random_text(n, num_words)
        for n, num_words in enumerate((1, 2, 5, 20, 25, 30, 49, 50, 80))
    ]
    line_endings = ("\n", "\n", "\r\n", " \n\n")
    sampled_lines = (rng.sample(line_pool, rng.randrange(10)) for _ in range(300))
    texts = [
        "".join(line + rng.choice(line_endings) for line in lines)
        for lines in sampled_lines
    ]
    result_df = remove_repeated_lines(
        table(spark, enumerate(texts)), min_lines=min_lines, min_words=min_words
    )
    assert values(result_df, *result_df.columns) == brute_force_line_dedup(
        texts, min_lines, min_words
    )


def test_keeps_first_occurrence_of_repeats_within_a_document(spark):
    rows = [(1, "a\nb\nc\nx\na\nb\nc\na\nb"), (2, "\n".join(9 * "z"))]
    assert values(remove_repeated_lines(table(spark, rows)), "text") == [
        "a\nb\nc\nx\na\nb",
        "z\nz\nz",
    ]


def test_handles_edge_case_rows(odd_docs, no_docs):
    result_df = remove_repeated_lines(odd_docs)
    duplicate_flags = [
        doc_id != 1 and text == EDGE_CASE_ROWS[0][1] for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, "" if is_duplicate else text, "removed")
        for (doc_id, text), is_duplicate in zip(EDGE_CASE_ROWS, duplicate_flags)
    ]
    assert Counter(values(result_df, "doc_id", "text", "removed")) == Counter(expected)
    assert result_df.columns == [*odd_docs.columns, "removed_lines"]
    deduplicated_df = drop_repeated_lines(odd_docs)
    assert (deduplicated_df.count(), deduplicated_df.columns) == (
        duplicate_flags.count(False),
        odd_docs.columns,
    )
    assert remove_repeated_lines(no_docs).isEmpty()
