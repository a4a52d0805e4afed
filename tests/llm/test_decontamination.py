import random
from collections import Counter
from itertools import product

import pytest

from fleetlens.llm import postings
from fleetlens.llm.decontamination import measure_contamination, drop_contaminated
from fleetlens.llm.postings import build_index, open_index
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, table
from tests.support.tables import values

ITEM_SCHEMA = "item_id string, text string"


def brute_force_matched_words(
    doc_words: list[str], item_words: list[str], window: int | None, slop: int
) -> set[int]:
    """Return matched word positions, trying all alignments and keeping the shortest per start."""
    width = min(window or len(item_words), len(item_words))
    matched_positions = set()
    for item_start, doc_start in product(
        range(len(item_words) - width + 1) if item_words else (), range(len(doc_words))
    ):
        position_ranges = [
            range(doc_start + offset - slop, doc_start + offset + slop + 1)
            for offset in range(1, width)
        ]
        match_ends = [
            positions[-1]
            for positions in product([doc_start], *position_ranges)
            if sorted(set(positions)) == list(positions)
            and positions[-1] < len(doc_words)
            if [doc_words[pos] for pos in positions]
            == item_words[item_start : item_start + width]
        ]
        matched_positions.update(range(doc_start, min(match_ends, default=-1) + 1))
    return matched_positions


@pytest.mark.parametrize(("window", "slop"), [(4, 0), (None, 0), (4, 1), (3, 2)])
def test_index_search_matches_brute_force_scan(
    spark, tmp_path, monkeypatch, window, slop
):
    monkeypatch.setattr(postings, "SEGMENT_BYTES", 150)
    monkeypatch.setattr(postings, "QUERY_BLOCK_BYTES", 200)
    monkeypatch.setattr(postings, "QUERY_LOT_BYTES", 20)
    monkeypatch.setattr(postings, "CANDIDATES_AT_ONCE", 40)
    rng = random.Random(3)
    docs = [rng.choices("aaabbcde", k=rng.randrange(30)) for _ in range(80)]
    items = [rng.choices("aaabbcdez", k=i % 7) for i in range(14)]
    build_index(table(spark, enumerate(map(" ".join, docs))), f"{tmp_path}/index")
    items_df = table(
        spark,
        [(str(i), ", ".join(item).upper()) for i, item in enumerate(items)],
        ITEM_SCHEMA,
    )
    matches = open_index(spark, f"{tmp_path}/index").search(
        items_df, window=window, slop=slop
    )
    spans = values(matches, "document.id", "item_id", "start", "end")
    assert sorted(
        (doc_id, int(item_id), pos)
        for doc_id, item_id, start, end in spans
        for pos in range(start, end)
    ) == [
        (doc_id, item_id, pos)
        for (doc_id, words), (item_id, item) in product(
            enumerate(docs), enumerate(items)
        )
        for pos in sorted(brute_force_matched_words(words, item, window, slop))
    ]


def test_document_is_contaminated_at_five_percent_overlap(spark):
    item_words = random_text("item", 20).split()
    rows = [
        (1, " ".join(item_words[3:16]) + " " + random_text(1, 247)),
        (2, " ".join(item_words[3:16]) + " " + random_text(2, 248)),
        (3, " ".join(item_words[:12])),
        (4, " ".join(item_words[12:])),
        (5, "_".join(item_words + item_words)),
    ]
    items_df = table(
        spark,
        [("b", " ".join(item_words)), ("a", " ".join(item_words[:14]))],
        ITEM_SCHEMA,
    )
    actual = measure_contamination(build_index(table(spark, rows)), items_df)
    assert values(actual, "document.id", "n_hit", "items", "contaminated") == [
        (1, 13, ["b"], True),
        (2, 13, ["b"], False),
        (3, 0, [], False),
        (4, 0, [], False),
        (5, 40, ["a", "b"], True),
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark, odd_docs, no_docs):
    tail = EDGE_CASE_ROWS[-2][1].split("\n", 2400)[-1]
    rows = [
        (None, random_text(2, 30)),
        ("tail", tail),
        ("tail", tail),
        ("null", None),
        ("blank", "?!"),
    ]
    items_df = table(spark, rows, ITEM_SCHEMA)
    index = build_index(odd_docs)
    actual = values(
        measure_contamination(index, items_df),
        "document.id",
        "n_words",
        "n_hit",
        "items",
    )
    assert Counter(row[0] for row in actual) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [row for row in actual if row[2]] == [
        (3, 30, 30, []),
        (8, 30_000, 1200, ["tail"]),
    ]
    clean_df = drop_contaminated(odd_docs, items_df)
    assert clean_df.columns == odd_docs.columns
    assert Counter(EDGE_CASE_ROWS) - Counter(values(clean_df, "doc_id", "text")) == {
        (3, random_text(2, 30)): 1
    }
    assert set(
        values(measure_contamination(index, table(spark, [], ITEM_SCHEMA)), "n_hit")
    ) == {0}
    assert drop_contaminated(no_docs, items_df).collect() == []
