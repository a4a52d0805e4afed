"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest

from fleetlens.llm.conversations import repair_conversations, summarise_repairs
from fleetlens.llm.edit_lattice import cheapest_edits
from tests.llm.corpus import table, with_clashing_columns
from tests.llm.plain_versions import repair_summaries, repair_summary
from tests.support.compare import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def random_conversation(rng: random.Random, conv_id: int, length: int) -> list[tuple]:
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "admin", "", None]
    texts = ["Line {}."] * 9 + ["Cut off {}"] * 3 + ["Again?\n", " \t", "", None]
    turns = [None, *range(-2, length + 3)]
    return [
        (conv_id, rng.choice(turns), rng.choice(roles), text and text.format(i))
        for i, text in enumerate(rng.choices(texts, k=length))
    ]


def test_cheapest_edits_match_reference_for_all_short_conversations():
    texts = {"-": "Line {}.", "t": "Line {}", "b": ""}
    turn_codes = [role + fault for role in "suax" for fault in "-t"] + ["ub"]
    for shape in (
        shape for length in range(5) for shape in product(turn_codes, repeat=length)
    ):
        rows = [
            (turn, role, texts[fault].format(turn))
            for turn, (role, fault) in enumerate(shape)
        ]
        edits, expected = cheapest_edits("".join(shape)), repair_summary(rows)
        assert "".join(edit.edit for edit in edits) == expected["audit"], shape
        assert sum(edit.cost for edit in edits) == expected["cost"]


@pytest.mark.parametrize("run_length", [256, 5])
def test_repairs_match_reference_for_any_run_length(spark, run_length):
    rng = random.Random(run_length)
    lengths = [140, 125, 26, *(rng.randint(1, 16) for _ in range(300))]
    rows = [
        row
        for conv_id, length in enumerate(lengths)
        for row in random_conversation(rng, conv_id or None, length)
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    turns = with_clashing_columns(table(spark, rows, SCHEMA))
    edits = repair_conversations(turns, run_length=run_length).cache()
    assert_same_rows(summarise_repairs(edits), repair_summaries(rows))
    assert edits.select("conv_id", "step").distinct().count() == edits.count()
    roles = (
        edits.filter("conv_id IS NULL AND edit != 'D'")
        .orderBy("step")
        .select("role")
        .collect()
    )
    assert re.fullmatch("s?(ua)+", "".join(role[0] for (role,) in roles))


def test_returns_one_row_per_edit_with_full_text(spark):
    long_text = "word " * 200_000 + "end."
    rows = [
        (1, turn, "user", text)
        for turn, text in zip((0, 1, 2, 5), ("Hi.", long_text, "Hi.", "So"))
    ]
    edits = repair_conversations(table(spark, rows, SCHEMA)).orderBy("step")
    assert edits.drop("conv_id", "step").collect() == [
        ("K", 0, None, 0, "user", "user", "Hi."),
        ("R", 1, None, 1, "user", "assistant", long_text),
        ("D", 2, "duplicate", 2, "user", "user", "Hi."),
        ("D", 2, "truncated", 5, "user", "user", "So"),
    ]


def test_empty_input_returns_empty_summary(spark):
    assert summarise_repairs(repair_conversations(table(spark, [], SCHEMA))).isEmpty()
