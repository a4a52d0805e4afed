import math
import os
import random
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path
from zlib import crc32

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from fleetlens.llm import packing, tokens
from fleetlens.llm.packing import assemble_sequences, pack_pieces
from fleetlens.llm.packing_plan import _best_fit_decreasing, plan_sequences
from fleetlens.llm.queries import TOKENIZER_FILE, packed_documents
from fleetlens.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_ROWS, table
from tests.support.tables import collect_dicts, read_parquet_rows, values


def tokenizer_file(name: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def encode_texts(texts, name: str = TOKENIZER_FILE) -> list[bytes]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]


def validate_and_count_sequences(pieces: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@hypothesis.settings(deadline=None, database=None)
@given(
    strategies.dictionaries(
        strategies.integers(1, 40), strategies.sampled_from([1, 2, 3, 10**12])
    )
)
def test_plan_uses_every_piece_exactly_once(counts):
    planned_counts = Counter()
    for lengths, num_sequences in plan_sequences(
        np.array([counts.get(n, 0) for n in range(41)])
    ):
        assert sum(lengths) <= 40 and num_sequences > 0
        for length in lengths:
            planned_counts[length] += num_sequences
    assert planned_counts == counts


@pytest.mark.parametrize(
    "fills", [[(51, 26, 23), (27, 27, 23, 23)], [(44, 32, 24)], [(40, 22, 20, 18)]]
)
def test_finds_perfect_packing_where_best_fit_leaves_gaps(fills):
    plan = plan_sequences(600 * np.bincount(sum(fills, ()), minlength=101))
    assert {sum(pattern.lengths) for pattern in plan} == {100}
    assert sum(pattern.sequences for pattern in plan) == 600 * len(fills)


def test_small_plans_are_nearly_always_optimal():
    def count_next_fit_sequences(lengths) -> int:
        num_sequences, remaining_capacity = 0, 0
        for length in lengths:
            if length > remaining_capacity:
                num_sequences = num_sequences + 1
                remaining_capacity = 20
            remaining_capacity -= length
        return num_sequences

    rng, optimality_gaps = random.Random(1), Counter()
    for _ in range(150):
        lengths = [rng.randint(1, 14) for _ in range(7)]
        num_planned = sum(
            pattern.sequences
            for pattern in plan_sequences(np.bincount(lengths, minlength=21))
        )
        optimality_gaps[
            num_planned - min(map(count_next_fit_sequences, permutations(lengths)))
        ] += 1
    assert optimality_gaps.keys() <= {0, 1} and optimality_gaps[1] <= 3


@pytest.mark.parametrize(
    ("mean", "deviation"), [(600, 100), (600, 200), (800, 100), (800, 200)]
)
def test_plan_beats_best_fit_when_short_pieces_are_scarce(mean, deviation):
    lengths = (
        np.random.default_rng(0)
        .normal(mean, deviation, 100_000)
        .astype(int)
        .clip(1, 2048)
    )
    counts = np.bincount(lengths, minlength=2049)
    plan = plan_sequences(counts)
    best_fit_plan = _best_fit_decreasing(counts)
    assert sum(pattern.sequences for pattern in plan) < sum(
        pattern.sequences for pattern in best_fit_plan
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_whole_text_encoding(spark, name):
    rng = random.Random(1)
    fragments = [
        *"ab1.' \n\t\r\xa0 \x85\x1cé倉📦",
        "  ",
        " the",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    pieces_df = tokenize_into_pieces(
        table(spark, enumerate(texts)), tokenizer_file(name), 999, end_id=0
    )
    assert values(pieces_df, "doc_id", "ids") == list(
        enumerate(encode_texts(texts, name))
    )


def test_sample_documents_are_split_and_packed_near_optimally(spark, sample_data):
    pieces = collect_dicts(packed_documents(spark, sample_data))
    docs = read_parquet_rows(sample_data, "documents")
    expected = []
    for doc, ids in zip(docs, encode_texts(doc["text"] for doc in docs)):
        for piece_index, end in enumerate(reversed(range(len(ids) // 4, 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    crc32(ids[4 * start : 4 * end]),
                )
            )
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    min_sequences = math.ceil(sum(piece["length"] for piece in pieces) / 2048)
    assert validate_and_count_sequences(pieces, 2048) <= min_sequences + 1


def test_handles_skewed_and_invalid_piece_lengths(spark, settings, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 100)
    settings({"spark.sql.adaptive.enabled": "false"})
    lengths = [*3000 * [3], *1000 * [1], None, 0, 11]
    packed_df = pack_pieces(table(spark, zip(lengths), "length int"), 10)
    partition_rows = packed_df.select(
        "offset", spark_partition_id().alias("task")
    ).collect()
    assert max(Counter(row.task for row in partition_rows).values()) < 3000
    assert values(packed_df.filter("sequence_id IS NULL"), "length") == [None, 0, 11]
    assert validate_and_count_sequences(collect_dicts(packed_df.dropna()), 10) == 1000


def test_edge_case_rows_round_trip_through_sequences(odd_docs, no_docs):
    packed_df = pack_pieces(
        tokenize_into_pieces(odd_docs, tokenizer_file(), 512, end_id=0), 512
    )
    pieces = collect_dicts(packed_df)
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert validate_and_count_sequences(pieces, 512) == len(sequences)
    for piece in pieces:
        assert (
            sequences[piece["sequence_id"]][4 * piece["offset"] :][
                : 4 * piece["length"]
            ]
            == piece["ids"]
        )
    expected = [
        (doc_id, ids[max(end - 2048, 0) : end], "a.b")
        for (doc_id, _), ids in zip(
            EDGE_CASE_ROWS, encode_texts(text for _, text in EDGE_CASE_ROWS)
        )
        for end in range(len(ids), 0, -2048)
    ]
    assert Counter((p["doc_id"], p["ids"], p["a.b"]) for p in pieces) == Counter(
        expected
    )
    assert (
        pack_pieces(
            tokenize_into_pieces(no_docs, tokenizer_file(), 512, end_id=0), 512
        ).collect()
        == []
    )


def test_memory_stays_bounded_when_batches_share_a_dictionary():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    text = 10_000 * f" {30 * 'x'}"
    baseline_bytes = pa.total_allocated_bytes()
    batches = (pa.array([text]) for _ in range(12))
    expected = encode_texts([text])[0][:-4]
    num_matches = 0
    for ids, _ in tokens._encode_by_word(
        tokenizer, tokens._token_byte_lengths(tokenizer), batches
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < 6 * len(text)
        num_matches += ids.tobytes() == expected
    assert num_matches == 12
