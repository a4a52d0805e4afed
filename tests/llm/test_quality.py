import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetlens.llm.arrays import GOLDEN_RATIO_64
from fleetlens.llm.quality import (
    BUCKET_BITS,
    QualityModel,
    sample_training_examples,
    train_quality_model,
)
from fleetlens.llm.queries import document_quality
from fleetlens.llm.words import split_words
from fleetlens.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, table
from tests.support.tables import collect_dicts, read_parquet_rows, values

LABELLED_SCHEMA = "text string, label int"


@pytest.fixture(scope="module")
def scores(spark, sample_data):
    return {
        row["doc_id"]: row
        for row in collect_dicts(document_quality(spark, sample_data))
    }


@pytest.fixture(scope="module")
def model(spark):
    # Uppercase texts are synthetic low-quality documents.
    rows = [
        (random_text(n, 40).upper(), 0) if n % 4 == 0 else (random_text(n, 40), 1)
        for n in range(80)
    ]
    return train_quality_model(
        table(spark, [*rows, ("a", None), ("b", 7), (None, 0)], LABELLED_SCHEMA)
    )


def test_held_out_recall_is_high_for_both_classes(scores, sample_data):
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out_labels = [
        row
        for row in read_parquet_rows(sample_data, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        predicted = [
            scores[row["doc_id"]]["predicted"]
            for row in held_out_labels
            if row["quality"] == quality
        ]
        assert predicted.count(quality) >= 0.9 * len(predicted) > 0


def test_held_out_labels_do_not_leak_into_training(spark, scores, sample_data):
    flipped_quality = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = read_table(spark, sample_data, "labels").withColumn(
        "quality", flipped_quality
    )
    source = {"labels": labels_df, "documents": sample_data / "documents.parquet"}
    assert {
        row["doc_id"]: row for row in collect_dicts(document_quality(spark, source))
    } == scores


def test_score_depends_only_on_the_full_text(spark, model):
    clean_text = random_text("new", 300)
    mostly_junk = random_text("new", 300) + random_text("tail", 50_000).upper()
    docs_df = table(
        spark, enumerate([clean_text, mostly_junk, "", clean_text, None])
    ).coalesce(1)
    score_by_id = dict(
        values(docs_df.withColumn("score", model.score("text")), "doc_id", "score")
    )
    assert score_by_id[1] < 0.1 < 0.9 < score_by_id[0] == score_by_id[3]
    assert score_by_id[2] == score_by_id[4]


def test_only_valid_labels_count_towards_sample_limit(spark, odd_docs):
    rows = [(1, 1), (1, 1), (3, 0), (4, 0), (5, None), (6, 7), (None, 1)]
    labels_df = table(
        spark, rows + [(n, 1) for n in range(100, 200)], "doc_id long, label int"
    )
    sampled_rows = values(
        sample_training_examples(odd_docs, labels_df, max_labels=3), "text", "label"
    )
    expected = {
        (text, int(doc_id == 1))
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id in (1, 3, 4)
    }
    assert (set(sampled_rows), len(sampled_rows)) == (expected, len(expected))


def test_sample_is_bounded_deterministic_and_uses_broadcast_join(
    spark, settings, plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def draw_sample(num_partitions):
        ids_df = spark.range(0, 500, 1, num_partitions).toDF("doc_id")
        docs_df = ids_df.withColumn("text", F.hex("doc_id"))
        return sample_training_examples(
            docs_df, ids_df.withColumn("label", col("doc_id") % 2), max_labels=20
        )

    sample_df = draw_sample(1)
    assert re.findall(r"(\w+Join) Inner", plans.leading_to(sample_df)) == [
        "BroadcastHashJoin"
    ]
    assert sample_df.count() == 20 and values(sample_df, "text") == values(
        draw_sample(7), "text"
    )


def test_handles_edge_case_rows(spark, model, odd_docs, no_docs):
    actual = values(odd_docs.withColumn("score", model.score("text")), "score")
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in actual
    )
    assert no_docs.select(model.score("text")).collect() == []
    untrained_model = train_quality_model(table(spark, [], LABELLED_SCHEMA))
    assert set(
        values(odd_docs.withColumn("score", untrained_model.score("text")), "score")
    ) == {0.5}


def test_scores_match_reference_softmax_over_mean_pooled_features(spark):
    rng = np.random.default_rng(1)
    shift = 64 - BUCKET_BITS
    random_model = QualityModel(
        *(rng.normal(size=size) for size in ((1 << BUCKET_BITS, 3), (3, 2), 2))
    )

    def compute_reference_score(text: str) -> float:
        word_hashes = split_words(pa.array([text]), fold_case=False).hashes.tolist()
        word_buckets = [
            0 if current == previous else current >> shift
            for previous, current in zip([0, *word_hashes], word_hashes)
        ]
        buckets = 18 * [1, *word_buckets]
        text_bytes = f"{text}\n".encode()
        for size in (2, 3, 4):
            for ngram in (
                text_bytes[start : start + size] for start in range(len(text_bytes))
            ):
                ngram_hash = (
                    int.from_bytes(ngram, "little") * int(GOLDEN_RATIO_64) % 2**64
                )
                buckets.append(ngram_hash >> shift if len(ngram) == size else 2)
        exp_logits = np.exp(
            random_model.vectors[buckets].mean(axis=0) @ random_model.output
            + random_model.bias
        )
        return exp_logits[1] / exp_logits.sum()

    texts = ["", "a", "so so so", "École 📦\n\tnext line", random_text(1, 300)]
    scored_df = table(spark, enumerate(texts)).select(
        "doc_id", random_model.score("text").alias("score")
    )
    actual = [score for _, score in values(scored_df, "doc_id", "score")]
    assert actual == pytest.approx(list(map(compute_reference_score, texts)))
