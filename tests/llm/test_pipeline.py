"""Check that each pipeline stage removes its target documents and leaves clean ones unchanged."""

import numpy as np
from pyspark.sql.functions import length, upper
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import random_text, table
from tests.llm.test_packing import tokenizer_file
from tests.support.tables import values

LABELS = "doc_id long, quality int"
ITEMS = "item_id long, text string"


def test_bad_documents_are_dropped_at_the_expected_stage(spark, tmp_path):
    passage = random_text("passage", 60, 20)
    benchmark_text = random_text("item", 30)
    # Uppercase texts are synthetic low-quality documents.
    texts = {n: random_text(n, 200) for n in range(40)} | {
        n: random_text(n, 200).upper() for n in range(40, 60)
    }
    texts |= {
        100: f"{random_text(100, 80)}\n{passage}",
        101: f"{passage}\n{random_text(101, 80)}",
        102: texts[0],
        103: texts[1] + " more",
        104: f"{random_text(104, 80)} {benchmark_text}",
        105: random_text(105, 400, 20),
        106: f"{random_text(105, 380, 20)}\n{random_text(106, 20)}",
    }
    docs_df = table(spark, texts.items()).withColumn(
        "n_chars", length("text").cast("long")
    )
    labels_df = table(spark, [(n, int(n < 40)) for n in range(5, 55)], LABELS)
    source = {
        "documents": docs_df,
        "labels": labels_df,
        "benchmark": table(spark, [(1, benchmark_text)], ITEMS),
    }
    packed_df = corpus_pipeline.run_pipeline(spark, source, str(tmp_path))

    remaining_ids = set(texts)
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, (range(40, 60), [102], [103, 106], [104])
    ):
        stage_df, remaining_ids = spark.read.parquet(
            f"{tmp_path}/{stage_name}"
        ), remaining_ids - set(dropped_ids)
        assert (stage_df.dtypes, values(stage_df, "doc_id")) == (
            docs_df.dtypes,
            sorted(remaining_ids),
        )
    texts[101] = random_text(101, 80)
    assert values(stage_df, *docs_df.columns) == [
        (n, texts[n], len(texts[n])) for n in sorted(remaining_ids)
    ]
    assert set(values(packed_df, "doc_id")) == remaining_ids
    sequences = values(spark.read.parquet(f"{tmp_path}/sequences"), "ids", "offsets")
    pieces = [
        piece[:-1].tolist()
        for ids, offsets in sequences
        for piece in np.split(np.frombuffer(ids, "<u4"), offsets[1:])
    ]
    decoded = Tokenizer.from_file(str(tokenizer_file())).decode_batch(pieces)
    assert sorted(decoded) == sorted(texts[n] for n in remaining_ids)
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING, None) is None


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, tmp_path):
    labels_df = table(spark, [(None, 1), (1, None), (-1, 0), (-1, 0)], LABELS)
    source = {"labels": labels_df, "benchmark": table(spark, [(None, None)], ITEMS)}
    packed_df = corpus_pipeline.run_pipeline(
        spark, {**source, "documents": odd_docs}, str(tmp_path)
    )
    assert (
        spark.read.parquet(f"{tmp_path}/{corpus_pipeline.STAGES[-2][0]}").dtypes
        == odd_docs.dtypes
    )
    assert values(packed_df.filter("piece = 0"), "doc_id") == [
        None,
        -7,
        1,
        3,
        4,
        5,
        6,
        8,
        2**63 - 1,
    ]
    assert (
        corpus_pipeline.run_pipeline(spark, {**source, "documents": no_docs}).collect()
        == []
    )


def test_quality_filter_classifies_edge_case_rows_by_text(spark, odd_docs, settings):
    settings({corpus_pipeline.BATCH_SETTING: "1m"})
    # Uppercase texts are synthetic low-quality documents.
    texts = [
        random_text(n, 40) if n < 30 else random_text(n, 40).upper() for n in range(60)
    ]
    labels_df = table(spark, [(n, int(n < 30)) for n in range(60)], LABELS)
    source = {"documents": table(spark, enumerate(texts)), "labels": labels_df}
    filtered_df = corpus_pipeline.filter_quality(spark, odd_docs, source)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert values(filtered_df.filter("doc_id IN (1, 2, 3, 8)"), "doc_id") == [
        1,
        1,
        2,
        3,
        3,
        8,
    ]
    assert (
        filtered_df.filter("doc_id = 4").count()
        == filtered_df.filter("doc_id = 5").count()
    )
    uppercase_df = odd_docs.filter("doc_id IN (1, 2, 3, 8)").withColumn(
        "text", upper("text")
    )
    assert corpus_pipeline.filter_quality(spark, uppercase_df, source).isEmpty()
