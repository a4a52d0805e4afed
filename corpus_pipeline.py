"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the source table directory. All but
the last preserve the input columns, whatever their names. Every stage processes full texts of any
length and accepts an empty DataFrame.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.decontamination import drop_contaminated
from fleetlens.llm.line_dedup import drop_repeated_lines, find_original_texts
from fleetlens.llm.minhash import drop_near_duplicates
from fleetlens.llm.packing import assemble_sequences, pack_pieces
from fleetlens.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    document_pieces,
    fit_quality_model,
)
from fleetlens.llm.signatures import MinHash
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sources.tables import read_table

# With long texts, a default Arrow batch uses tens of megabytes in both the JVM and Python worker.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to lower the session's Arrow batch size, unless it is already set."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the source labels.

    Rows are scored on text only, with null treated as empty. The threshold is inclusive. If there
    are no usable labels, all rows are kept.
    """
    return docs.filter(
        fit_quality_model(spark, sf_dir).score("text") >= QUALITY_THRESHOLD
    )


@in_small_batches
def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents left with no words as a result.

    Each sequence is kept in the document with the smallest id (nulls last). Null and empty texts
    are kept, and duplicate rows are processed identically.
    """
    return drop_repeated_lines(docs)


@in_small_batches
def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group that shares 80% of its five-word shingles.

    Line deduplication reduces a near-duplicate to the lines that differ, so documents it modified
    are also compared by their original text. Duplicate rows are reduced to one. Null or empty
    texts and rows with a null id never match as near-duplicates.
    """
    originals_df = materialize(
        find_original_texts(docs, read_table(spark, sf_dir, "documents"))
    )
    return drop_near_duplicates(
        docs, MinHash(shingle_words=5, threshold=0.8), versions=originals_df
    )


@in_small_batches
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the source benchmark.

    Each row is evaluated on its own text, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and position in a training sequence.

    A null or empty text yields a single end token. Duplicate rows are packed separately.
    """
    return pack_pieces(document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``output`` and reading it back.

    Returns the packed chunks. Also writes ``sequences``, with one row per training sequence.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    has_custom_batch_size = spark.conf.get(BATCH_SETTING, None) is not None
    try:
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
            docs = spark.read.parquet(f"{output_dir}/{name}")
    finally:
        if not has_custom_batch_size:
            spark.conf.unset(BATCH_SETTING)
    assemble_sequences(docs).write.parquet(f"{output_dir}/sequences")
    return docs
