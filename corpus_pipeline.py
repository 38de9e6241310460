"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` holds any
auxiliary tables. All stages but the last preserve the columns of ``docs``. Extra columns pass through, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barograph.llm import jobs
from barograph.llm.decontamination import Benchmark, decontaminate
from barograph.llm.frames import materialise
from barograph.llm.language_id import keep_known_languages
from barograph.llm.packing import pack_chunks
from barograph.llm.simhash import drop_near_duplicates
from barograph.llm.suffix_dedup import remove_repeats
from barograph.sources.tables import read_table

# 50 words at 5 bytes each, so any longer repeated passage of typical prose counts as a duplicate.
MIN_PASSAGE_BYTES = 250


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, since passages may have been removed from ``text``."""
    dtype = dict(docs.dtypes).get("n_chars")
    return docs.withColumn("n_chars", length("text").cast(dtype)) if dtype else docs


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents, labelled or not, that match a language learned from the ``lang`` column.

    Texts that are null, empty or contain no letters are dropped. Duplicate rows are all kept or all dropped.
    """
    return keep_known_languages(docs, jobs.fit_language_prototypes(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the lowest ID (nulls last) in each cluster.

    Exact duplicates belong to the same cluster, and all null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, jobs.NEAR_DUPLICATES)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate passages over roughly 50 words, and drop documents left blank.

    Null, empty and short texts are unchanged. If duplicate rows are long enough, every copy is dropped.
    """
    return _recompute_n_chars(remove_repeats(docs, MIN_PASSAGE_BYTES))


def cut_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in the ``benchmark`` table in ``sf_dir``, and drop mostly contaminated documents.

    Null and empty texts are unchanged. Duplicate rows are treated identically.
    """
    return _recompute_n_chars(
        decontaminate(
            docs,
            Benchmark(read_table(spark, sf_dir, "benchmark"), jobs.LEAK_WINDOW_WORDS),
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row, returning each chunk with its token ``ids`` and its position in a sequence.

    A null or empty text yields only the end-of-document token. ``packing.assemble_sequences`` concatenates the chunks.
    """
    return pack_chunks(jobs.build_token_chunks(docs), jobs.SEQUENCE_TOKENS).drop(
        "copy_no"
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materialising each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
