"""Jobs that run each corpus operator on the tables in a data folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from barograph.llm import (
    decontamination,
    language_id,
    packing,
    simhash,
    top_k,
    toxicity,
    warc,
)
from barograph.llm.frames import text_bytes
from barograph.llm.license_scan import scan_licenses
from barograph.llm.spans import covered_bytes, remove_spans
from barograph.llm.suffix_dedup import find_repeats
from barograph.llm.tokenizing import read_tokenizer
from barograph.llm.url_filter import apply_url_rules
from barograph.runtime import resolve_output_folder, create_local_dataframe
from barograph.sources.tables import read_table, table_path
from barograph.storage.files import Location

# Each URL rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
MIN_REPEAT_BYTES = 400
LEAK_WINDOW_WORDS = 10
NEAR_DUPLICATES = simhash.SimHash(shingle_words=4, max_distance=4)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
VECTOR_SCALE = 256
QUERY_EVERY = 50
N_NEIGHBOURS = 5
TOXICITY_THRESHOLD = 0.3

_MIN_SPLIT_BYTES = 4 << 20


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to yield one input split per core."""
    documents = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    _, n_bytes = Location(spark, table_path(data_dir, "documents")).size()
    return (
        documents.repartition(n_cores, "doc_id")
        if n_bytes < n_cores * _MIN_SPLIT_BYTES
        else documents
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_documents(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 400-byte substrings, and hash the remaining text."""
    text = text_bytes("text")
    spans = col("repeated_spans")
    return find_repeats(_read_texts(spark, data_dir), MIN_REPEAT_BYTES).select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        covered_bytes(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_spans(text, spans, whole_characters=False), 256).alias(
            "kept_sha256"
        ),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence notice, its containment score and all licences detected."""
    documents = _read_texts(spark, data_dir)
    ranked = sort_array(
        collect_list(struct(-col("containment"), "word_no", "license", "containment"))
    )
    matches = (
        scan_licenses(documents)
        .groupBy("doc_id")
        .agg(ranked.alias("matches"))
        .withColumnRenamed("doc_id", "of")
    )
    best_match = get("matches", 0)
    return documents.join(matches, col("doc_id").eqNullSafe(col("of")), "left").select(
        "doc_id",
        *(
            best_match[name].alias(name)
            for name in ("license", "containment", "word_no")
        ),
        coalesce(array_size("matches"), lit(0)).alias("n_licenses"),
        concat_ws(",", sort_array("matches.license")).alias("licenses"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching items."""
    benchmark = decontamination.Benchmark(
        read_table(spark, data_dir, "benchmark"), LEAK_WINDOW_WORDS
    )
    return decontamination.find_contamination(
        _read_texts(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def build_token_chunks(documents: DataFrame) -> DataFrame:
    """Tokenise documents into chunks of token ids for packing, with a checksum per chunk."""
    chunks = packing.tokenise_and_chunk(
        documents, read_tokenizer(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "copy_no",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token training sequences and return each chunk's position."""
    return packing.pack_chunks(
        build_token_chunks(_read_texts(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    ).drop("copy_no")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, then read them back and return each record's metadata."""
    staging_dir = resolve_output_folder(spark)
    archive_dir = resolve_output_folder(spark, output_dir)
    warc.write_archives(read_table(spark, data_dir, "pages"), staging_dir)
    warc.deduplicate_archives(spark, staging_dir, archive_dir, min_bytes=0)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).select(
        "page_id",
        col("original.stored_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id transitively linked to it by Hamming distance <= 4."""
    groups = simhash.find_near_duplicate_groups(
        _read_texts(spark, data_dir), NEAR_DUPLICATES
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantised inner product, excluding self-matches."""
    vectors = top_k.quantise(read_table(spark, data_dir, "embeddings"), VECTOR_SCALE)
    queries = vectors.where(col("id") % QUERY_EVERY == 0)
    return top_k.search(
        top_k.build_index(vectors), queries, N_NEIGHBOURS
    ).withColumnRenamed("id", "vec_id")


def fit_language_prototypes(documents: DataFrame) -> language_id.Prototypes:
    """Fit language prototypes on 80% of the documents, holding out the rest for evaluation."""
    return language_id.fit_prototypes(documents.where(~_in_fold(0, 5)))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it was held out from training."""
    prototypes = fit_language_prototypes(_read_documents(spark, data_dir))
    predictions = language_id.identify_languages(
        _read_texts(spark, data_dir), prototypes
    )
    return predictions.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels; the rest are held out."""
    documents = _read_texts(spark, data_dir)
    held_out = _in_fold(2, 4)
    examples = toxicity.sample_labelled_examples(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(examples), TOXICITY_THRESHOLD
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        repeated_substrings,
        license_notices,
        benchmark_leaks,
        packed_sequences,
        archived_pages,
        simhash_groups,
        nearest_vectors,
        predicted_languages,
        toxicity_scores,
    )
}
