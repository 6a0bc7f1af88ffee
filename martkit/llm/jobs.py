"""Corpus jobs, each applying one operator to a full table and reporting one row per input.

Tables are read from `<data_dir>/<table>.parquet`: `documents` (doc_id, text, lang, source),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html). Jobs that can be expressed in
plain SQL have an equivalent `<job>.sql` in this directory.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lit,
    log1p,
    lower,
    lpad,
    sha2,
    size,
)

from martkit.llm import bpe, neighbours, warc, web_pages
from martkit.llm.columns import utf8_bytes
from martkit.llm.exact_dedup import mark_exact_duplicates
from martkit.llm.language_id import identify_languages, train_language_model
from martkit.llm.licenses import distinct_labels, scan_licenses
from martkit.llm.mixing import MixConfig, cyclic_weights, plan_mix
from martkit.llm.sharding import assign_kd_shards
from martkit.llm.simhash import simhash_groups
from martkit.llm.token_counts import count_tokens
from martkit.llm.vocabulary import resolve_tokenizer_path
from martkit.session import new_scratch_path

__all__ = [
    "shard_documents",
    "predict_languages",
    "find_nearest_neighbours",
    "encode_documents",
    "mix_sources",
    "count_document_tokens",
    "group_near_duplicates",
    "archive_pages",
    "group_exact_duplicates",
    "report_licenses",
]

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Partition documents by source, language and length into shards of similar byte size.

    Shards are balanced by bytes, so `law` is always `bytes`. Increasing the shard count requires
    a full reshard, so `grown_shard` is null.
    """
    dimensions = ["source", "lang", log1p(length(utf8_bytes("text")))]
    sharded = assign_kd_shards(
        read_corpus_table(spark, data_dir), dimensions, shards=shards
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def predict_languages(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Train with one of `folds` folds held out, then predict the language of every document."""
    documents = read_corpus_table(spark, data_dir)
    held_out = crc32(utf8_bytes(col("doc_id").cast("string"))) % folds == 0
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    prediction_cols = ("lang_pred", "score", "rejected", "bits")
    return predictions.select("doc_id", held_out.alias("held_out"), *prediction_cols)


def find_nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    return neighbours.search(neighbours.build_index(embeddings, k=k), queries, k=k)


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through BPE and return digests of the tokens and decoded bytes."""
    documents = read_corpus_table(spark, data_dir)
    return encode_with_digests(documents, tokenizer_dir).drop("token_ids")


def encode_with_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed `token_ids` with SHA-256 digests of the ids and of the decoded bytes."""
    ranks = resolve_tokenizer_path(RANKS_FILE, tokenizer_dir)
    return bpe.encode(
        documents, ranks, packed=True, with_offsets=False, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def mix_sources(
    spark: SparkSession, data_dir: str, max_epochs: int = 3, seed: int = 0
) -> DataFrame:
    """Plan a data mix the size of the corpus, with source weights cycling through 1, 2 and 3."""
    documents = read_corpus_table(spark, data_dir)
    config = MixConfig(
        cyclic_weights(documents, SOURCE_WEIGHTS), max_epochs=max_epochs, seed=seed
    )
    plan = plan_mix(documents, config)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1_024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length `limit`."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    token_counts = count_tokens(read_corpus_table(spark, data_dir), tokenizer_path)
    return token_counts.withColumn("over_limit", col("n_tokens") > limit)


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicate documents into connected components by SimHash Hamming distance."""
    documents = read_corpus_table(spark, data_dir)
    groups = simhash_groups(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    captured_on: date = date(2024, 12, 31),
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return one row per page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    chunks = web_pages.pages_to_chunks(pages, datetime.combine(captured_on, time()))
    archives = warc.write_archives(
        chunks, archive_dir or new_scratch_path(spark, "warc")
    )
    return web_pages.parse_archived_pages(warc.read_chunks(archives))


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical documents and mark the largest id in each group as the one to keep."""
    digest = sha2(utf8_bytes("text"), 256).alias("text_sha256")
    return mark_exact_duplicates(
        read_corpus_table(spark, data_dir), keep="largest", carry=[digest]
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences it mentions or quotes.

    The base columns give the count and word positions of plain GPL, Apache, CC BY and MIT mentions.
    """
    base_detections = F.filter("detections", lambda detection: detection["base"])
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        array_join(distinct_labels(base_detections), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )
