"""Pipeline that builds a deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves its input columns. Edge cases are handled as documented by each
stage's operator, and all stages accept an empty table.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from martkit.cli import main
from martkit.llm import jobs
from martkit.llm.exact_dedup import drop_exact_duplicates
from martkit.llm.language_id import drop_rejected, train_language_model
from martkit.llm.mixing import MixConfig, cyclic_weights, mix_corpus
from martkit.llm.simhash import drop_near_duplicates
from martkit.session import materialize, create_small_dataframe
from martkit.sources import filesystem
from martkit.sources.warehouse import Warehouse


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return drop_rejected(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate documents to meet each source's budget. Repeated rows keep their id."""
    mix_config = MixConfig(cyclic_weights(docs, jobs.SOURCE_WEIGHTS))
    return mix_corpus(
        docs, mix_config, length="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids for each row, with digests to verify the encode/decode round trip."""
    return jobs.encode_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def build_corpus(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Publish each stage's output as a table and report input and output row counts.

    Tables are named after their stage. An interrupted build resumes after the last published stage.
    Raises ValueError if the warehouse was started with a different input folder or document count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    docs = jobs.read_corpus_table(spark, data_dir)
    source = {filesystem.qualify_path(spark, data_dir): docs.count()}
    if warehouse.release_no and warehouse.progress != source:
        raise ValueError(
            f"{warehouse_dir} was begun from {warehouse.progress}, not from {source}"
        )
    warehouse.progress, report = source, []
    for step, (name, stage) in enumerate(STAGES, start=1):
        if not warehouse.has(name):
            warehouse.write(name, stage(spark, docs, data_dir))
            warehouse.publish()
        input_docs, docs = docs, warehouse.read(name)
        report.append((step, name, input_docs.count(), docs.count()))
    return create_small_dataframe(
        spark, "step int, stage string, rows_in bigint, rows_out bigint", report
    )


if __name__ == "__main__":
    sys.exit(main(jobs={"build_corpus": build_corpus}))
