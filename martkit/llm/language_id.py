"""Language identification using character language models, with calibrated rejection.

Each language has a Kneser-Ney model, and the prediction is the language with the lowest bits per
character. A fifth of the training sample is held out to calibrate the confidence score (from the
margin over the runner-up) and the rejection threshold (in excess bits per character).
"""

import json
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    least,
    lit,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from martkit.functions import ColumnOrName, as_column
from martkit.llm.buffers import (
    WINDOW_BYTES,
    Texts,
    sizes_to_offsets,
    split_ranges_by_size,
)
from martkit.llm.columns import sanitize_utf8
from martkit.llm.kneser_ney import (
    ALPHABET_SIZE,
    MODEL_COLUMNS,
    CharacterModel,
    is_letter,
    ngrams,
)
from martkit.llm.workers import Batches, map_batches, prepare_workers
from martkit.session import materialize
from martkit.sources import filesystem

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_HOLDOUT_INTERVAL = 5
# Sum bits in fixed point so that a text's score does not depend on other rows in the batch.
_STEPS_PER_BIT = 1 << 12
# Text length at which sampling noise affects bits per character as much as the topic does.
_SHRINKAGE_LENGTH = 200
# Never reject a text that is less than this many bits per character above the baseline.
_MIN_EXCESS_BITS = 1.5
# Default baseline for languages with no calibration data: half the cost of an unseen letter.
_UNCALIBRATED_BITS = np.log2(ALPHABET_SIZE) / 2
_MODELS_SCHEMA = f"lang string, {MODEL_COLUMNS}"
_PREDICTION_SCHEMA = """
    lang_pred string, score double, rejected boolean, bits double, lead double, symbols bigint"""


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models and their calibration parameters."""

    models: dict[str, CharacterModel]
    order: int
    usual_bits: dict[str, float]
    max_excess: float = _MIN_EXCESS_BITS
    sharpness: float = 1.0


def train_language_model(
    labelled: DataFrame,
    *,
    order: int = 4,
    sample_rows: int = 5_000,
    max_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.001,
    text: ColumnOrName = "text",
    lang: ColumnOrName = "lang",
) -> LanguageModel:
    """Train on up to `sample_rows` distinct, untruncated texts per language, sampled by hash.

    A language with fewer distinct texts contributes all of them, regardless of duplicates.

    All training n-grams contribute to the estimate. The highest order is then pruned to the most
    frequent n-grams, with `max_ngrams` split evenly across languages, and the pruned mass backs off
    to the lower orders. Lower orders are not pruned, so they grow with sample and alphabet size.

    At most about `false_rejection_rate` of texts in known languages are rejected. Rows with a null
    label or no letters are ignored; if no rows remain, the model has no languages.
    """
    if order < 2:
        raise ValueError("a character model needs n-grams of at least two symbols")
    df = labelled.select(as_column(lang).cast("string"), sanitize_utf8(text)).toDF(
        "lang", "text"
    )
    sample = _sample_per_language(df.where("lang IS NOT NULL"), sample_rows)
    model = LanguageModel(
        _fit_character_models(sample.where("NOT held_back"), order, max_ngrams),
        order,
        {},
    )
    return _calibrate(model, sample.where("held_back"), false_rejection_rate)


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save `model` to a new directory for reuse on other corpora, including unlabelled ones."""
    schema = StructType.fromDDL(_MODELS_SCHEMA)
    tables = [_model_to_table(*item) for item in model.models.items()]
    models_df = spark.createDataFrame(
        pa.concat_tables(tables) if tables else [], schema
    )
    models_df.write.mode("errorifexists").parquet(f"{path}/ngrams")
    calibration = {
        name: value for name, value in vars(model).items() if name != "models"
    }
    filesystem.create_file(
        spark, f"{path}/calibration.json", json.dumps(calibration).encode()
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by `save_language_model`. Predictions match the original exactly."""
    calibration = json.loads(filesystem.read_text(spark, f"{path}/calibration.json"))
    models = _models_from_table(spark.read.parquet(f"{path}/ngrams").toArrow())
    return LanguageModel(models, **calibration)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Classify each full text, returning (doc_id, lang_pred, score, rejected, bits, lead, symbols).

    `bits` is the cross-entropy per symbol under `lang_pred`, and `lead` is the margin over the
    runner-up; ties go to the first language by name. `score` is the probability that `lang_pred` is
    the best of the known languages. `rejected` is true when even that language is a poor fit.

    Null texts and texts with no letters are `und`, score 0 and are rejected. If the model has no
    languages, other texts are also `und` but not rejected. Null ids and duplicate rows are kept.
    """
    prediction = _prediction_column(documents.sparkSession, model, text).alias(
        "verdict"
    )
    predictions = documents.select(as_column(doc_id).alias("doc_id"), prediction)
    return predictions.select("doc_id", "verdict.*")


def drop_rejected(
    documents: DataFrame, model: LanguageModel, *, text: ColumnOrName = "text"
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, preserving all input columns."""
    return documents.where(
        ~_prediction_column(documents.sparkSession, model, text)["rejected"]
    )


def _prediction_column(
    spark: SparkSession, model: LanguageModel, text: ColumnOrName
) -> Column:
    """Build a _PREDICTION_SCHEMA struct column. Only the text is sent to the Python workers."""
    prepare_workers(spark)
    bc_model = spark.sparkContext.broadcast(model)
    schema = StructType.fromDDL(_PREDICTION_SCHEMA)

    @arrow_udf(schema)
    def predict(texts: pa.Array) -> pa.Array:
        spans = split_ranges_by_size(Texts.of(texts).offsets, WINDOW_BYTES)
        preds = (
            _predict_batch(Texts.of(texts[start:end]), bc_model.value)
            for start, end in spans
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(cols, schema.names) for cols in preds]
        )

    # Mark as nondeterministic, or the optimizer may copy the UDF into a filter and run it twice.
    return predict.asNondeterministic()(sanitize_utf8(text))


def _sample_per_language(df: DataFrame, sample_rows: int) -> DataFrame:
    """Sample up to `sample_rows` distinct texts with letters per language, flagging a holdout."""
    keyed = df.where(col("text").rlike(r"\p{L}")).withColumn(
        "key", xxhash64("lang", "text")
    )
    keys = materialize(keyed.select("lang", "key").distinct(), "language-keys")
    smallest = _smallest_keys(keys, sample_rows)
    bounds = smallest.groupBy("lang").agg(
        F.min("key").alias("first"), F.max("key").alias("last")
    )
    selected = _join_language_stats(keyed, bounds).where("key <= last")
    # Always train on each language's first text and, if it has more than one, hold out its last.
    is_holdout = expr(f"key != first AND (key = last OR key % {_HOLDOUT_INTERVAL} = 0)")
    # Deduplication starts map-side, so a heavily duplicated text does not skew the shuffle.
    sample = selected.select("lang", "text", is_holdout.alias("held_back")).distinct()
    return materialize(sample, "language-sample")


def _smallest_keys(keys: DataFrame, sample_rows: int) -> DataFrame:
    """Return the `sample_rows` smallest of each language's distinct `keys`, without a full sort.

    Prefilters by hash threshold, then ranks the candidates for an exact result. If any language
    has too few candidates, retries with double the sampling rate.
    """
    counts = keys.groupBy("lang").count()
    with_counts = _join_language_stats(keys, counts)
    target_count = counts.agg(F.sum(least("count", lit(sample_rows)))).first()[0] or 0
    normalized_hash = col("key") / 2.0**64 + 0.5
    rank = row_number().over(Window.partitionBy("lang").orderBy("key"))
    expected_rows = 1.1 * sample_rows
    while True:
        candidates = with_counts.where(normalized_hash * col("count") <= expected_rows)
        smallest = candidates.withColumn("rank", rank).where(col("rank") <= sample_rows)
        if smallest.count() >= target_count:
            return smallest.select("lang", "key")
        expected_rows *= 2


def _join_language_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Broadcast join per-language `stats` to `df`, raising if they exceed MAX_LANGUAGES rows."""
    table = stats.limit(MAX_LANGUAGES + 1).toArrow()
    if len(table) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    return df.join(broadcast(df.sparkSession.createDataFrame(table)), "lang")


def _fit_character_models(
    df: DataFrame, order: int, max_ngrams: int
) -> dict[str, CharacterModel]:
    """Count n-grams across executors, then fit each language's model in a single task."""

    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = Texts.of(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for chunk in ngrams(texts, order):
                    grams = pa.FixedSizeListArray.from_arrays(
                        chunk.distinct.ravel(), order
                    )
                    columns = {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams.cast(pa.list_(pa.int32())),
                        "count": np.bincount(chunk.which),
                    }
                    yield pa.record_batch(columns)

    def fit(top_grams: pa.Table, lower_grams: pa.Table) -> pa.Table:
        language = lower_grams["lang"][0].as_py()
        model = CharacterModel.estimate(*_grams_and_counts(lower_grams, order - 1))
        totals = top_grams["total"].to_numpy()
        model = model.extended(
            *_grams_and_counts(top_grams, order), totals, *rare_counts[language]
        )
        return _model_to_table(language, model)

    partial_counts = map_batches(
        df, count_ngrams, "lang string, gram array<int>, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    counts = materialize(counts, "language-ngrams")
    rare_counts_df = counts.groupBy("lang").agg(
        *[count_if(col("count") == n) for n in (1, 2)]
    )
    rare_counts = {language: (n1, n2) for language, n1, n2 in rare_counts_df.collect()}
    # Lower orders use continuation counts: the number of distinct preceding symbols.
    suffixes = counts.select("lang", F.slice("gram", 2, order - 1)).toDF("lang", "gram")
    lower_grams = suffixes.groupBy("lang", "gram").count()
    total = F.sum("count").over(
        Window.partitionBy("lang", F.slice("gram", 1, order - 1))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    ranked = counts.withColumn("total", total).withColumn("rank", rank)
    top_grams = ranked.where(col("rank") <= max_ngrams // (len(rare_counts) or 1)).drop(
        "rank"
    )
    by_language = top_grams.groupBy("lang").cogroup(lower_grams.groupBy("lang"))
    return _models_from_table(by_language.applyInArrow(fit, _MODELS_SCHEMA).toArrow())


def _grams_and_counts(table: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    grams = table["gram"].combine_chunks().flatten().to_numpy().astype(np.uint32)
    return grams.reshape(-1, order), table["count"].to_numpy()


def _model_to_table(language: str, model: CharacterModel) -> pa.Table:
    table = model.to_table()
    return table.add_column(0, "lang", pa.repeat(language, len(table)))


def _models_from_table(table: pa.Table) -> dict[str, CharacterModel]:
    return {
        language: CharacterModel.from_table(
            table.filter(pc.equal(table["lang"], language))
        )
        for language in sorted(table["lang"].unique().to_pylist())
    }


def _calibrate(
    model: LanguageModel, holdout: DataFrame, rejection_rate: float
) -> LanguageModel:
    predictions = (
        identify_languages(holdout, model, doc_id="lang").toArrow().to_pandas()
    )
    is_correct = predictions["doc_id"] == predictions["lang_pred"]
    if not is_correct.any():
        return model
    correct = predictions[is_correct]
    medians = correct.groupby("lang_pred")["bits"].median()
    excess = _shrink_by_length(
        correct["bits"] - correct["lang_pred"].map(medians), correct["symbols"]
    )
    max_excess = max(
        _MIN_EXCESS_BITS, np.quantile(excess, 1 - rejection_rate, method="higher")
    )

    # Platt scaling, with smoothed targets so the slope stays finite at 100% holdout accuracy.
    margins = _shrink_by_length(predictions["lead"], predictions["symbols"]).to_numpy()
    targets = np.where(
        is_correct, 1 - 1 / (is_correct.sum() + 2), 1 / ((~is_correct).sum() + 2)
    )

    def log_loss(slope: float) -> float:
        return np.sum(np.logaddexp(0, slope * margins) - targets * slope * margins)

    sharpness = min(np.geomspace(0.1, 100, 61), key=log_loss)
    return replace(
        model, usual_bits=medians.to_dict(), max_excess=max_excess, sharpness=sharpness
    )


def _shrink_by_length(difference: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Shrink a bits-per-symbol difference toward zero for short texts, where it may be noise."""
    return difference * np.sqrt(lengths / (lengths + _SHRINKAGE_LENGTH))


def _predict_batch(texts: Texts, model: LanguageModel) -> list:
    """Compute the _PREDICTION_SCHEMA columns for a batch of texts."""
    letter_counts, lengths, *quantized_bits = _score_texts(texts, model)
    # `und` is a fallback with a cost so high that it is chosen only if there is no other language.
    labels = [*model.models, UNDETERMINED, UNDETERMINED]
    bits = np.full((len(labels), len(lengths)), 1_000.0)
    for lang_index, total in enumerate(quantized_bits):
        bits[lang_index] = total / _STEPS_PER_BIT / np.maximum(lengths, 1)
    best = np.where(letter_counts > 0, bits.argmin(axis=0), len(model.models))
    best_bits, second_bits = np.partition(bits, 1, axis=0)[:2]
    is_unknown = best >= len(model.models)
    baseline = np.array(
        [model.usual_bits.get(label, _UNCALIBRATED_BITS) for label in labels]
    )[best]
    is_outlier = (
        _shrink_by_length(np.maximum(best_bits - baseline, 0), lengths)
        > model.max_excess
    )
    score = 1 / (
        1
        + np.exp(-model.sharpness * _shrink_by_length(second_bits - best_bits, lengths))
    )
    return [
        pa.array(labels).take(best),
        np.where(is_unknown, 0.0, score),
        np.where(is_unknown, letter_counts == 0, is_outlier),
        pa.array(best_bits, mask=is_unknown),
        pa.array(second_bits - best_bits, mask=is_unknown),
        lengths,
    ]


def _score_texts(texts: Texts, model: LanguageModel) -> np.ndarray:
    """Return each text's letter count, symbol count and total fixed-point bits per language."""
    totals = np.zeros((2 + len(model.models), len(texts.offsets) - 1), np.int64)
    for chunk in ngrams(texts, model.order):
        rows = slice(chunk.first_row, chunk.first_row + len(chunk.bounds) - 1)
        values = [is_letter(chunk.distinct[:, -1]), np.ones(len(chunk.distinct), bool)]
        for char_model in model.models.values():
            bits = -np.log2(char_model.probabilities(chunk.distinct))
            values.append(np.rint(bits * _STEPS_PER_BIT).astype(np.int32))
        for total, value in zip(totals, values):
            total[rows] += np.diff(
                sizes_to_offsets(value.take(chunk.which))[chunk.bounds]
            )
    return totals
