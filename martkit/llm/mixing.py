"""Mixing sources to target weights, with built-in functions only.

Every document gets a random key from a hash. A source repeats in full for as many epochs as its
budget holds, and then gives documents in key order until the budget is met to the word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from martkit.functions import ColumnOrName, as_column
from martkit.llm.columns import WORD, first_words, empty_if_null, word_count
from martkit.llm.lookups import join_skewed_groups
from martkit.llm.prefix_sums import with_offsets
from martkit.operators.joins import join_groups
from martkit.operators.ranking import window_rank
from martkit.session import materialize


@dataclass(frozen=True)
class MixConfig:
    """What to mix.

    The sources of `weights` (source, weight) share `share` times the words of the corpus. No target
    exceeds `max_epochs` times its source, and the excess is shared among the others by weight. Null
    is a source like any other; one without a positive weight gives nothing.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source: ColumnOrName = "source"
) -> DataFrame:
    """Deal the weights of `cycle` out to the sources in code point order, null last."""
    sources = materialize(
        documents.select(as_column(source).alias("source")).distinct(), "sources"
    )
    ranked = window_rank(
        sources, [], [isnull("source"), "source"], [], {"n": "row_number"}
    )
    turn = ((col("n") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(lit([*map(float, cycle)]), turn).alias("weight"))


def plan_mix(
    documents: DataFrame,
    recipe: MixConfig,
    *,
    size: ColumnOrName | None = None,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
    source: ColumnOrName = "source",
) -> DataFrame:
    """How much of each row the mix takes.

    Returns (doc_id, source, key, size, source_size, target, epochs, taken). `taken` counts
    repeats, and adds up in each source to its `target`, rounded. `size` is a column of token
    counts, by default the words of the text. Null and empty texts have size 0 and give nothing.
    Null ids and repeated rows count like any other, and no rows give no rows. The result depends
    on the seed but not on partitioning.
    """
    size = word_count(text) if size is None else greatest(size, lit(0)).cast("bigint")
    sized = documents.select(
        as_column(doc_id).alias("doc_id"),
        as_column(source).alias("source"),
        _random_key(recipe, doc_id, text),
        size.alias("size"),
    )
    sized = materialize(sized, "mix-sizes")
    order = ["key", "doc_id", "size"]
    placed = with_offsets(
        sized, "source", order, col("size"), _compute_source_budgets(sized, recipe)
    )
    last_epoch = least("size", greatest(col("remainder") - col("offset"), lit(0)))
    taken = col("epochs") * col("size") + last_epoch
    return placed.select(
        *sized.columns, "source_size", "target", "epochs", taken.alias("taken")
    )


def mix_corpus(
    documents: DataFrame,
    recipe: MixConfig,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: str = "text",
    source: ColumnOrName = "source",
    length: str | None = None,
) -> DataFrame:
    """The corpus that `plan_mix` describes: each document, with all columns, once per epoch.

    The document on which a source's budget ends is cut after the last word taken, and its `length`
    column, if one is named, is set to the characters left. Should that row be repeated, its repeats
    share those words equally, rounded down. Documents without words go. Each row is decided from
    its key and its source's cut, so texts are shuffled only if the sources are too many to
    broadcast.
    """
    plan = plan_mix(documents, recipe, doc_id=doc_id, text=text, source=source)
    in_last_epoch = col("taken") - col("epochs") * col("size")
    keys = plan.groupBy("source", "epochs", "key", "size").agg(
        count("*").alias("rows"), floor(avg(in_last_epoch)).alias("words")
    )
    last_taken = F.max(when(col("words") > 0, struct("key", "words", "size")))
    cuts = keys.groupBy("source", "epochs").agg(
        F.sum("rows").alias("rows"), last_taken.alias("cut")
    )

    rows = documents.filter(empty_if_null(text).rlike(WORD)).select(
        struct("*").alias("row"),
        as_column(source).alias("source"),
        _random_key(recipe, doc_id, text),
    )
    rows = join_skewed_groups(
        rows, materialize(cuts, "mix-cuts"), "source", "rows", salt_by="key"
    )
    row = col("row")
    key = col("key")
    cut = col("cut")
    shortened = row.withField(text, first_words(row[text], cut["words"]))
    if length is not None:
        characters = F.length(shortened[text]).cast(documents.schema[length].dataType)
        shortened = shortened.withField(length, characters)
    copies = col("epochs") + when(key <= cut["key"], 1).otherwise(0)
    rows = rows.filter(copies > 0).withColumn(
        "epoch", explode(sequence(lit(1), copies))
    )
    is_cut = (
        (col("epoch") > col("epochs"))
        & (key == cut["key"])
        & (cut["words"] < cut["size"])
    )
    return rows.select(when(is_cut, shortened).otherwise(row).alias("row")).select(
        "row.*"
    )


def _random_key(recipe: MixConfig, doc_id: ColumnOrName, text: ColumnOrName) -> Column:
    return xxhash64(lit(recipe.seed), doc_id, text).alias("key")


def _compute_source_budgets(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each source's target, as whole `epochs` and a `remainder` of words."""
    weights = recipe.weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = join_groups(sizes, weights, ["source"], "left").withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "cap": col("source_size") * recipe.max_epochs,
        }
    )
    sources = materialize(sources, "mix-sources")
    target = least(col("cap"), col("weight") * _words_per_weight(sources, recipe.share))
    budget = F.round(target).cast("bigint")
    epoch = greatest("source_size", lit(1))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        call_function("div", budget, epoch).alias("epochs"),
        (budget % epoch).alias("remainder"),
    )


def _words_per_weight(sources: DataFrame, share: float) -> float:
    """Share out what the capped sources cannot take, until that caps no further source."""
    level, capped_before = 0.0, -1
    while True:
        is_capped = col("cap") < level * col("weight")
        capped, total, held, open_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped <= capped_before or not open_weight:
            return level
        level = (share * total - held) / open_weight
        capped_before = capped
