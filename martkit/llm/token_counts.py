"""Exact token counts for a byte-level BPE tokenizer.json, using a cascade of two transducers.

The first pre-tokenizes the text into pieces, and the second emits each piece's token count. Both
process many chunks at once and combine them with a prefix scan of state maps. No shuffle is needed.
"""

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martkit.functions import ColumnOrName, as_column
from martkit.llm.buffers import Texts, sizes_to_offsets, split_batches
from martkit.llm.columns import sanitize_utf8
from martkit.llm.pretokenizer import piece_bounds
from martkit.llm.transducer import CountingTransducer
from martkit.llm.vocabulary import Vocabulary, broadcast_file
from martkit.llm.workers import Batches, map_batches


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Count the bytes and tokens in each row, returning (doc_id, n_bytes, n_tokens).

    No tokens are added and nothing is truncated. A special token counts as one token wherever it
    appears. Null and empty texts count as 0, and invalid UTF-8 is replaced with U+FFFD. Rows are
    processed independently, so null ids and duplicates pass through. Empty input returns an empty
    result.
    """
    rows = documents.select(
        as_column(doc_id).alias("doc_id"), sanitize_utf8(text).alias("text")
    )
    schema = (
        StructType([rows.schema["doc_id"]])
        .add("n_bytes", "long")
        .add("n_tokens", "long")
    )
    tokenizer = broadcast_file(rows.sparkSession, tokenizer_path)

    def count_batch_tokens(batches: Batches) -> Batches:
        counter = _get_token_counter(tokenizer.value)
        for batch in split_batches(batches, "text"):
            texts = Texts.of(batch["text"])
            columns = [batch["doc_id"], np.diff(texts.offsets), counter.count(texts)]
            yield pa.record_batch(columns, schema.names)

    return map_batches(rows, count_batch_tokens, schema)


class _TokenCounter:
    """Batch token counter, cached per Python worker to reuse compiled transitions across tasks."""

    def __init__(self, vocabulary: Vocabulary):
        self._transducer = CountingTransducer(vocabulary)
        longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def count(self, texts: Texts) -> np.ndarray:
        """Return each text's token count. Segments between special tokens are counted separately."""
        spans = [
            match.span()
            for start, end in pairwise(texts.offsets.tolist())
            for match in self._special.finditer(texts.data, start, end)
        ]
        special_spans = np.array(spans, np.int64).reshape(-1, 2)
        segments = Texts(texts.data, np.union1d(texts.offsets, special_spans))
        counts = self._count_ordinary(segments)
        counts[np.searchsorted(segments.offsets, special_spans[:, 0])] = 1
        return np.diff(
            sizes_to_offsets(counts)[np.searchsorted(segments.offsets, texts.offsets)]
        )

    def _count_ordinary(self, texts: Texts) -> np.ndarray:
        counts = np.zeros(len(texts.offsets) - 1, np.int64)
        for bounds in piece_bounds(texts):
            pieces = texts.slices(bounds).dictionary_encode()
            tokens_per_piece = self._transducer.count(Texts.of(pieces.dictionary))
            token_offsets = sizes_to_offsets(
                tokens_per_piece[pieces.indices.to_numpy()]
            )
            counts += np.diff(
                token_offsets[np.searchsorted(bounds[:-1], texts.offsets)]
            )
        return counts


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer: bytes) -> _TokenCounter:
    return _TokenCounter(Vocabulary.from_json(tokenizer))
