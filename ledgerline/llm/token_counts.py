"""Token counts of whole texts.

Counting needs no token ids outside the worker: an Arrow function encodes
batches of texts and returns lengths only. Texts differ in length by orders
of magnitude, so long ones are split where no token can span, and batches
are cut by bytes instead of rows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.subwords import load_encoder
from ledgerline.llm.texts import even_batches, in_small_batches, safe_parts

#: Characters of a part of a long text, and bytes encoded in one call.
PART = 100_000
BATCH = 1 << 20


class TokenCounter:
    """Counts the tokens that a byte-level BPE file of the tokenizers library gives.

    Strings of special tokens inside a text count as one token each, as they
    do by default in the library.
    """

    def __init__(self, tokenizer_file: str):
        self._ordinary = load_encoder(tokenizer_file)
        self._library = Tokenizer.from_file(tokenizer_file)
        self._library.no_truncation()
        self._library.no_padding()
        self._special = [token.content for token in self._library.get_added_tokens_decoder().values()]

    def _count_parts(self, parts: pa.Array) -> np.ndarray:
        special = np.zeros(len(parts), bool)
        for token in self._special:
            special |= pc.match_substring(parts, token).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(parts), np.int64)
        counts[~special] = [len(ids) for ids in self._ordinary.encode(parts.filter(pa.array(~special)))]
        counts[special] = [len(one) for one in self._library.encode_batch_fast(
            parts.filter(pa.array(special)).to_pylist(), add_special_tokens=False)]
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null has none."""
        split = [safe_parts(text or "", PART) for text in texts.to_pylist()]
        parts = pa.array([part for one in split for part in one], pa.string())
        sizes = pc.binary_length(parts).to_numpy()
        counts = [self._count_parts(parts[run]) for run in even_batches(sizes, BATCH)]
        return np.add.reduceat(np.concatenate(counts), np.cumsum([0, *map(len, split[:-1])])) if split else np.zeros(0)


@lru_cache(maxsize=2)
def load_counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each text; null has none."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(load_counter(tokenizer_file).count(texts), pa.int64())

    return count(text)


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Size of every text: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    One row per row, also for repeated and null ids. Null texts count as
    empty, with neither bytes nor tokens; an empty table gives no rows.
    ``tokenizer_file`` must be readable under this path on every executor.
    """
    text = documents[text_col]
    return in_small_batches(documents).select(
        documents[id_col], F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(text, tokenizer_file).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
