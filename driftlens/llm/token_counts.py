"""Count tokens without merging the words that a vocabulary holds whole."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftlens.llm.arrow_columns import with_text_columns
from driftlens.llm.token_ids import coder


def count_tokens(docs: DataFrame, tokenizer: str, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the length of each text's encoding without added special tokens.

    ``tokenizer`` is the text of a byte-level tokenizer's JSON file.  Null and empty texts
    have no tokens.  ``keep`` names the columns of ``docs`` to return (default: all); one
    named ``n_tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.diff(coder(shared.value).encode(texts)[1]), pa.int64())]

    return with_text_columns(docs, text, "n_tokens bigint", count, keep)
