"""Count tokens per text without a shuffle. Python workers return only counts, never token ids."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.llm.rows import text_or_empty
from chargelake.llm.tokenizer import BATCH_BYTES, load_encoder
from chargelake.shipping import ship_package


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, matching the tokenizer library's own count.

    ``tokenizer_path`` is a ``tokenizers`` JSON file or SentencePiece model readable by every
    executor. No tokens are added, and no truncation or padding is applied. Special tokens within a
    text follow the library's default handling. Texts are encoded in batches of about
    ``batch_bytes``; longer texts span several batches.

    Null or empty text has zero bytes and zero tokens. All rows, including duplicates, and other
    columns are preserved; existing columns named like an output column are overwritten. Empty input
    produces empty output.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(load_encoder(tokenizer_path).lengths(texts, batch_bytes))

    text = text_or_empty(text_column)
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text).cast("long"),
            "n_tokens": token_count(F.make_valid_utf8(text)),
        }
    )
