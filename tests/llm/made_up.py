"""Builders for small test DataFrames. All texts are synthetic."""

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "  two  spaces \n\n and\tmore \r\n",
    "it's 12,345 we'll\u00a0 \u2003 wait\u0085  here",
    "日本語のテキスト 🔌🔌 é é \uffff \x00 \x1c \U0001f9ff",
    "before \n\n<|endoftext|> <|endoftext|>after <s> </s> <unk> <0x41>",
    " " * 70 + "indented ▁ mark▁ed " + " " * 33,
    "x" * 3_000,
]
# Output and intermediate column names used by the operators.
COLLIDING_COLUMN_NAMES = """key id own_key other_key found line place score predicted n_tokens n_bytes
    n_lines removed_lines removed_spans kept_bytes piece_ids lossless fingerprint component_id kept
    n_links group order payload new_text computed count size start vector dotted.name""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ta re mi on é lu ver sch an de ko ing".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(
    text: str,
    num_edits: int,
    rng: random.Random,
    alphabet: str = string.ascii_lowercase,
) -> str:
    """Apply ``num_edits`` random insertions, deletions or substitutions to ``text``."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(2)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name that could collide with an operator's own columns."""
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("own")))
