"""Pack examples into training sequences using vector bin packing.

Each sequence has limits on its tokens, segments and loss tokens. It is filled using the dot-product
heuristic: among the pieces that still fit, pick the one whose demand vector has the largest
weighted dot product with the remaining capacity. Pieces are hash-partitioned into groups of
bounded size, which are packed in parallel.

See Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from chargelake.errors import ConfigurationError
from chargelake.llm.arrays import byte_view, lengths_to_offsets
from chargelake.llm.rows import column, text_or_empty, unique_column_name
from chargelake.llm.runtime import SMALL_ARROW_BATCH_CONF
from chargelake.llm.tokenizer import TOKEN_ID_DTYPE, Encoder, load_encoder
from chargelake.session import session_settings
from chargelake.shipping import ship_package
from chargelake.sources.scratch import stored

GROUP_PIECES = 16_384

_PIECES_PER_BATCH = 2048
_PIECE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("example_id", "example_tokens", "start", "length")]
    + [("loss_tokens", pa.int64()), ("ids", pa.binary()), ("loss_mask", pa.binary())]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ConfigurationError(f"every limit must be at least 1: {self}")


def document_parts(text_column: str = "text") -> Column:
    """Build the parts array for a plain document: its full text, included in the loss."""
    return F.array(
        F.struct(text_or_empty(text_column).alias("text"), F.lit(True).alias("loss"))
    )


def build_conversation_examples(
    turns: DataFrame, loss_role: str = "assistant"
) -> DataFrame:
    """Collect ``parts`` per ``conv_id`` in ``turn`` order, with loss on ``loss_role`` turns only."""
    part = F.struct(
        text_or_empty("text").alias("text"), (F.col("role") == loss_role).alias("loss")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", part.alias("part"))))
    return turns.groupBy("conv_id").agg(sorted_turns["part"].alias("parts"))


def tokenize_into_pieces(
    examples: DataFrame,
    id_column: str,
    parts: Column,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and split each example into the fewest pieces that fit a sequence, without a shuffle.

    ``parts`` is an array of structs with a ``text`` and a ``loss`` flag. An example is encoded as
    the token ids of its parts followed by ``end_id``, which is included in the loss. Each output
    row has ``example_id``, ``example_tokens``, ``start`` (token offset within the example),
    ``length``, ``loss_tokens``, ``ids`` (little-endian uint32) and ``loss_mask`` (one byte per id).

    Null parts and texts are treated as empty, and an empty example contains only ``end_id``. A null
    loss flag is treated as false. Each input row is a separate example, even if its id is null or
    duplicated. Other columns are ignored.
    """
    ship_package(examples.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = _iter_pieces(batch, load_encoder(tokenizer_path), limits, end_id)
            while chunk := list(islice(pieces, _PIECES_PER_BATCH)):
                yield pa.record_batch(
                    [list(values) for values in zip(*chunk)], schema=_PIECE_SCHEMA
                )

    return examples.select(
        column(id_column).cast("long").alias("id"),
        F.transform(parts, lambda part: F.make_valid_utf8(part["text"])).alias("texts"),
        parts["loss"].alias("losses"),
    ).mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))


def pack(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for each piece from ``tokenize_into_pieces``.

    Each sequence satisfies all ``limits``, and its pieces are contiguous from offset 0. Sequence
    ids are unique but not consecutive. Placement is independent of row order and partitioning: ties
    between equal demands are broken by example and start. Other columns pass through, so drop the
    token ids first if only the placement is needed. Empty input produces empty output.
    """
    ship_package(pieces.sparkSession)
    with session_settings(pieces.sparkSession, SMALL_ARROW_BATCH_CONF):
        staged = stored(pieces.drop("sequence_id", "offset"), "pieces")
    num_groups = max(math.ceil(staged.count() / group_pieces), 1)
    group_column = unique_column_name(staged, "group")

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in _PIECE_SCHEMA.names[:5]])
        tokens = table["length"].to_numpy()
        loss_tokens = table["loss_tokens"].to_numpy()
        sequence_ids, offsets = place(tokens, loss_tokens, limits)
        placed = table.append_column(
            "sequence_id", pa.array(sequence_ids * num_groups + key[0].as_py())
        )
        return placed.append_column("offset", pa.array(offsets)).drop_columns(
            group_column
        )

    schema = (
        StructType([*staged.schema]).add("sequence_id", "long").add("offset", "long")
    )
    bucketed = staged.withColumn(
        group_column, F.pmod(F.xxhash64(*_PIECE_SCHEMA.names[:3]), num_groups)
    )
    return bucketed.groupBy(group_column).applyInArrow(pack_group, schema)


def assemble_sequences(
    placed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``segment_lengths`` and padded ``ids`` and ``loss_mask``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )

    def concat_and_pad(name: str, pad_bytes: bytes) -> Column:
        concatenated = F.aggregate(
            F.col("pieces")[name], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        return F.rpad(
            concatenated, limits.tokens * len(pad_bytes), F.lit(pad_bytes)
        ).alias(name)

    return (
        placed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.length").alias("segment_lengths"),
            concat_and_pad("ids", np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
            concat_and_pad("loss_mask", b"\0"),
        )
    )


def place(
    tokens: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence id and the offset of each piece in one group."""
    if (tokens > limits.tokens).any() or (loss_tokens > limits.loss_tokens).any():
        raise ConfigurationError(
            f"the pieces were cut for larger sequences than {limits}"
        )
    is_full = tokens == limits.tokens
    sequence_ids = np.cumsum(is_full) - 1
    offsets = np.zeros(len(tokens), np.int64)
    partial_indices = np.flatnonzero(~is_full)
    current_id = is_full.sum() - 1
    demands = np.column_stack([tokens, np.ones_like(tokens), loss_tokens])[
        partial_indices
    ]
    for index, offset in _iter_placements(demands, np.array(astuple(limits))):
        current_id += offset == 0
        sequence_ids[partial_indices[index]], offsets[partial_indices[index]] = (
            current_id,
            offset,
        )
    return sequence_ids, offsets


def _iter_placements(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield (piece index, token offset) in placement order. Identical demands are scored once."""
    shapes, shape_indices, pending = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    pieces_by_shape = np.argsort(shape_indices, kind="stable")
    shape_ends = np.cumsum(pending)
    # Weight each dimension by its total demand relative to capacity.
    weighted = shapes / capacity * (demands / capacity).sum(axis=0) / capacity
    tokens = shapes[:, 0].copy()
    loss_tokens = shapes[:, 2].copy()
    available, num_unplaced = capacity, len(demands)
    while num_unplaced:
        scores = (
            weighted
            @ available
            * ((tokens <= available[0]) & (loss_tokens <= available[2]) & (pending > 0))
        )
        best_shape = scores.argmax()
        if scores[best_shape] > 0:
            yield pieces_by_shape[
                shape_ends[best_shape] - pending[best_shape]
            ], capacity[0] - available[0]
            pending[best_shape] -= 1
            available = available - shapes[best_shape]
            num_unplaced = num_unplaced - 1
        if not (scores[best_shape] > 0 and available[0] and available[1]):
            available = capacity


def _iter_pieces(
    batch: pa.RecordBatch, encoder: Encoder, limits: SequenceLimits, end_id: int
) -> Iterator[tuple]:
    data, offsets = byte_view(encoder.encode(pc.list_flatten(batch["texts"])))
    itemsize = TOKEN_ID_DTYPE.itemsize
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    part_tokens = (np.diff(offsets) // itemsize).tolist()
    loss_flags = [
        b"\1" if loss else b"\0"
        for loss in pc.list_flatten(batch["losses"]).to_pylist()
    ]
    part_offsets = lengths_to_offsets(
        pc.fill_null(pc.list_value_length(batch["texts"]), 0).to_numpy()
    )
    for example_id, (low, high) in zip(
        batch["id"].to_pylist(), pairwise(part_offsets.tolist())
    ):
        ids = data[offsets[low] : offsets[high]].tobytes() + end_bytes
        mask = b"".join(
            [
                *(loss_flags[part] * part_tokens[part] for part in range(low, high)),
                b"\1",
            ]
        )
        start = 0
        while start < len(mask):
            piece_mask = _truncate_to_loss_limit(
                mask[start : start + limits.tokens], limits.loss_tokens
            )
            piece_ids = ids[start * itemsize : (start + len(piece_mask)) * itemsize]
            yield example_id, len(mask), start, len(piece_mask), piece_mask.count(
                1
            ), piece_ids, piece_mask
            start += len(piece_mask)


def _truncate_to_loss_limit(mask: bytes, max_loss_tokens: int) -> bytes:
    if len(mask) <= max_loss_tokens or mask.count(1) <= max_loss_tokens:
        return mask
    return mask[: np.flatnonzero(np.frombuffer(mask, np.uint8))[max_loss_tokens]]
