"""Pack tokenised documents into window-sized sequences with little padding and no unnecessary splits.

Only a length histogram is collected to the driver. The packing plan built from it numbers the slots of each length,
Spark ranks the pieces of each length, and each piece is joined to the slot that matches its rank.
"""

from collections import Counter
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from newslens.functions.columns import ColumnOrName
from newslens.llm.batches import (
    to_list_array,
    batch_udf,
    checksums,
    list_offsets,
    lengths_to_offsets,
)
from newslens.llm.packing_plan import drop_wasteful_layouts, plan_layouts, powers_of_two
from newslens.operators.skew import touched_by
from newslens.sources.workspace import materialize

WINDOW = 4096
_PIECES_SCHEMA = "array<struct<start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint, ids: array<int>>>"
_SLOT_COLUMNS = [
    "_length",
    "_first_rank",
    "_end_rank",
    "_per_sequence",
    "_first_sequence",
    "_offset",
]


def chunk_documents(
    docs: DataFrame, ids: ColumnOrName = "ids", window: int = WINDOW
) -> DataFrame:
    """Split each document into window-sized pieces plus a remainder. Documents that fit in a window are not split.

    Each output row has ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids_crc32``, ``doc_tokens``
    and ``ids``. Null or empty lists produce no rows, and null elements are skipped. Each input row is treated as a
    separate document, even if its ``doc_id`` is null or duplicated.
    """
    return docs.select(
        "doc_id",
        inline(batch_udf(partial(_chunk_token_lists, window), _PIECES_SCHEMA)(ids)),
    )


def _chunk_token_lists(window: int, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().cast(pa.int32())
    offsets = list_offsets(lists)
    if ids.null_count:
        ids, offsets = (
            ids.drop_null(),
            lengths_to_offsets(ids.is_valid().to_numpy(zero_copy_only=False))[offsets],
        )
    sizes = np.diff(offsets)
    first_piece = lengths_to_offsets(-(-sizes // window))
    doc_index = np.repeat(np.arange(len(sizes)), np.diff(first_piece))
    starts = (np.arange(len(doc_index)) - first_piece[doc_index]) * window
    bounds = np.append(offsets[doc_index] + starts, offsets[-1])
    fields = [
        starts,
        np.diff(bounds),
        checksums(ids.to_numpy(), bounds),
        sizes[doc_index],
        to_list_array(bounds, ids),
    ]
    return to_list_array(
        first_piece,
        pa.StructArray.from_arrays(
            fields, ["start", "length", "ids_crc32", "doc_tokens", "ids"]
        ),
    )


def pack_pieces(
    pieces: DataFrame,
    window: int = WINDOW,
    depth: int = 3,
    max_padding: float = 0.01,
    short_sequences: bool = False,
    keep_ids: bool = True,
    salts: int = 1024,
) -> DataFrame:
    """Assign each piece from ``chunk_documents`` a ``sequence_id`` and an ``offset`` within that sequence.

    Sequence ids are consecutive from 0, and the pieces in each sequence are contiguous from offset 0.

    ``depth`` is the maximum number of pieces in a solved layout; residual layouts have no limit. Pieces are only split
    if padding would exceed ``max_padding``. In that case, pieces from the most padded layouts are concatenated and
    split at sequence boundaries; ``max_padding=1`` disables this. Use ``short_sequences`` for trainers that accept any
    power-of-two length unpadded: the remainder after the last full sequence is split into such lengths, so the padding
    bound holds even for the smallest corpus. If ``keep_ids`` is false, token ids are not materialised and are
    recomputed only for the documents that are split here.

    Other columns are passed through. Pieces of each length are ranked in ``salts`` salted groups to avoid skew when
    most documents share a length. Placement of equal-length pieces depends on their values, never on partitioning.
    Raises ``ValueError`` if a length is null or outside 1 to ``window``.
    """
    salt = pmod(xxhash64("doc_id", "start"), lit(salts)).alias("salt")
    salted = pieces.select("length", salt, struct("*").alias("piece"))
    staged = materialize(
        salted
        if keep_ids
        else salted.withColumn("piece", col("piece").dropFields("ids"))
    )
    group_sizes = materialize(staged.groupBy("length", "salt").count())
    solved, residual = plan_layouts(_length_histogram(group_sizes, window), depth)
    layouts, unpacked = drop_wasteful_layouts(
        solved + residual, window, max_padding, short_sequences
    )

    # Treat the unpacked pieces as one final sequence of unbounded length.
    slots = _build_slot_table(
        [*[(Counter(lengths), repeats) for lengths, repeats in layouts], (unpacked, 1)]
    )
    packed = _assign_slots(staged, group_sizes, slots[: len(slots) - len(unpacked)])
    if not unpacked:
        return packed
    overflow = _assign_slots(
        staged.where(col("length").isin(list(unpacked))),
        group_sizes,
        slots[-len(unpacked) :],
    )
    num_full, tail = divmod(
        sum(length * count for length, count in unpacked.items()), window
    )
    parts = _split_at_sequence_boundaries(
        overflow, window, num_full, powers_of_two(tail) if short_sequences else [tail]
    )
    unsplit = parts.where("part.length = piece.length")
    split = parts.where("part.length < piece.length")
    split = (
        _slice_part_ids(split)
        if keep_ids
        else _slice_part_ids(_join_piece_ids(split, pieces)).drop("ids")
    )
    return packed.unionByName(
        _apply_part_placement(unsplit).select("piece.*")
    ).unionByName(split)


def _assign_slots(
    salted: DataFrame, group_sizes: DataFrame, slots: pa.Table
) -> DataFrame:
    """Rank pieces within each length and return those that match ``slots``, with ``sequence_id`` and ``offset``."""
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    rank_window = Window.partitionBy("length", "salt").orderBy(
        "piece.doc_id", "piece.start", "piece.ids_crc32"
    )
    group_offsets = group_sizes.select(
        "length", "salt", rank_offset.alias("earlier")
    ).hint("shuffle_hash")
    rank = col("earlier") + row_number().over(rank_window) - 1
    ranked = salted.join(group_offsets, ["length", "salt"]).withColumn("rank", rank)
    in_slot = (col("length") == col("_length")) & col("rank").between(
        col("_first_rank"), col("_end_rank") - 1
    )
    passthrough = [
        name
        for name in salted.schema["piece"].dataType.names
        if name not in ("sequence_id", "offset")
    ]
    # Safe to broadcast: nearly every layout exhausts a length or a solved repeat count, so the number of slot rows is
    # a small multiple of the window size.
    return ranked.join(
        broadcast(salted.sparkSession.createDataFrame(slots)), in_slot
    ).select(
        *[col("piece")[name].alias(name) for name in passthrough],
        expr("_first_sequence + (rank - _first_rank) div _per_sequence").alias(
            "sequence_id"
        ),
        expr("_offset + (rank - _first_rank) % _per_sequence * _length").alias(
            "offset"
        ),
    )


def _split_at_sequence_boundaries(
    overflow: DataFrame, window: int, num_full: int, tail_sizes: list[int]
) -> DataFrame:
    """Split one unbounded sequence into ``num_full`` full windows followed by sequences of ``tail_sizes``.

    Returns one row per ``part`` of each ``piece``.
    """
    piece_start = col("offset")
    piece_end = col("offset") + col("length")

    def build_part(seq_index: Column, seq_start: Column, seq_size: Column) -> Column:
        start = greatest(piece_start, seq_start)
        fields = {
            "number": seq_index,
            "offset": start - seq_start,
            "skipped": start - piece_start,
        }
        fields["length"] = least(piece_end, seq_start + seq_size) - start
        return struct(
            *[value.cast("bigint").alias(name) for name, value in fields.items()]
        )

    # No piece is longer than a window, so it overlaps at most two full sequences.
    seq_indices = [expr(f"offset div {window}") + step for step in (0, 1)]
    parts = [
        build_part(index, index * window, when(index < num_full, window).otherwise(0))
        for index in seq_indices
    ]
    tail_starts = accumulate(tail_sizes, initial=num_full * window)
    parts += [
        build_part(lit(i), *map(lit, span))
        for i, span in enumerate(zip(tail_starts, tail_sizes), num_full)
    ]
    non_empty_part = explode(F.filter(array(*parts), lambda part: part["length"] > 0))
    return materialize(
        overflow.select(struct("*").alias("piece"), non_empty_part.alias("part"))
    )


def _apply_part_placement(parts: DataFrame) -> DataFrame:
    """Update the ``start``, ``length``, ``sequence_id`` and ``offset`` of each ``piece`` from its ``part``."""
    piece, part = col("piece"), col("part")
    resized = piece.withField("start", piece["start"] + part["skipped"]).withField(
        "length", part["length"]
    )
    reassigned = resized.withField("sequence_id", piece["sequence_id"] + part["number"])
    return parts.withColumn("piece", reassigned.withField("offset", part["offset"]))


def _slice_part_ids(parts: DataFrame) -> DataFrame:
    """Convert parts to standalone pieces by slicing their token ids and recomputing the checksum."""
    sliced = F.slice(
        "piece.ids",
        (col("part.skipped") + 1).cast("int"),
        col("part.length").cast("int"),
    )
    pieces = (
        _apply_part_placement(parts)
        .withColumn("piece", col("piece").withField("ids", sliced))
        .select("piece.*")
    )
    checksum_udf = batch_udf(
        lambda ids: pa.array(checksums(ids.flatten().to_numpy(), list_offsets(ids))),
        "bigint",
    )
    return pieces.withColumn("ids_crc32", checksum_udf("ids"))


def _join_piece_ids(parts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join token ids back onto each part's piece. Catalyst pushes the document filter down below tokenisation."""
    join_keys = ["doc_id", "start", "length", "ids_crc32"]
    candidates = touched_by(
        pieces.select(*join_keys, "ids"), parts.select("piece.doc_id"), ["doc_id"]
    )
    lookup = candidates.select(
        struct(*join_keys).alias("identity"), "ids"
    ).dropDuplicates(["identity"])
    keyed = parts.withColumn(
        "identity", struct(*[col("piece")[name].alias(name) for name in join_keys])
    )
    return keyed.join(lookup, "identity").select(
        col("piece").withField("ids", col("ids")).alias("piece"), "part"
    )


def _length_histogram(group_sizes: DataFrame, window: int) -> np.ndarray:
    length_bin = when(col("length").between(1, window), col("length")).otherwise(0)
    counts = group_sizes.groupBy(length_bin).sum("count").toArrow()
    histogram = np.zeros(window + 1, np.int64)
    histogram[counts[0].to_numpy()] = counts[1].to_numpy()
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]:,} pieces have no length between 1 and {window}"
        )
    return histogram


def _build_slot_table(layouts: list[tuple[Counter, int]]) -> pa.Table:
    """Build a table with one row per layout and length, mapping a range of piece ranks to sequences and offsets."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in layouts:
        offset = 0
        for length, count in lengths.items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def assemble_sequences(
    packed: DataFrame,
    window: int = WINDOW,
    pad_id: int = 0,
    short_sequences: bool = False,
) -> DataFrame:
    """Return one row per sequence, with ``input_ids`` padded to the window and its pieces' ``doc_ids`` and ``lengths``.

    With ``short_sequences``, a sequence whose length is a power of two is not padded.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    size = F.sum("length")
    padding = when(lit(short_sequences) & (bit_count(size) == 1), 0).otherwise(
        window - size
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, padding.cast("int").alias("padding")
    )
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), array_repeat(lit(pad_id), "padding")).alias(
            "input_ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
