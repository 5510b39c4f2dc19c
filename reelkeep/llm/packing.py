"""Pack documents into training sequences with an island-model genetic algorithm.

Pieces are hash-partitioned into lots of bounded size, each a representative sample of the corpus
and an independent bin-packing problem. Every lot evolves on several islands, which are separate
Spark groups. Between epochs a shuffle migrates each island's elites to the next island in the ring,
and the fittest packing of each lot is selected at the end. Only lengths, not token ids, are
shuffled between epochs. All randomness is seeded by lot, island and epoch, so task retries are
deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from reelkeep.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    to_string_array,
)
from reelkeep.llm.bin_genetics import GeneticBinPacker
from reelkeep.llm.corpus import prepare_texts
from reelkeep.llm.tasks import Columns, map_batches, map_group_pairs, map_groups
from reelkeep.llm.tokenizing import encoder_for, broadcast_tokenizer
from reelkeep.workspace import materialize_with_metrics

SEQUENCE_TOKENS = 2048
PIECE_KEY = ["doc_id", "piece"]

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = "doc_id bigint, piece int, sequence_id bigint, offset bigint"
_PACKINGS_SCHEMA = (
    "lot int, island int, place int, cost double, sizes array<int>, packing array<int>"
)
# Extra perturbation of the decreasing-size order for each successive initial packing of an island.
_PERTURBATION_STEP = 0.01


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings that control the search budget for each lot.

    In each epoch an island evolves until its best packing is provably optimal, or ``births``
    consecutive offspring have failed to reduce the sequence count.
    """

    lot_size: int = 16_384
    islands: int = 3
    population: int = 6
    epochs: int = 3
    births: int = 64
    elites: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.lot_size, self.islands, self.population, self.epochs) < 1:
            raise ValueError("lots, islands, populations and epochs cannot be empty")


def _split_batch(
    tokenizer: Broadcast, end_id: int, capacity: int, batch: pa.RecordBatch
) -> Columns:
    ids, offsets = encoder_for(tokenizer.value).encode(batch["text"], end_id)
    token_counts = np.diff(offsets)
    piece_counts = -(-token_counts // capacity)
    doc_idx = lengths_to_row_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    ends = token_counts[doc_idx] - capacity * (piece_counts[doc_idx] - 1 - piece_idx)
    lengths = np.minimum(ends, capacity)
    ids = ids.astype("<u4")
    payloads = to_string_array(
        ids.view(np.uint8), lengths_to_offsets(lengths) * ids.itemsize
    ).view(pa.binary())
    return batch["doc_id"].take(doc_idx), piece_idx, ends - lengths, lengths, payloads


def _run_epoch(
    capacity: int, plan: EvolutionConfig, epoch: int, island: pa.RecordBatch
) -> Columns:
    """Evolve one island, given one row of sizes in the first epoch and a row per packing later."""
    lot_id = island["lot"][0].as_py()
    island_id = island["island"][0].as_py()
    sizes = island["sizes"][0].values.to_numpy()
    packer = GeneticBinPacker(
        sizes, capacity, np.random.default_rng([plan.seed, lot_id, island_id, epoch])
    )
    if epoch:
        packings = (
            packing.values.to_numpy().astype(np.int64) for packing in island["packing"]
        )
        population = sorted(packings, key=np.ndarray.tobytes)
    else:
        population = [
            packer.founder(_PERTURBATION_STEP * step) for step in range(plan.population)
        ]
    fittest = packer.evolve(population, plan.births)[: plan.population]
    rows = [
        (lot_id, island_id, rank, packer.cost(packing), sizes, packing.astype(np.int32))
        for rank, packing in enumerate(fittest)
    ]
    return [list(column) for column in zip(*rows)]


def _find_best_packings(
    pieces: DataFrame, capacity: int, plan: EvolutionConfig
) -> DataFrame:
    """Return each island's best packing, whose items are the lot's pieces by ascending length."""
    sizes = sort_array(collect_list(col("length").cast("int"))).alias("sizes")
    islands = explode(sequence(lit(0), lit(plan.islands - 1)))
    packings = pieces.groupBy("lot").agg(sizes).withColumn("island", islands)
    next_island = when(col("place") < plan.elites, (col("island") + 1) % plan.islands)
    target_islands = explode(array_compact(array("island", next_island)))
    for epoch in range(plan.epochs):
        migrated = packings.withColumn("island", target_islands) if epoch else packings
        evolve = partial(_run_epoch, capacity, plan, epoch)
        keyed = migrated.withColumn("group", col("lot") * plan.islands + col("island"))
        packings = map_groups(keyed, "group", evolve, _PACKINGS_SCHEMA)
    return packings.where("place = 0").select("lot", "island", "cost", "packing")


def _place_lot(pieces: pa.RecordBatch, champions: pa.RecordBatch) -> Columns:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece")]
    )
    ranked = champions.sort_by([("cost", "ascending"), ("island", "ascending")])
    packing = ranked["packing"][0].values.to_numpy().astype(np.int64)
    order = np.lexsort((pieces["doc_id"].to_numpy(), packing))
    pieces, bins = pieces.take(order), packing[order]
    lot_offsets = lengths_to_offsets(pieces["length"].to_numpy())[:-1]
    offsets = lot_offsets - lot_offsets[np.searchsorted(bins, bins)]
    return (
        *pieces.select(PIECE_KEY).columns,
        ranked["lot"][0].as_py() << 32 | bins,
        offsets,
    )


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return the ``start`` offset, ``length`` and token ``ids`` of each ``piece`` of a ``doc_id``.

    A document is encoded as its token ids followed by ``end_id``, as little-endian 32-bit integers.
    Only documents longer than ``capacity`` are split, and only the first piece may be partial.

    Null or empty text yields just the end id, and empty input returns no rows. Rows with a null id
    are dropped, duplicate ids keep the greatest text, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    split_fn = partial(_split_batch, tokenizer, end_id, capacity)
    return map_batches(prepare_texts(documents), split_fn, _PIECES_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    plan: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to each row of ``split_into_pieces``.

    The search reads only keys and lengths, and breaks length ties by key. Other columns pass
    through, so callers that need only the placements should drop ``ids`` first. Existing placements
    are overwritten.
    """
    pieces, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset"), count=count("*"), longest=F.max("length")
    )
    if (metrics["longest"] or 0) > capacity:
        raise ValueError(
            f"a piece of {metrics['longest']} tokens fits no sequence of {capacity}"
        )
    lot_count = max(ceil(metrics["count"] / plan.lot_size), 1)
    lot_id = pmod(F.hash(*PIECE_KEY), lit(lot_count))
    sizes = pieces.select(*PIECE_KEY, "length", lot_id.alias("lot"))
    placements = map_group_pairs(
        sizes,
        _find_best_packings(sizes, capacity, plan),
        "lot",
        _place_lot,
        _PLACEMENTS_SCHEMA,
    )
    return pieces.join(placements, PIECE_KEY)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    plan: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the search can find.

    Returns the rows of ``split_into_pieces`` with the columns added by
    ``assign_pieces_to_sequences``. See ``split_into_pieces`` for null and duplicate handling.
    """
    return assign_pieces_to_sequences(
        split_into_pieces(documents, tokenizer_path, end_id, capacity), capacity, plan
    )


def join_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into training rows with ``n_tokens`` and ``ids`` per ``sequence_id``.

    Sequences are not padded. ``doc_ids`` and ``offsets`` list each piece's document and start in
    order, for building attention masks. Each group is one sequence, so capacity bounds its size.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
