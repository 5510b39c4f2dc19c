"""Tests that sequence packing is complete and valid, and genetic search improves on best fit."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkeep.llm.bin_genetics import GeneticBinPacker
from reelkeep.llm.packing import (
    EvolutionConfig,
    join_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from reelkeep.llm.queries import default_tokenizer, packing_plan
from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_id,
    checksum,
    documents,
    encode_token_ids,
    generate_text,
)


def as_bytes(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_offspring_assign_all_items_within_bin_capacity(sizes, seed):
    packer = GeneticBinPacker(np.array(sizes), 20, np.random.default_rng(seed))
    offspring = packer.crossover(packer.founder(0.5), packer.founder(0.0))
    loads = np.bincount(packer.repair(packer.mutate(offspring)), sizes)
    assert loads.sum() == sum(sizes)
    assert 0 < loads.min() <= loads.max() <= 20


def test_genetic_search_uses_fewer_bins_than_best_fit():
    packer = GeneticBinPacker(
        np.array([5, 4, 4, 3, 2, 2]), 10, np.random.default_rng(0)
    )
    greedy = packer.founder(0.0)
    assert (greedy.max() + 1, packer.evolve([greedy, greedy], 30)[0].max() + 1) == (
        3,
        2,
    )


def test_packs_all_pieces_contiguously_regardless_of_partitioning(spark):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, n * 7 % 45)) for n in range(400)]
    rows += [(500 + extra, " a" * (127 + extra)) for extra in (0, 1, 128)]
    expected = []
    for doc_id, text in texts_by_id(rows).items():
        token_ids = [*encode_token_ids(text), 0]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -128))):
            start = max(end - 128, 0)
            expected.append(
                (doc_id, piece, start, end - start, as_bytes(token_ids[start:end]))
            )

    def pack(num_partitions: int) -> list:
        docs_df = documents(spark, rows, num_partitions)
        config = EvolutionConfig(lot_size=600, epochs=3)
        return sorted(
            pack_documents(docs_df, default_tokenizer(), 0, 128, config).collect()
        )

    actual, sequence_lengths = pack(1), Counter()
    assert [row[:5] for row in actual] == expected
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 128
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 128
    assert pack(3) == actual


def test_packing_plan_includes_checksum_for_every_piece(spark):
    token_ids = {
        doc_id: [*encode_token_ids(text), 0]
        for doc_id, text in texts_by_id(EDGE_CASE_ROWS).items()
    }
    plan_rows = packing_plan(
        documents(spark, EDGE_CASE_ROWS), default_tokenizer()
    ).collect()
    assert sum(row.length for row in plan_rows) == sum(map(len, token_ids.values()))
    for row in plan_rows:
        assert row.ids_crc32 == checksum(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )


def test_documents_round_trip_through_repacked_sequences(spark):
    rows = [(n, generate_text(n, n % 9) or None) for n in range(60)]
    packed_df = pack_documents(documents(spark, rows), default_tokenizer(), 0, 32)
    actual = []
    for sequence in join_sequences(assign_pieces_to_sequences(packed_df, 64)).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) == sequence.n_tokens <= 64
        actual += zip(
            sequence.doc_ids,
            map(list, np.split(token_ids, sequence.offsets[1:])),
            strict=True,
        )
    assert sorted(actual) == [
        (doc_id, [*encode_token_ids(text), 0])
        for doc_id, text in texts_by_id(rows).items()
    ]
    with pytest.raises(ValueError, match="fits no sequence"):
        assign_pieces_to_sequences(packed_df, 4)


def test_empty_input_returns_no_rows(spark):
    packed_df = pack_documents(documents(spark, []), default_tokenizer(), 0)
    assert packed_df.isEmpty()
    assert join_sequences(packed_df).isEmpty()


def test_default_search_continues_while_sequence_count_improves():
    rng = np.random.default_rng(0)
    config = EvolutionConfig()
    packer = GeneticBinPacker(np.sort(rng.integers(400, 1000, 6000)), 2048, rng)
    initial_population = [packer.founder(0.01 * i) for i in range(config.population)]
    best_solution = packer.evolve(initial_population, config.births)[0]
    assert (
        min(solution.max() for solution in initial_population) - best_solution.max()
        >= 40
    )
    assert np.bincount(best_solution, packer.sizes).max() <= 2048
