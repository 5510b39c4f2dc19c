"""Tests that the language model is normalised, learns from context, and has exact token counts."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from reelkeep.llm.language_model import (
    LanguageModel,
    ModelSize,
    score_documents,
    train_language_model,
)
from reelkeep.llm.log_bilinear import LogBilinear
from reelkeep.workspace import temporary_steps
from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    generate_text,
    split_into_words,
)

TINY_MODEL_SIZE = ModelSize(
    word_units=30, ending_units=20, head_words=50, averaging_steps=2
)


def test_next_unit_probabilities_sum_to_one_for_every_context():
    rng = np.random.default_rng(0)
    network = LogBilinear.untrained(rng.dirichlet(np.ones(7)), dimensions=5, seed=0)
    network.weights[:] = rng.normal(0, 0.7, network.weights.shape)
    examples = np.array(list(product(range(7), repeat=3)))
    log_gains = network.log_gains(examples, network.log_normalisers()).reshape(-1, 7)
    assert np.exp(log_gains) @ network.prior == pytest.approx(1, abs=1e-4)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(4)

    def generate_cyclic_words() -> list[str]:
        start = rng.randrange(25)
        return [f"n{(start + step) % 25}" for step in range(200)]

    train_df = documents(
        spark, [(n, " ".join(generate_cyclic_words())) for n in range(1200)]
    )
    words = generate_cyclic_words()
    held_out_rows = [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    scores_df = score_documents(
        documents(spark, held_out_rows), train_language_model(train_df, TINY_MODEL_SIZE)
    )
    ordered, shuffled = sorted(scores_df.collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 3 * ordered.score < 0


@pytest.mark.parametrize(
    "training",
    [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []],
    ids=["odd", "wordless", "none"],
)
def test_token_counts_are_exact_for_tail_words_and_edge_cases(spark, training):
    def tokenize(text: str) -> list[str | None]:
        return [*split_into_words(text, lower=True), None]

    counts = Counter(
        token for text in texts_by_id(training).values() for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    model = train_language_model(documents(spark, training), TINY_MODEL_SIZE)
    assert (model.token_count, model.distinct_count) == (counts.total(), len(counts))

    rows = [*EDGE_CASE_ROWS, (1, f"never SEEN {generate_text(9, 50)} ONE")]
    actual = sorted(score_documents(documents(spark, rows), model).collect())
    for row, (doc_id, text) in zip(actual, texts_by_id(rows).items(), strict=True):
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
        assert row[:4] == (
            doc_id,
            len(frequencies),
            np.count_nonzero(frequencies),
            pytest.approx(base_score, abs=1e-6),
        )
        assert -math.inf < row.score < 0
    assert score_documents(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_saved_model_gives_same_scores_after_temp_file_cleanup(spark, target, training):
    docs_df = documents(
        spark, [(1, generate_text(9, 50)), (2, "Ünï 語 unseen"), (3, None)], 1
    )
    with temporary_steps(spark):
        model = train_language_model(documents(spark, training), TINY_MODEL_SIZE)
        expected = sorted(score_documents(docs_df, model).collect())
        model.save(target)
    actual = sorted(
        score_documents(docs_df, LanguageModel.load(spark, target)).collect()
    )
    assert np.array(actual) == pytest.approx(np.array(expected))
