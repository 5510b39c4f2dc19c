"""Learn a language-agnostic toxicity lexicon from documents labelled toxic or clean.

Spark counts the examples containing each word and shortlists the words associated with toxicity.
Many of these merely co-occur with toxic terms, such as the rare words of a heavily duplicated toxic
page. A sparse noisy-or model therefore selects the final terms: the words that explain toxicity no
other word accounts for, and their toxic variants.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    log,
    substring,
    when,
    xxhash64,
)

from reelkeep.llm.arrays import lengths_to_row_indices
from reelkeep.llm.corpus import deduplicate_by_id, prepare_texts
from reelkeep.llm.fuzzy_terms import TermMatcher
from reelkeep.llm.tasks import Columns, map_batches
from reelkeep.llm.toxicity import MISSPELLING_TRUST, Lexicon, Spellings, matcher_for
from reelkeep.operators.joins import lookup_join
from reelkeep.workspace import materialize, materialize_with_metrics

# Prior odds against a word being toxic: for any word, and for a spelling variant of a term.
_ODDS_AGAINST_WORD = 2000
_ODDS_AGAINST_VARIANT = 10
_STEM_LENGTH = 5
_CANDIDATES_PER_TERM = 25
_MIN_TOXICITY_PROB = 0.02
_FITTING_STEPS = 40
# Pseudocount added to each word's clean count to keep the model sparse.
_CLEAN_PSEUDOCOUNT = 0.5
# Number of similarly spelled benign words that halves the trust in a term's misspellings.
_TRUST_HALVING_NEIGHBOURS = 2


def _word_occurrences(spellings: Spellings) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, spelling code) pairs as two arrays."""
    pairs = pa.array(
        lengths_to_row_indices(spellings.words.counts) << 32 | spellings.codes
    ).unique()
    return np.divmod(pairs.to_numpy(), 2**32)


def _count_words(batch: pa.RecordBatch) -> Columns:
    spellings = Spellings.of(batch["text"])
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    text_idx, codes = _word_occurrences(spellings)
    count_codes = partial(np.bincount, minlength=len(spellings.distinct))
    return (
        spellings.distinct,
        count_codes(codes[is_toxic[text_idx]]),
        count_codes(codes[~is_toxic[text_idx]]),
    )


def _find_candidate_occurrences(shortlist: pa.Array, batch: pa.RecordBatch) -> Columns:
    spellings = Spellings.of(batch["text"])
    text_idx, codes = _word_occurrences(spellings)
    word_idx = (
        pc.index_in(spellings.distinct, shortlist).fill_null(-1).to_numpy()[codes]
    )
    return batch["doc_id"].take(text_idx[word_idx >= 0]), word_idx[word_idx >= 0]


def _find_misspellings(terms: tuple[str, ...], batch: pa.RecordBatch) -> Columns:
    term_idx, edits = matcher_for(terms).match(batch["word"])
    return *batch.filter(edits > 0).columns, term_idx[edits > 0]


def _sum_label_counts(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_candidate_terms(
    counts: DataFrame, base_rate: float, limit: int
) -> pa.Table:
    """Return the words that occur mostly in toxic examples, ranked by strength of evidence.

    A rare word inherits the pooled evidence of all words with its stem, such as other inflections.
    """
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    clean_evidence = when(
        clean > 0, clean * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    evidence = toxic * log(toxic_rate / base_rate) + clean_evidence
    is_mostly_toxic = (toxic_rate >= 0.5) & (toxic_rate > base_rate)

    words = counts.withColumn("stem", substring("word", 1, _STEM_LENGTH))
    stems = (
        _sum_label_counts(words, "stem")
        .where(is_mostly_toxic)
        .select("stem", evidence.alias("borrowed"))
    )
    scored = lookup_join(
        words.where(is_mostly_toxic & ~col("word").isin("", '"')), stems, "stem", "left"
    )
    scored = scored.select(
        *counts.columns, greatest(evidence, "borrowed").alias("evidence")
    )
    return scored.orderBy(desc("evidence"), "word").limit(limit).toArrow()


def _fit_toxicity_probs(
    cost: np.ndarray, word_idx: np.ndarray, example_idx: np.ndarray
) -> np.ndarray:
    """Fit each word's probability of making a text toxic by multiplicative likelihood updates."""
    hazard = np.full(len(cost), 1e-4)
    for _ in range(_FITTING_STEPS):
        example_grad = 1 / np.expm1(
            np.clip(np.bincount(example_idx, hazard[word_idx]), 1e-9, 50)
        )
        word_grad = np.bincount(word_idx, example_grad[example_idx], len(cost))
        hazard *= (word_grad / cost) ** (0.2 / (1 + hazard))
    return -np.expm1(-hazard)


def _independent_counts(
    toxic: np.ndarray, word_idx: np.ndarray, example_idx: np.ndarray
) -> np.ndarray:
    """Return each word's toxic example count, discounted for co-occurrence.

    A word's examples are grouped by their top-ranked word. The largest group under another word
    counts as a single example.
    """
    top_word = np.full(example_idx.max(initial=0) + 1, len(toxic))
    np.minimum.at(top_word, example_idx, word_idx)
    pairs = np.stack([word_idx, top_word[example_idx]])[
        :, word_idx != top_word[example_idx]
    ]
    (weaker_words, _), pair_counts = np.unique(pairs, axis=1, return_counts=True)
    max_shared = np.ones(len(toxic), np.int64)
    np.maximum.at(max_shared, weaker_words, pair_counts)
    return toxic - max_shared + 1


def _single_term_toxicity_probs(
    toxic: np.ndarray, clean: np.ndarray, hits_per_example: np.ndarray
) -> np.ndarray:
    """Estimate, for each term, the probability that a text containing only that term is toxic."""
    single_hit_counts = (
        toxic
        * (np.count_nonzero(hits_per_example == 1) + 1)
        / (hits_per_example.sum() + 1)
    )
    # Good-Turing: terms with one clean occurrence give the expected count for those with none.
    unseen_count = (np.count_nonzero(clean == 1) + 0.01) / (
        np.count_nonzero(clean == 0) + 1
    )
    return single_hit_counts / (
        single_hit_counts + np.maximum(clean, min(unseen_count, 1))
    )


def _fit_terms(shortlist: pa.Table, occurrences: pa.Table, max_terms: int) -> Lexicon:
    """Select and weight terms from the shortlisted words' occurrences in toxic examples."""
    words = shortlist["word"].combine_chunks()
    word_idx = occurrences["place"].to_numpy()
    toxic, clean, evidence = (
        shortlist[name].to_numpy() for name in ("toxic", "clean", "evidence")
    )
    _, example_idx = np.unique(occurrences["doc_id"].to_numpy(), return_inverse=True)
    evidence = evidence * _independent_counts(toxic, word_idx, example_idx) / toxic
    posterior = 1 / (1 + _ODDS_AGAINST_WORD * np.exp(-evidence))
    is_core_term = (
        posterior
        * _fit_toxicity_probs(
            (clean + _CLEAN_PSEUDOCOUNT) / posterior, word_idx, example_idx
        )
        >= _MIN_TOXICITY_PROB
    )

    nearest_term, _ = TermMatcher(words.filter(is_core_term).to_pylist()).match(words)
    variant_posterior = np.append(posterior[is_core_term], 0)[nearest_term]
    variant_posterior /= 1 + _ODDS_AGAINST_VARIANT * np.exp(-evidence)
    weights = (
        np.where(is_core_term, posterior, variant_posterior)
        * toxic
        / (toxic + clean + _CLEAN_PSEUDOCOUNT)
    )
    selected = np.argsort(-weights, kind="stable")[
        : min(max_terms, np.count_nonzero(weights))
    ]
    hits = np.bincount(example_idx[np.isin(word_idx, selected)])
    terms = words.take(selected).to_pylist()
    single_term_probs = _single_term_toxicity_probs(
        toxic[selected], clean[selected], hits
    )
    return Lexicon(
        weights=dict(zip(terms, weights[selected].tolist())),
        alone=dict(zip(terms, single_term_probs.tolist())),
    )


def _adjust_for_neighbours(lexicon: Lexicon, counts: DataFrame, limit: int) -> Lexicon:
    """Allowlist benign words that fuzzy-match a term, and lower the trust in its misspellings."""
    terms = tuple(lexicon.weights)
    benign_words = counts.where("clean > toxic").drop("toxic")
    schema = "word string, clean bigint, term int"
    neighbours = materialize(
        map_batches(benign_words, partial(_find_misspellings, terms), schema)
    )
    trust = neighbours.groupBy("term").agg(
        MISSPELLING_TRUST / (1 + count("*") / _TRUST_HALVING_NEIGHBOURS)
    )
    most_frequent = neighbours.orderBy(desc("clean"), "word").limit(limit)
    return replace(
        lexicon,
        trust={terms[term_idx]: factor for term_idx, factor in trust.collect()},
        harmless=frozenset(row.word for row in most_frequent.collect()),
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Fit a lexicon of up to ``max_terms`` terms using the ``toxic`` column of ``labels``.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. Null labels
    and labels of unknown documents are ignored, and conflicting labels resolve to toxic.
    The lexicon is empty if there are no toxic examples.
    """
    texts = prepare_texts(documents)
    unique_labels = deduplicate_by_id(
        labels.select("doc_id", col("toxic").cast("boolean")), value="toxic"
    )
    valid_labels = unique_labels.dropna().join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sample = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples, metrics = materialize_with_metrics(
        texts.join(broadcast(sample), "doc_id"), toxic=count_if("toxic"), all=count("*")
    )
    if not metrics["toxic"]:
        return Lexicon({})
    base_rate = metrics["toxic"] / (metrics["all"] + 1)
    max_candidates = max_terms * _CANDIDATES_PER_TERM

    partial_counts = map_batches(
        examples, _count_words, "word string, toxic int, clean int"
    )
    counts = materialize(_sum_label_counts(partial_counts, "word"))
    shortlist = _select_candidate_terms(counts, base_rate, max_candidates)
    words = shortlist["word"].combine_chunks()
    occurrences = map_batches(
        examples.where("toxic"),
        partial(_find_candidate_occurrences, words),
        "doc_id bigint, place int",
    )
    return _adjust_for_neighbours(
        _fit_terms(shortlist, occurrences.toArrow(), max_terms), counts, max_candidates
    )
