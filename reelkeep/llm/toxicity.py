"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

A hit's weight is the probability that it makes its text toxic. A context window distinguishes
abuse from mentions of abuse: quotation marks and reporting words lower the weight, and addressing
the reader raises it. Scoring is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkeep.llm.arrays import positions_within_runs
from reelkeep.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    prepare_texts,
    without,
)
from reelkeep.llm.fuzzy_terms import NO_TERM, TermMatcher
from reelkeep.llm.tasks import Columns, map_batches
from reelkeep.llm.words import WordBatch
from reelkeep.sources.files import Files

THRESHOLD = 0.3
# Default weight multiplier for misspellings, used when a term has no entry in ``Lexicon.trust``.
MISSPELLING_TRUST = 0.6

# English cue words for reported speech and for addressing the reader.
REPORTING_WORDS = (
    *(
        "call",
        "called",
        "calling",
        "calls",
        "insult",
        "quote",
        "quoted",
        "said",
        "saying",
    ),
    *("says", "slur", "term", "word", "words", "wrote"),
)
SECOND_PERSON_WORDS = ("you", "your", "youre", "yourself", "yourselves")

# Quotation marks, and symbols used to obfuscate letters, as in "id!ot".
_QUOTATION_MARKS = '["“”„«»]'
_MASKING_SYMBOLS = "!$*@"

# Score only the strongest hits per text, so weak hits do not accumulate in long texts.
_MAX_SCORED_HITS = 3
_SCHEMA = (
    "doc_id bigint, score double, n_hits bigint, n_misspelt bigint, n_mentions bigint"
)


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with weights between 0 and 1.

    ``trust`` scales the weight of a term's misspellings. ``harmless`` is an allowlist of ordinary
    words that resemble misspellings, such as "closer" for "loser". ``alone`` scales the weight of
    an ambiguous term when it is a text's strongest hit, so a second hit is needed to flag the text.
    """

    weights: Mapping[str, float]
    trust: Mapping[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()
    alone: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for factors in (self.weights, self.trust, self.alone):
            if invalid_terms := [
                term for term, factor in factors.items() if not 0 <= factor <= 1
            ]:
                raise ValueError(
                    f"the lexicon's numbers for {invalid_terms} are not from 0 to 1"
                )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lexicon to a new, human-editable JSON file."""
        data = {
            name: dict(getattr(self, name)) for name in ("weights", "trust", "alone")
        }
        text = json.dumps(
            data | {"harmless": sorted(self.harmless)}, ensure_ascii=False, indent=2
        )
        files = Files(spark)
        files.write_bytes(files.qualified(path), text.encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Lexicon:
        """Load a lexicon in the JSON format written by ``save``. Only ``weights`` is required."""
        data = json.loads(spark.read.text(path, wholetext=True).first().value)
        return cls(**data | {"harmless": frozenset(data.get("harmless", ()))})


@dataclass(frozen=True)
class ContextConfig:
    """Context window sizes (in words), cue words and discounts for quoted or reported hits."""

    quotation_reach: int = 16
    cue_reach: int = 5
    quoted_factor: float = 0.1
    reported_factor: float = 0.25
    reporting_words: tuple[str, ...] = REPORTING_WORDS
    addressing_words: tuple[str, ...] = SECOND_PERSON_WORDS


@dataclass(frozen=True)
class Spellings:
    """A batch's dictionary-encoded ``words``: ``codes`` index into the ``distinct`` spellings."""

    words: WordBatch
    distinct: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Spellings:
        """Tokenize texts into lowercase words. Each quotation mark is a separate token."""
        spaced = pc.replace_substring_regex(texts, _QUOTATION_MARKS, ' " ')
        words = WordBatch.plain(spaced, also=f'"{_MASKING_SYMBOLS}')
        encoded = pc.ascii_trim(words.strings(), _MASKING_SYMBOLS).dictionary_encode()
        return cls(words, encoded.dictionary, encoded.indices.to_numpy())

    def positions(self, spellings: tuple[str, ...]) -> np.ndarray:
        """Return the positions of all words that match one of ``spellings``."""
        is_match = pc.is_in(self.distinct, pa.array(spellings, pa.string()))
        return np.flatnonzero(is_match.to_numpy(zero_copy_only=False)[self.codes])


@lru_cache(maxsize=1)
def matcher_for(terms: tuple[str, ...]) -> TermMatcher:
    """Return a cached matcher for ``terms``, so a worker reuses automaton states across tasks."""
    return TermMatcher(terms)


def _weigh_spellings(vocabulary: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, ...]:
    """Return the weight, standalone multiplier and edit distance of each spelling."""
    terms = tuple(lexicon.weights)
    term_ids, edits = matcher_for(terms).match(vocabulary)
    weights, standalone_factors = np.zeros((2, len(vocabulary)))
    for code in np.flatnonzero(term_ids != NO_TERM):
        if vocabulary[code].as_py() not in lexicon.harmless:
            term = terms[term_ids[code]]
            trust = lexicon.trust.get(term, MISSPELLING_TRUST) if edits[code] else 1.0
            weights[code], standalone_factors[code] = lexicon.weights[
                term
            ] * trust, lexicon.alone.get(term, 1.0)
    return weights, standalone_factors, edits


def _analyze_hit_contexts(
    spellings: Spellings, hits: np.ndarray, context: ContextConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hit's mention discount factor and whether it targets the reader."""
    words = spellings.words
    quotes = spellings.positions(('"',))

    def count_nearby(
        cues: np.ndarray, positions: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        text_idx = words.text_of(positions)
        start = np.maximum(positions - before, words.bounds[text_idx])
        end = np.minimum(positions + after + 1, words.bounds[text_idx + 1])
        return np.searchsorted(cues, end) - np.searchsorted(cues, start)

    def is_quoted(positions: np.ndarray) -> np.ndarray:
        radius = context.quotation_reach
        is_enclosed = (
            count_nearby(quotes, positions, radius, 0)
            * count_nearby(quotes, positions, 0, radius)
            > 0
        )
        return is_enclosed & (count_nearby(quotes, positions, len(words), 0) % 2 == 1)

    radius = context.cue_reach
    addressing_cues = spellings.positions(context.addressing_words)
    is_targeted = (
        count_nearby(addressing_cues[~is_quoted(addressing_cues)], hits, radius, radius)
        > 0
    )
    is_reported = (
        count_nearby(spellings.positions(context.reporting_words), hits, radius, radius)
        > 0
    )
    discounts = [1.0, context.quoted_factor, context.reported_factor]
    return (
        np.select([is_targeted, is_quoted(hits), is_reported], discounts, 1.0),
        is_targeted,
    )


def _score_batch(
    lexicon: Lexicon, context: ContextConfig, batch: pa.RecordBatch
) -> Columns:
    spellings = Spellings.of(batch["text"])
    weights, standalone_factors, edits = _weigh_spellings(spellings.distinct, lexicon)
    hits = np.flatnonzero((weights > 0)[spellings.codes])
    codes = spellings.codes[hits]
    text_idx = spellings.words.text_of(hits)
    discount, is_targeted = _analyze_hit_contexts(spellings, hits, context)
    hit_scores = weights[codes] * discount

    order = np.lexsort((-hit_scores, text_idx))
    rank = positions_within_runs(text_idx)
    top_untargeted = order[(rank == 0) & ~is_targeted[order]]
    scored_hits = order[rank < _MAX_SCORED_HITS]
    hit_scores[top_untargeted] *= standalone_factors[codes[top_untargeted]]
    clean_prob = np.ones(batch.num_rows)
    np.multiply.at(
        clean_prob,
        text_idx[scored_hits],
        ((1 - hit_scores) ** (1 + is_targeted))[scored_hits],
    )
    indices_by_metric = (text_idx, text_idx[edits[codes] > 0], text_idx[discount < 1])
    return (
        batch["doc_id"],
        1 - clean_prob,
        *(np.bincount(idx, minlength=len(clean_prob)) for idx in indices_by_metric),
    )


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, context: ContextConfig = ContextConfig()
) -> DataFrame:
    """Return ``score`` (0 to 1), ``n_hits``, ``n_misspelt`` and ``n_mentions`` per ``doc_id``.

    The full text is scored and other columns are ignored. Null or empty text scores 0, as does any
    text if the lexicon is empty. Empty input returns no rows. Rows with a null id are dropped, and
    the rest are deduplicated by id, keeping the greatest text.
    """
    return map_batches(
        prepare_texts(documents), partial(_score_batch, lexicon, context), _SCHEMA
    )


def drop_toxic(
    documents: DataFrame,
    lexicon: Lexicon,
    threshold: float = THRESHOLD,
    context: ContextConfig = ContextConfig(),
) -> DataFrame:
    """Return documents that ``score_toxicity`` scores below ``threshold``, keeping all columns."""
    documents = deduplicate_by_id(documents)
    scores = map_batches(
        select_id_and_text(documents), partial(_score_batch, lexicon, context), _SCHEMA
    )
    return without(documents, scores.where(col("score") >= threshold))
