"""Tests for fuzzy matching, contextual scoring and lexicon learning. All insults are synthetic."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkeep.llm.fuzzy_terms import NO_TERM, TermMatcher, allowed_edits
from reelkeep.llm.lexicon_learning import learn_lexicon
from reelkeep.llm.toxicity import THRESHOLD, Lexicon, drop_toxic, score_toxicity
from reelkeep.workspace import create_report_df
from tests.llm.support import EDGE_CASE_ROWS, texts_by_id, documents, generate_text

LEXICON = Lexicon(
    {"idiot": 0.9, "loser": 0.9, "disgusting": 0.9}, harmless=frozenset({"closer"})
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("aé", min_size=1, max_size=11), max_size=8, unique=True),
    st.lists(st.text("aaéx", max_size=12), max_size=40),
)
def test_matcher_finds_nearest_term_within_edit_limit(terms, words):
    def find_nearest_term(word: str) -> tuple[int, int]:
        candidates = [(distance(word, term), i) for i, term in enumerate(terms)]
        matches = [
            (edits, i) for edits, i in candidates if edits <= allowed_edits(terms[i])
        ]
        return min(matches, default=(0, NO_TERM))

    words = [*words, *(term[1:-1] for term in terms)]
    term_indices, edits = TermMatcher(terms).match(pa.array(words, pa.string()))
    assert list(zip(edits, term_indices)) == [find_nearest_term(word) for word in words]


def test_flags_abuse_across_spelling_variants_but_not_mentions(spark):
    abusive = [
        "What an IDIOT.",
        "what an id1ot",
        "what an idoit",
        "what an *id!ot*!",
        "simply dissgustin",
        'you are a "loser"',
        "I said that you are an idiot",
        '"Fine," idiot, "fine."',
        f"{generate_text(1, 30_000)} loser",
    ]
    harmless = [
        "come closer",
        "the idyll is old",
        "The word idiot has Greek roots.",
        "He shouted “you disgusting idiot, you loser” and left.",
        'an open mark " ends here',
    ]
    rows = list(enumerate([*harmless, *abusive]))
    scores = {
        row.doc_id: row
        for row in score_toxicity(documents(spark, rows), LEXICON).collect()
    }
    assert [
        text for doc_id, text in rows if scores[doc_id].score >= THRESHOLD
    ] == abusive
    assert (scores[3].n_hits, scores[3].n_mentions, scores[6].n_misspelt) == (3, 3, 1)
    assert scores[5].score == pytest.approx(0.9)


def test_lexicon_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    terms = ["grolk", "vashnirek", "zümplo"]
    rows = [
        (n, f"{generate_text(n, 30)} {terms[n % 3] if n % 5 == 0 else 'golk'}")
        for n in range(600)
    ]
    rows += [
        (n, f"{generate_text(7000, 80)} unusual grolk {n}")
        for n in range(1000, 1500, 5)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (5, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    lexicon = learn_lexicon(
        documents(spark, rows), create_report_df(spark, labels, LABELS_SCHEMA)
    )
    assert {term for term, weight in lexicon.weights.items() if weight > 0.1} == set(
        terms
    )

    unseen = [
        "so vashnirrek",
        "ZÜMPLO!",
        "golk golk golk",
        f"unusual {generate_text(7000, 20)}",
    ]
    filtered_df = drop_toxic(documents(spark, enumerate(unseen)), lexicon)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_score_zero_and_are_retained(spark, rows):
    df = documents(spark, rows)
    scores = score_toxicity(df, LEXICON).select("doc_id", "score").collect()
    assert sorted(map(tuple, scores)) == [(doc_id, 0.0) for doc_id in texts_by_id(rows)]
    filtered_df = drop_toxic(
        df, learn_lexicon(df, create_report_df(spark, [], LABELS_SCHEMA))
    )
    assert (filtered_df.columns, filtered_df.count()) == (df.columns, len(scores))


def test_toxic_examples_without_words_produce_empty_lexicon(spark):
    labels_df = create_report_df(spark, [(-7, 1), (-6, 1)], LABELS_SCHEMA)
    assert learn_lexicon(documents(spark, EDGE_CASE_ROWS), labels_df) == Lexicon({})


def test_lexicon_round_trips_and_validates_handwritten_json(spark, tmp_path):
    lexicon = Lexicon(
        {"zümplo": 0.9}, {"zümplo": 0.2}, frozenset({"sample"}), {"zümplo": 0.5}
    )
    lexicon.save(spark, f"{tmp_path}/learnt.json")
    assert Lexicon.load(spark, f"{tmp_path}/learnt.json") == lexicon
    (tmp_path / "short.json").write_text('{"weights": {"grolk": 1}}')
    assert Lexicon.load(spark, f"{tmp_path}/short.json") == Lexicon({"grolk": 1})
    (tmp_path / "percent.json").write_text('{"weights": {"grolk": 90}}')
    with pytest.raises(ValueError, match="grolk"):
        Lexicon.load(spark, f"{tmp_path}/percent.json")
