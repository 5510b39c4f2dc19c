"""Test that models outperform their baselines on held-out titles without data leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest

from reelkeep.plans.models.classifiers import predict_credit_category, predict_genres
from reelkeep.plans.models.ratings import predict_ratings
from reelkeep.plans.network.recommendations import recommend_similar_titles
from tests.support import (
    as_tuples,
    assert_rows,
    with_line_numbers,
    query_catalog,
    write_inputs,
)


def read_reported_scores(spark, output_dir: str) -> tuple[float, float]:
    return tuple(
        spark.read.parquet(f"{output_dir}/score")
        .select("model_score", "baseline_score")
        .first()
    )


def test_rating_model_outperforms_mean_baseline(spark, medium_dir, target):
    rows = as_tuples(predict_ratings(spark, medium_dir, target))
    assert all(1 <= predicted <= 10 for *_, predicted in rows)
    train_mean = mean(float(actual) for _, fold, actual, _ in rows if fold == "train")
    held_out = [
        (float(actual), predicted)
        for _, fold, actual, predicted in rows
        if fold == "test"
    ]
    rmse = math.sqrt(mean((actual - predicted) ** 2 for actual, predicted in held_out))
    baseline = math.sqrt(mean((actual - train_mean) ** 2 for actual, _ in held_out))
    assert len(held_out) >= 300
    assert rmse <= 0.92 * baseline
    assert read_reported_scores(spark, target) == pytest.approx((rmse, baseline))


def test_genre_model_outperforms_majority_class_baseline(spark, medium_dir, target):
    genres = set(
        query_catalog(
            medium_dir, r"SELECT tconst, genre FROM basics_genres WHERE genre <> '\N'"
        )
    )
    rows = as_tuples(predict_genres(spark, medium_dir, target))
    train_ids = {tconst for tconst, fold, _ in rows if fold == "train"}
    train_label_counts = Counter(
        genre for tconst, genre in genres if tconst in train_ids
    )
    held_out = [(tconst, genre) for tconst, fold, genre in rows if fold == "test"]
    accuracy = mean(pair in genres for pair in held_out)
    baseline = mean(
        (tconst, train_label_counts.most_common(1)[0][0]) in genres
        for tconst, _ in held_out
    )
    assert {genre for *_, genre in rows} <= train_label_counts.keys()
    assert accuracy >= baseline + 0.25
    assert read_reported_scores(spark, target) == pytest.approx((accuracy, baseline))


def test_category_model_outperforms_majority_class_baseline(spark, medium_dir, target):
    rows = [
        row[2:] for row in as_tuples(predict_credit_category(spark, medium_dir, target))
    ]
    train_label_counts = Counter(
        category for fold, category, _ in rows if fold == "train"
    )
    held_out = [
        (category, predicted) for fold, category, predicted in rows if fold == "test"
    ]
    accuracy = mean(category == predicted for category, predicted in held_out)
    baseline = mean(
        category == train_label_counts.most_common(1)[0][0] for category, _ in held_out
    )
    assert {predicted for *_, predicted in rows} <= train_label_counts.keys()
    assert accuracy >= baseline + 0.4
    assert read_reported_scores(spark, target) == pytest.approx((accuracy, baseline))


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write synthetic feeds with fixed mappings: keyword to genre, genre to rating, job to category.

    The feeds also contain empty, duplicate, oversized and orphaned rows.
    """
    templates = [
        ("moon", "SciFi", "8.0", "camera", "crew"),
        ("love", "Drama", "3.0", None, "actor"),
    ]
    titles, ratings, credits = [], [], []
    for number in range(60):
        tconst, (word, genre, rating, job, category) = (
            f"tt{number}",
            templates[number % 2],
        )
        titles += [
            (tconst, "movie", f" The {word.upper()} ", *[None] * 5, f"{genre}, \\N,")
        ] * 2
        ratings += [(tconst, "99.95"), (tconst, rating), (tconst, "5.5")]
        credits += [(tconst, "1", "nm9", "orphan"), (tconst, "1", "nm1", category, job)]
    return write_inputs(
        tmp_path_factory.mktemp("planted"),
        title_feed=with_line_numbers(
            *titles, (None,), ("tt61", None, "𠮷" * 9000), ("x" * 21, "movie")
        ),
        name_feed=with_line_numbers(("nm1",), (None,)),
        rating_feed=with_line_numbers(*ratings, (None, "7,5")),
        principal_feed=with_line_numbers(
            *credits, (None, "1", None), ("tt1", "x", "nm1")
        ),
    )


@pytest.mark.parametrize(
    ("predict", "answers"),
    [
        (predict_ratings, [pytest.approx(8, abs=0.2), pytest.approx(3, abs=0.2)]),
        (predict_genres, ["SciFi", "Drama"]),
        (predict_credit_category, ["crew", "actor"]),
    ],
)
def test_models_learn_synthetic_signal_despite_dirty_data(
    spark, planted_dir, predict, answers
):
    held_out = as_tuples(predict(spark, planted_dir).where("fold = 'test'"))
    expected = {f"tt{number}": answers[number % 2] for number in range(0, 60, 5)}
    assert {row[0]: row[-1] for row in held_out} == expected


def write_labelled_inputs(
    input_dir, title_numbers, held_out_label: str, held_out_rating: str
) -> str:
    def get_label(n: int) -> str:
        return held_out_label if n % 5 == 0 else "ab"[n % 2]

    return write_inputs(
        input_dir,
        title_feed=with_line_numbers(
            *[
                (f"tt{n}", "movie", "xy"[n % 2], *[None] * 5, get_label(n))
                for n in title_numbers
            ]
        ),
        name_feed=with_line_numbers(("nm1",)),
        episode_feed=with_line_numbers(
            *[(f"tt{n}", f"tt{title_numbers[n % 2]}") for n in title_numbers]
        ),
        rating_feed=with_line_numbers(
            *[
                (f"tt{n}", str(3 + n % 2) if n % 5 else held_out_rating)
                for n in title_numbers
            ]
        ),
        principal_feed=with_line_numbers(
            *[(f"tt{n}", "1", "nm1", get_label(n), "xy"[n % 2]) for n in title_numbers]
        ),
    )


@pytest.mark.parametrize(
    ("predict", "other_answers"),
    [
        (predict_ratings, ("a", "10")),
        (predict_genres, ("c", "1")),
        (predict_credit_category, ("c", "1")),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, predict, other_answers
):
    def get_predictions(label: str, rating: str) -> dict:
        input_dir = write_labelled_inputs(
            tmp_path / f"{label}{rating}", range(40), label, rating
        )
        return {row[0]: row[-1] for row in as_tuples(predict(spark, input_dir))}

    original = get_predictions("a", "1")
    relabelled = get_predictions(*other_answers)
    assert len(set(original.values())) > 1
    assert original == (
        pytest.approx(relabelled) if predict is predict_ratings else relabelled
    )


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [([5, 10], [5.5, None, None]), ([5, 11], [4.0, "b", "b"])],
    ids=["none", "one"],
)
def test_predictions_with_zero_or_one_training_title(
    spark, tmp_path, numbers, expected
):
    input_dir = write_labelled_inputs(tmp_path, numbers, "a", "9")
    for predict, expected_value in zip(
        [predict_ratings, predict_genres, predict_credit_category], expected
    ):
        assert [row[-1] for row in as_tuples(predict(spark, input_dir))] == [
            expected_value,
            expected_value,
        ]


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_similar_titles_match_brute_force(spark, data_dir):
    [(title_count,)] = query_catalog(data_dir, "SELECT count(*) FROM title_basics")
    feature_rows = query_catalog(
        data_dir,
        """
        SELECT tconst, 'person', nconst FROM principals
        UNION SELECT tconst, 'person', nconst FROM (FROM crew_directors UNION FROM crew_writers)
        UNION SELECT tconst, 'series', parenttconst FROM episodes
        UNION SELECT tconst, 'genre', genre FROM basics_genres WHERE genre <> '\\N'
        """,
    )
    feature_counts = Counter(row[1:] for row in feature_rows)
    features = defaultdict(set)
    for title, *feature in feature_rows:
        features[title].add(tuple(feature))

    def score_pair(a: str, b: str) -> float:
        return sum(
            math.log1p(title_count / feature_counts[shared])
            for shared in features[a] & features[b]
        )

    scores_by_title = defaultdict(list)
    for title, _, other, actual_score, *_ in sorted(
        as_tuples(recommend_similar_titles(spark, data_dir))
    ):
        assert actual_score == pytest.approx(score_pair(title, other), abs=1e-4)
        scores_by_title[title].append(actual_score)
    for title in features:
        scores = sorted(
            (score_pair(title, other) for other in features if other != title),
            reverse=True,
        )
        assert scores_by_title[title] == pytest.approx(
            [value for value in scores[:5] if value], abs=1e-4
        )


def test_similar_titles_rank_by_shared_people_and_genre_overlap(spark, tmp_path):
    casts = {"tt1": range(11), "tt2": [10], "tt3": range(10), "tt4": range(10)}
    genres = dict.fromkeys(casts) | {"tt5": "Drama,Comedy,War", "tt6": "Drama,Comedy"}
    credits = [(title, str(n), f"nm{n}") for title, cast in casts.items() for n in cast]
    input_dir = write_inputs(
        tmp_path,
        title_feed=with_line_numbers(
            *[
                (title, *[None] * 7, title_genres)
                for title, title_genres in genres.items()
            ]
        ),
        name_feed=with_line_numbers(*[(f"nm{n}",) for n in range(11)]),
        principal_feed=with_line_numbers(*credits),
    )
    assert_rows(
        recommend_similar_titles(spark, input_dir)
        .where("tconst IN ('tt1', 'tt5')")
        .drop("score"),
        [("tt1", 1, "tt3"), ("tt1", 2, "tt4"), ("tt1", 3, "tt2"), ("tt5", 1, "tt6")],
    )


def test_model_learns_rare_genre_despite_class_imbalance(spark, tmp_path):
    samples = [("saloon", "Western")] * 50 + [("tears", "Drama")] * 30_000
    titles = [
        (f"tt{n}", "film", word, *[None] * 5, genre)
        for n, (word, genre) in enumerate(samples)
    ]
    predictions_df = predict_genres(
        spark, write_inputs(tmp_path, title_feed=with_line_numbers(*titles))
    )
    assert_rows(
        predictions_df.drop("fold"), [(title[0], title[-1]) for title in titles]
    )
