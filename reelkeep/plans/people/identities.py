"""Entity resolution for people who are stored under more than one id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    regexp_replace,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from reelkeep.catalog.reading import open_catalog
from reelkeep.functions.text import NULL_MARKER, ascii_lower, fold_spelling
from reelkeep.operators.frames import all_of, union_all
from reelkeep.operators.graph import connected_components
from reelkeep.operators.joins import candidates, lookup_join
from reelkeep.operators.similarity import (
    generate_deletion_variants,
    one_edit_neighbours,
)
from reelkeep.people.requests import accepted_writes, parse_requests, winning_writes
from reelkeep.sources.inputs import read_input
from reelkeep.workspace import materialize, run_concurrently

# A match key is used only if the expected number of coincidental matches is below this threshold.
MAX_COLLISION_PROBABILITY = 0.2
# Padding for a name's observed birth year range, since the name stays in use beyond that range.
_NAME_POPULARITY_YEARS = 10
# Probability that two people born in the same year also die in the same year.
_SAME_DEATH_YEAR_PROBABILITY = 1 / 30
# Name length at which a coincidental one-edit match has probability 0.5. Each extra letter halves it.
_DISTINCTIVE_NAME_LENGTH = 6
# Bits dropped from each match key hash. This is safe because hash collisions are resolved later.
_SPARED_BITS = 24

_YEAR_COLUMNS = 3
# Below this length, a one-letter difference usually means a different name rather than a typo.
MIN_LENGTH_FOR_TYPOS = 8

_YEAR_COLUMNS = ("birthyear", "deathyear")


def duplicate_people_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each person, the others born in the same year whose name is within one edit.

    ASCII case and repeated spaces are ignored. Each row also includes the closest candidate.
    """
    people = open_catalog(spark, data_dir).read("name_basics")
    eligible = people.where(
        col("birthyear").isNotNull() & (col("primaryname") != NULL_MARKER)
    )
    normalized_name = regexp_replace(ascii_lower("primaryname"), " +", " ")
    neighbours = one_edit_neighbours(
        eligible.select("nconst", "birthyear", normalized_name)
    )
    return neighbours.toDF("nconst", "candidate_count", "best_nconst", "best_distance")


def _years_agree() -> Column:
    return all_of(F.min(year).eqNullSafe(F.max(year)) for year in _YEAR_COLUMNS)


def _build_match_keys(df: DataFrame, key_type: str, *key_columns: str) -> DataFrame:
    """Build a match key (``clue``) for each row. People who share a key are candidate duplicates."""
    return df.select(
        concat_ws("|", lit(key_type), *key_columns).alias("clue"),
        "nconst",
        *_YEAR_COLUMNS,
    )


def _build_year_match_keys(
    df: DataFrame, key_type: str, *key_columns: str
) -> DataFrame:
    """Build match keys on name plus birth year, and name plus both years, where collisions are unlikely."""
    probability = col("chance")
    lifespan = concat("birthyear", lit(":"), "deathyear")
    year_keys = array(
        when(probability < MAX_COLLISION_PROBABILITY, col("birthyear").cast("string")),
        when(
            probability * _SAME_DEATH_YEAR_PROBABILITY < MAX_COLLISION_PROBABILITY,
            lifespan,
        ),
    )
    exploded = df.withColumn("dates", explode(year_keys)).where(
        col("dates").isNotNull()
    )
    return _build_match_keys(exploded, key_type, "dates", *key_columns)


def _with_collision_probability(people: DataFrame) -> DataFrame:
    """Add ``chance``, the expected same-name count in a birth year, estimated from the other years."""
    year_span = (
        F.max("birthyear").cast("int") - F.min("birthyear") + 1 + _NAME_POPULARITY_YEARS
    )
    cohorts = people.groupBy("spelling", "birthyear").count()
    name_stats = cohorts.groupBy("spelling").agg(
        F.sum("count").alias("bearers"), year_span.alias("years")
    )
    rates = lookup_join(cohorts, name_stats, "spelling").selectExpr(
        "spelling", "birthyear", "(bearers - count) / years AS chance"
    )
    return lookup_join(people, rates, ["spelling", "birthyear"])


def _build_fuzzy_match_keys(people: DataFrame) -> DataFrame:
    """Build match keys shared by names one edit apart, penalizing shorter names.

    One representative per spelling and birth year is enough, since the exact-name key links the rest.
    """

    def add_length_penalty(df: DataFrame, length: Column) -> DataFrame:
        return df.withColumn(
            "chance", col("chance") + 0.5 ** (length - _DISTINCTIVE_NAME_LENGTH + 1)
        )

    spellings = people.groupBy("birthyear", "spelling", "chance").agg(
        F.min("nconst").alias("nconst"),
        F.min("deathyear").alias("deathyear"),
        _years_agree().alias("is_one_person"),
    )
    representatives = materialize(spellings.where("is_one_person"))
    length = F.length("spelling")
    variants = generate_deletion_variants(
        add_length_penalty(representatives, length), "spelling"
    )
    existing = representatives.select("birthyear", col("spelling").alias("shortened"))
    deletion_matches = candidates(variants, existing).join(
        existing, existing.columns, "left_semi"
    )
    return union_all(
        [
            _build_year_match_keys(variants, "replaced", "position", "shortened"),
            _build_year_match_keys(materialize(deletion_matches), "cut", "shortened"),
            _build_year_match_keys(
                add_length_penalty(representatives, length + 1), "cut", "spelling"
            ),
        ]
    )


def _build_all_match_keys(people: DataFrame, titles: DataFrame) -> DataFrame:
    with_name = materialize(people.drop("primaryname")).where(col("spelling") != "")
    scored = materialize(
        _with_collision_probability(with_name.where(col("birthyear").isNotNull()))
    )
    title_keys = _build_match_keys(
        materialize(lookup_join(titles, with_name, "nconst")),
        "worked",
        "spelling",
        "tconst",
    )
    return union_all(
        [
            _build_year_match_keys(scored, "named", "spelling"),
            _build_fuzzy_match_keys(scored),
            title_keys,
        ]
    )


def _find_matches(match_keys: DataFrame) -> DataFrame:
    """Return (clue, nconst) rows for match keys shared by several people without conflicting years.

    Most keys belong to a single person. These are detected by hash, which is cheaper to shuffle
    than the full key, and filtered out map-side.
    """
    hashed = match_keys.withColumn(
        "digest", shiftrightunsigned(xxhash64("clue"), _SPARED_BITS)
    )
    hash_counts = (
        hashed.select("digest").repartition("digest").groupBy("digest").count()
    )
    shared_keys = candidates(hashed, hash_counts.where("count > 1").select("digest"))
    shared_keys = materialize(shared_keys.drop("digest").distinct())
    is_valid_match = _years_agree() & (F.min("nconst") != F.max("nconst"))
    key_validity = shared_keys.groupBy("clue").agg(is_valid_match.alias("sound"))
    return materialize(
        lookup_join(shared_keys, key_validity.where("sound"), "clue").select(
            "clue", "nconst"
        )
    )


def resolve_identities(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Add an ``identity`` shared by all ids of a person, given distinct (tconst, nconst) ``titles``.

    Names are compared ignoring case, accents and punctuation. Ids match if they have the same name
    and a title in common. They also match if their names are within one edit and their birth years
    are equal, unless the collision probability is too high. That probability rises for common
    names and short misspelt ones, and drops sharply if the death year also matches.

    A match key is discarded if its records have conflicting years. Matches are transitive, but a
    connected component with conflicting years is split by birth and death year.
    """
    normalized_name = when(
        col("primaryname") != NULL_MARKER, fold_spelling("primaryname")
    )
    matches = _find_matches(
        _build_all_match_keys(people.withColumn("spelling", normalized_name), titles)
    )
    components = connected_components(matches).toDF("nconst", "component")

    components = components.join(people, "nconst")
    consistency = components.groupBy("component").agg(
        _years_agree().alias("consistent")
    )
    split_key = when(~col("consistent"), struct(*_YEAR_COLUMNS))
    identities = lookup_join(components, consistency, "component").select(
        "nconst", "component", split_key.alias("years")
    )
    identity = struct(coalesce("component", "nconst").alias("id"), "years")
    return people.join(identities, "nconst", "left").select(
        *people.columns, identity.alias("identity")
    )


def resolve_person_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every person id from the feed and the write service to the id that survives a merge.

    Survivorship rules, in order: prefer feed ids over service ids, then the id with the most
    titles, then the smallest id.
    """
    catalog = open_catalog(spark, data_dir, keys=["title_basics"], rows=["name_basics"])
    writes = accepted_writes(
        parse_requests(read_input(spark, data_dir, "person_requests"))
    )
    current_people = winning_writes(union_all([catalog.read("name_basics"), writes]))
    title_links = union_all(
        catalog.read(name).select("tconst", "nconst")
        for name in ("principals", "name_known_for")
    )
    plans = {
        "people": current_people.select("nconst", "primaryname", *_YEAR_COLUMNS),
        "titles": title_links.distinct(),
    }
    people, titles = run_concurrently(
        spark, lambda name: materialize(plans[name]), plans
    ).values()

    feed_ids = catalog.keys("name_basics").withColumn("source", lit("feed"))
    title_counts = titles.groupBy("nconst").agg(count("*").alias("title_count"))
    resolved = materialize(
        resolve_identities(people, titles)
        .join(feed_ids, "nconst", "left")
        .join(title_counts, "nconst", "left")
        .fillna({"source": "service", "title_count": 0})
    )
    survivor_priority = struct(col("source") != "feed", -col("title_count"), "nconst")
    survivors = resolved.groupBy("identity").agg(
        F.min(survivor_priority)["nconst"].alias("surviving_nconst"),
        count("*").alias("id_count"),
    )
    return lookup_join(resolved, survivors, "identity").select(
        "nconst",
        "surviving_nconst",
        "id_count",
        "source",
        "primaryname",
        *_YEAR_COLUMNS,
        "title_count",
    )
