"""Consistency checks for rows that satisfy every constraint but contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, when, zeroifnull

from reelkeep.catalog.reading import open_catalog
from reelkeep.operators.frames import union_all
from reelkeep.operators.joins import lookup_join
from reelkeep.operators.ordered import WindowAggregate, OrderedGroups


def episode_numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in each season's episode numbers."""
    season_key = ["parenttconst", "seasonnumber"]
    number = col("episodenumber")
    episodes = open_catalog(spark, data_dir).read("episodes")
    number_counts = (
        episodes.where(col("seasonnumber").isNotNull() & (number >= 1))
        .groupBy(*season_key, number)
        .agg(F.count("*").alias("holders"))
    )
    ordered = OrderedGroups.of(number_counts, season_key, ["episodenumber"]).fold(
        previous=WindowAggregate("max", number)
    )
    expected = zeroifnull("previous") + 1
    occurrences = col("holders")

    def select_issues(
        issue: str, first: Column, last: Column, count: Column, condition: Column
    ) -> DataFrame:
        return ordered.rows.where(condition).select(
            *season_key,
            first.alias("first_number"),
            last.alias("last_number"),
            lit(issue).alias("issue"),
            count.cast("bigint").alias("episode_count"),
        )

    gaps = select_issues(
        "gap", expected, number - 1, lit(0), condition=number > expected
    )
    return gaps.unionByName(
        select_issues("reused", number, number, occurrences, condition=occurrences > 1)
    )


def unmatched_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the title-person links that are inconsistent across credits, crew and known-for."""
    catalog = open_catalog(spark, data_dir)
    link_key = ["tconst", "nconst"]
    credits = catalog.read("principals").select(
        *link_key,
        lit(True).alias("credited"),
        (col("category") == "director").alias("credited_director"),
        (col("category") == "writer").alias("credited_writer"),
    )
    link_dfs = [
        catalog.read(name).select(*link_key, lit(True).alias(name))
        for name in ("crew_directors", "crew_writers", "name_known_for")
    ]
    links = union_all([credits, *link_dfs])
    flag_columns = links.drop(*link_key).columns
    link_flags = links.groupBy(*link_key).agg(
        *[(count_if(name) > 0).alias(name) for name in flag_columns]
    )
    is_director = col("crew_directors")
    is_writer = col("crew_writers")
    checks = {
        "director_not_credited": is_director & ~col("credited_director"),
        "director_not_in_crew": col("credited_director") & ~is_director,
        "writer_not_credited": is_writer & ~col("credited_writer"),
        "writer_not_in_crew": col("credited_writer") & ~is_writer,
        "known_for_without_work": col("name_known_for")
        & ~(col("credited") | is_director | is_writer),
    }
    issues = explode(
        array(*[when(condition, issue) for issue, condition in checks.items()])
    )
    return link_flags.select(issues.alias("issue"), *link_key).where(
        col("issue").isNotNull()
    )


def implausible_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag years that fall below the lower bound implied by another column or table."""
    catalog = open_catalog(spark, data_dir, rows=["title_basics", "name_basics"])
    titles = catalog.read("title_basics")
    people = catalog.read("name_basics")
    start_years = titles.select("tconst", "startyear")
    birth_years = people.select("nconst", "birthyear")
    episodes = lookup_join(
        lookup_join(catalog.read("episodes"), start_years, "tconst"),
        start_years.toDF("parenttconst", "series_start"),
        "parenttconst",
    )
    credits = lookup_join(
        lookup_join(catalog.read("principals"), start_years, "tconst"),
        birth_years,
        "nconst",
    )

    def find_early_years(
        issue: str, df: DataFrame, year_column: str, min_year_column: str
    ) -> DataFrame:
        return df.where(col(year_column) < col(min_year_column)).select(
            lit(issue).alias("issue"),
            *[name for name in ("tconst", "nconst") if name in df.columns],
            col(year_column).alias("found_year"),
            col(min_year_column).alias("earliest_allowed"),
        )

    return union_all(
        [
            find_early_years(
                "credited_before_birth", credits, "startyear", "birthyear"
            ).distinct(),
            find_early_years("ends_before_start", titles, "endyear", "startyear"),
            find_early_years("dies_before_birth", people, "deathyear", "birthyear"),
            find_early_years(
                "episode_before_series", episodes, "startyear", "series_start"
            ),
        ]
    )
