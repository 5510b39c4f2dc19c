"""A single streaming job for dependent catalog writes: people and their credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from reelkeep.catalog.loader import Loader, load_tables
from reelkeep.catalog.reading import open_namespace
from reelkeep.catalog.tables import PROVENANCE_SCHEMA
from reelkeep.operators.constraints import (
    ELIGIBLE,
    classify_rows,
    cast_to_stored_types,
    extract_input_rows,
)
from reelkeep.operators.frames import union_all
from reelkeep.operators.joins import lookup_join, filter_by_keys
from reelkeep.operators.keyed import first_per_key
from reelkeep.people.merging import merge_requests
from reelkeep.people.requests import PEOPLE
from reelkeep.sources.inputs import FEEDS
from reelkeep.sources.namespace import Namespace
from reelkeep.streaming.follower import FileStreamConsumer
from reelkeep.workspace import materialize, materialize_with_count

_STREAM_FOLDER = "streams/catalog_writes"


class CatalogWriter(FileStreamConsumer):
    """Merges each batch's requests into the person table, then appends its new credits.

    Both steps are idempotent, so a batch can be retried after a failure at any point.
    """

    inputs = ("person_requests", "feed_updates")
    batch_bytes = None

    def __init__(self, namespace: Namespace, data_dir: str) -> None:
        super().__init__(
            namespace.spark, data_dir, f"{namespace.location}/{_STREAM_FOLDER}"
        )
        self._namespace = namespace
        self._people = namespace.table(PEOPLE.name)
        self._credits = namespace.table("principals")
        namespace.create([PEOPLE.name, "principals"])

    def prepare(self, requests: DataFrame, updates: DataFrame) -> DataFrame:
        feed = FEEDS["principal_feed"]
        credit_lines = updates.where(col("feed_name") == feed.name)
        return union_all(
            [requests, credit_lines.select("line_no", "delivered_at", *feed.fields)]
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        batch = materialize(batch)
        is_request = col("request_id").isNotNull()
        merge_requests(self._namespace, batch.where(is_request), small_batch=True)
        self._append_credits(batch.where(~is_request))

    def result(self) -> DataFrame:
        credits = lookup_join(
            self._credits.read(extra=PROVENANCE_SCHEMA), self._people.read(), "nconst"
        )
        output_columns = ["nconst", "category", "delivered_at", "primaryname"]
        return credits.select(*self._credits.key, *output_columns)

    def _append_credits(self, lines: DataFrame) -> None:
        spec = self._credits.spec
        key = list(self._credits.key)
        incoming, row_count = materialize_with_count(
            extract_input_rows(lines, spec, carried=["delivered_at"])
        )
        if not row_count:
            return
        # Prune each stored table scan using the keys in this batch.
        people = self._people.read(extra=PROVENANCE_SCHEMA).select(
            "nconst", "created_at"
        )
        people = materialize(filter_by_keys(people, incoming.select("nconst")))
        titles = filter_by_keys(
            self._namespace.keys("title_basics"), incoming.select("tconst")
        )
        parent_keys = {PEOPLE.name: people.select("nconst"), "title_basics": titles}

        # A credit delivered before its person was created is an orphan, even in the same batch.
        is_in_order = col("created_at").isNull() | (
            col("created_at") <= col("delivered_at")
        )
        candidates = lookup_join(incoming, people, "nconst", "left").where(is_in_order)
        classified = materialize(classify_rows(candidates, spec, parent_keys.get))
        Loader(self._namespace).quarantine_invalid(spec.name, classified)

        order_by = ["delivered_at", "line_no"]
        valid = cast_to_stored_types(classified.where(col("outcome") == ELIGIBLE), spec)
        deduplicated = first_per_key(
            valid.select(*spec.column_names, *order_by), key, struct(*order_by)
        )
        existing_keys = filter_by_keys(
            self._namespace.keys(spec.name), valid.select(key)
        )
        self._credits.append(deduplicated.join(existing_keys, key, "left_anti"))


def stream_catalog_writes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream requests and credits into one catalog, so credits can reference new people.

    The first run bulk loads titles, people and credits. Later credits must reference a person from
    that load, or one whose request was received no later than the credit was delivered. Returns
    all stored credits with each person's current name.
    """
    namespace = open_namespace(spark, target)
    # Load only once: a reload would accept orphaned credits whose people have since been streamed.
    if not namespace.files.exists(f"{namespace.location}/{_STREAM_FOLDER}"):
        namespace = load_tables(spark, data_dir, ["principals"], target)
    return CatalogWriter(namespace, data_dir).run(every)
