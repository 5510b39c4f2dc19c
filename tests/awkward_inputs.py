"""Small edge-case inputs that are far dirtier and more skewed than real data.

All data is synthetic, including the malformed JSON and invalid values.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from reelkeep.sources.inputs import FEEDS, SCHEMAS
from tests.support import march_timestamp

TITLE_IDS = [f"tt{number}" for number in range(40)]
PERSON_IDS = ["nm99999700", *(f"nm{number}" for number in range(30))]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "tt1 ",
    "nm1 ",
    "TT2",
    "\\N",
    "x" * 21,
    "𠮷" * 20,
    '"tt3',
    "tt\t4",
    "it's",
]

TEXTS = [
    *("Alpha", "alpha", "Beta Gamma", "Zeta", "Émile", "E\u0301mile", "𠮷", "～", "#1"),
    *(
        None,
        "",
        " \\N ",
        "\x1c Padded\u3000",
        '"Pilot" cut',
        '"open',
        'say ""hi""',
        "100%09",
    ),
    *(
        "tab\there",
        "two\nlines",
        "back\\slash\\",
        "x" * 64,
        "y" * 65,
        "é" * 513,
        "z" * 1025,
    ),
]
NAMES = [
    *("Ann Lee", "ann  lee", "Ann Leé", "Anne Lee", "An Lee"),
    *("Ann Le", "Bo", "B", "𠮷o", "Ann Lea"),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "\\N",
        "x",
        "1.0",
        "1e3",
        "+5",
        "007",
        "-3",
        "0",
        " 12\xa0",
        "１２",
        "1 2",
        "--1",
    ),
    *(
        "32767",
        "32768",
        "-32769",
        "2147483647",
        "2147483648",
        str(2**63 - 1),
        str(2**63),
    ),
]
RATINGS = [
    *(
        "7.25",
        "7.35",
        "-7.25",
        "6.",
        ".5",
        "1e1",
        "25E-1",
        "9.95",
        "10",
        "1",
        "0.04",
        "8.1",
        "5.5",
    ),
    *(None, "99.94", "99.95", "1e30", "7,5", "7.5f", "NaN", "0x1p3", " 4.4 "),
]
CHARACTERS = [
    *(
        '["Self"]',
        '["Guard","Guard"]',
        '[" Guard ",""]',
        '["gu\\u00e1rd",null,3,["x"]]',
        "[]",
    ),
    *(
        None,
        "Guard",
        '"Guard"',
        '["Cut',
        '["A"] x',
        '["A"]]',
        '["A",]',
        "['A']",
        '{"a":"b"}',
    ),
]
BROKEN_JSON = [
    None,
    "",
    "null",
    "[]",
    "7",
    "timed out",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
]
TIMES = [
    *(
        "2025-03-01T10:00:00Z",
        "2025-03-01 10:00:00",
        "2025-03-01T23:30:00.1234567-06:00",
    ),
    *("2025-03-02T00:10:00.5+05:30", "1969-12-31T23:59:58.5Z", "2024-02-29T00:00:00Z"),
]
EDGE_CASE_TIMES = [
    None,
    "",
    5,
    "2025-02-30T00:00:00Z",
    "2025-03-01",
    "2025-03-01T24:00:00",
    " 2025-03-01T10:00:00",
]
SIZES = [
    *("1.5MB", " 2 kb ", "2.5B", "3.5B", ".5TB", "7.GB", "123.4TB"),
    *("1PB", "4096", "1.2.3MB", "", 5),
]

_ABSENT = object()


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values, edge_cases, edge_case_rate=0.15):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def key(self, ids):
        """Sample a skewed key: the first ID is a hot key, drawn about a third of the time."""
        return ids[0] if self.random() < 1 / 3 else self.mostly(ids, EDGE_CASE_IDS, 0.1)

    def number(self, low, high, edge_case_rate=0.15):
        return self.mostly(
            [str(self.randint(low, high))], EDGE_CASE_NUMBERS, edge_case_rate
        )

    def comma_list(self, elements):
        values = [
            self.mostly(elements, ["", " ", "\\N", "w" * 65, "v" * 257])
            for _ in range(3)
        ]
        return self.mostly(
            [" , ".join(values[: self.randint(1, 3)])], [None, "\\N", ",", " "]
        )

    def document(self, fields):
        text = json.dumps(_drop_absent_fields(fields))
        edge_cases = [
            text[:-1],
            f"{text} x",
            f"{text}]",
            f"{text},{text}",
            f"[{text}]",
            f" {text}\n",
        ]
        return self.mostly([text], BROKEN_JSON + edge_cases, 0.12)

    def moment(self, days, step_minutes):
        steps = self.randrange(days * 24 * 60 // step_minutes)
        return march_timestamp(1) + timedelta(minutes=steps * step_minutes)

    def rows(self, count, make_row):
        """Generate rows plus 10% duplicates, with unique, non-contiguous, unordered row numbers."""
        records = [make_row() for _ in range(count)]
        records += self.sample(records, count // 10)
        row_numbers = self.sample(range(-20, 5 * count), len(records))
        return [(row_number, *row) for row_number, row in zip(row_numbers, records)]


def _drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not _ABSENT}


def _feeds(rng: _RandomDataGenerator) -> dict[str, list]:
    def make_title():
        title_type = rng.mostly(["movie", "tvEpisode"], TEXTS)
        years_and_runtime = (
            rng.number(1985, 2005),
            rng.number(1990, 2010),
            rng.number(1, 200),
        )
        names = rng.choice(TEXTS), rng.choice(TEXTS)
        is_adult = rng.mostly(["0"], ["1", " 1 ", "true", None])
        genres = rng.comma_list(["Drama", "drama", "Comedy", 'Sci"Fi'])
        return (
            rng.key(TITLE_IDS),
            title_type,
            *names,
            is_adult,
            *years_and_runtime,
            genres,
        )

    def make_person():
        years = rng.number(1994, 1995), rng.number(1990, 2020)
        list_fields = rng.comma_list(["actor", "writer"]), rng.comma_list(TITLE_IDS)
        return (
            rng.key(PERSON_IDS[:-4]),
            rng.mostly(NAMES, TEXTS, 0.3),
            *years,
            *list_fields,
        )

    def make_aka():
        region = rng.mostly(["US", "DE", "JP", "us", "NA"], TEXTS)
        list_fields = rng.comma_list(["display", "working"]), rng.comma_list(
            ["cut", "long"]
        )
        key = rng.key(TITLE_IDS), rng.number(1, 6)
        return (
            *key,
            rng.choice(TEXTS),
            region,
            "en",
            *list_fields,
            rng.choice(["0", "1", None]),
        )

    def make_crew():
        return (
            rng.key(TITLE_IDS),
            rng.comma_list(PERSON_IDS),
            rng.comma_list(PERSON_IDS),
        )

    def make_episode():
        parent_id = rng.mostly([rng.key(TITLE_IDS)], [" tt5 ", "\\N"])
        return rng.key(TITLE_IDS[::-1]), parent_id, rng.number(1, 2), rng.number(1, 5)

    def make_credit():
        category = rng.mostly(["actor", "director", "writer", "Director"], TEXTS)
        key = rng.key(TITLE_IDS), rng.number(1, 12)
        job = rng.mostly([None, "story"], TEXTS)
        return *key, rng.key(PERSON_IDS), category, job, rng.choice(CHARACTERS)

    def make_rating():
        return rng.key(TITLE_IDS), rng.choice(RATINGS), rng.number(98, 103)

    return {
        "title_feed": rng.rows(160, make_title),
        "name_feed": rng.rows(110, make_person),
        "aka_feed": rng.rows(200, make_aka),
        "crew_feed": rng.rows(60, make_crew),
        "episode_feed": rng.rows(60, make_episode),
        "principal_feed": rng.rows(700, make_credit),
        "rating_feed": rng.rows(100, make_rating),
    }


def _generate_requests(rng: _RandomDataGenerator) -> list[tuple]:
    edge_case_years = [
        "1975",
        " +7 ",
        1975.0,
        1975.5,
        1e22,
        -1,
        10000,
        "",
        "\\N",
        "1.0",
        True,
        [],
        2**64,
    ]

    def make_item():
        return _drop_absent_fields(
            {
                "nconst": rng.mostly(
                    [rng.key(PERSON_IDS)], [" nm2\t", 12, "x", _ABSENT], 0.05
                ),
                "primaryName": rng.mostly(NAMES[:2], [*TEXTS, 5, _ABSENT], 0.1),
                "birthYear": rng.mostly([1994, None], edge_case_years, 0.1),
                "deathYear": rng.mostly([None, _ABSENT], [0, 9999, "x"], 0.1),
                "NCONST": rng.mostly([_ABSENT], ["ignored"]),
            }
        )

    def make_request():
        route = rng.mostly(
            ["/name_basics", "/name_basics/batch"], ["/name_basics/", ""], 0.05
        )
        items = [
            rng.mostly([make_item()], [None, 5, []], 0.03)
            for _ in range(rng.randint(0, 3))
        ]
        batch = {
            "items": rng.mostly([items], [None, {}, "[]", _ABSENT], 0.1),
            "upsert": rng.mostly([True, False, _ABSENT], [None, "true", 1], 0.1),
        }
        sent_at = rng.moment(2, 10)
        received_at = sent_at + timedelta(seconds=rng.choice([-5, 1, 600, 601, 90_000]))
        client_id = rng.choice([7, 7, 8, 9, -1, None])
        body = rng.document(batch if route.endswith("batch") else make_item())
        mode = rng.choice([None, True, False])
        return received_at, rng.mostly([sent_at], [None]), client_id, route, mode, body

    return rng.rows(300, make_request)


def _changes(rng: _RandomDataGenerator) -> list[tuple]:
    def make_change():
        committed_at = rng.moment(7, 240)
        lag = timedelta(seconds=rng.choice([-1, 0, 60, 61, 4 * 3600, 172_800]))
        values = rng.choice([*NAMES[:2], None]), rng.choice([1994, None]), None
        person_id = rng.key([*PERSON_IDS, "nm500", "nm501"]) or ""
        op = rng.choice(["I", "U", "U", "D", "d"])
        return (
            committed_at,
            rng.mostly([committed_at + lag], [None]),
            op,
            person_id,
            *values,
        )

    changes = rng.rows(250, make_change)
    return changes + rng.sample(changes, 30) + changes[:1] * 140


def _generate_backups(rng: _RandomDataGenerator) -> dict[str, list]:
    stanzas = ["main", "main", "Main", "side", "rare", ""]
    labels = ["A", "A", "B"]

    def make_manifest_entry():
        epoch = rng.mostly(
            [1741000000, _ABSENT], [0, -5, 10**12, "1741000000", 1.5, None], 0.4
        )
        stop_fields = {
            "stop": rng.mostly([*TIMES, _ABSENT, ""], EDGE_CASE_TIMES),
            "stop-epoch": epoch,
        }
        fields = {
            "label": rng.mostly(labels, ["", None, 3, _ABSENT]),
            "timestamp": rng.mostly(
                [_drop_absent_fields(stop_fields)], [None, [], _ABSENT]
            ),
            "database-backup-size": rng.choice(SIZES),
            "repo1": rng.mostly(
                [{"backup-set-size": rng.choice(SIZES)}], [{}, "1MB", _ABSENT]
            ),
            "wal": rng.mostly(
                [{"start": "01", "stop": "02"}], [{"start": 1}, None, _ABSENT]
            ),
        }
        return rng.mostly([_drop_absent_fields(fields)], [None, "entry", {}], 0.08)

    def make_backup_run():
        groups = [
            rng.mostly(
                [{"backup": [make_manifest_entry() for _ in range(rng.randint(0, 2))]}],
                [{}, None, 4],
            )
            for _ in range(rng.randint(1, 3))
        ]
        started_at = rng.moment(28, 180)
        names = (
            rng.mostly(["n1"], [None], 0.05),
            rng.mostly(stanzas, [None], 0.05),
            "db",
        )
        backup_type = rng.mostly(
            ["full", "diff", "incr", "incr", "FULL"], [None, " full", "İncr"], 0.1
        )
        exit_code = rng.mostly([0], [1, None], 0.1)
        manifest = rng.document({"backup": groups})
        return (
            started_at,
            started_at + timedelta(hours=3),
            *names,
            backup_type,
            exit_code,
            manifest,
        )

    def make_log_entry(log_id):
        return rng.document(
            {
                "id": log_id,
                "when": rng.mostly([*TIMES, _ABSENT], EDGE_CASE_TIMES, 0.05),
                "node": rng.mostly([" n1 ", ""], [None, 1, _ABSENT], 0.03),
                "stanza": rng.choice(stanzas),
                "dbname": "db",
                "type": rng.choice(["full", "FULL", "incr", "Émergency", ""]),
                "label": rng.mostly(labels, ["", None, 3, _ABSENT]),
                "repo_size_bytes": rng.mostly(
                    [5, -5, None, " 7 ", 2.0], [1.5, "1MB", 2**63], 0.03
                ),
                "db_backup_bytes": rng.choice([2**50, _ABSENT]),
                "duration_sec": rng.mostly(
                    [1.5, 3, "2.5e1", 1e-7, None], ["slow", True], 0.03
                ),
                "wal_start": rng.choice(["01", None]),
                "notes": rng.choice(['disk "b"\nslow', "𠮷", None, _ABSENT]),
            }
        )

    return {
        "backup_runs": rng.rows(150, make_backup_run),
        "backup_posts": rng.rows(
            500, lambda: (rng.moment(28, 60), make_log_entry(_ABSENT))
        ),
        "backup_log": rng.rows(
            160, lambda: (make_log_entry(rng.mostly(["1:A", ""], [1, _ABSENT])) or "",)
        ),
    }


def generate_later_deliveries() -> dict[datetime, dict[str, list]]:
    """Generate two more deliveries of all feeds, with line numbers unique across both."""
    deliveries = {
        march_timestamp(2, 8): _feeds(_RandomDataGenerator(2)),
        march_timestamp(5, 12): _feeds(_RandomDataGenerator(3)),
    }
    batches = [lines for feeds in deliveries.values() for lines in feeds.values()]
    for batch_index, lines in enumerate(batches):
        lines[:] = [
            (line_no - 10_000 * batch_index, *fields) for line_no, *fields in lines
        ]
    return deliveries


def as_updates(delivered_at: datetime, feeds: dict[str, list]) -> list[tuple]:
    """Convert the lines of one delivery to ``feed_updates`` rows."""
    columns = [column.split()[0] for column in SCHEMAS["feed_updates"].split(", ")][3:]
    return [
        (
            line_no,
            delivered_at,
            name,
            *map(dict(zip(FEEDS[name].fields, fields)).get, columns),
        )
        for name, lines in feeds.items()
        for line_no, *fields in lines
    ]


def generate_edge_case_inputs(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table."""
    rng = _RandomDataGenerator(seed)
    events = {
        "person_requests": _generate_requests(rng),
        "person_changes": _changes(rng),
    }
    updates = [
        row
        for delivery in generate_later_deliveries().items()
        for row in as_updates(*delivery)
    ]
    updates.append((99_999, march_timestamp(3), "Title_Feed", "tt1"))
    return _feeds(rng) | events | _generate_backups(rng) | {"feed_updates": updates}
