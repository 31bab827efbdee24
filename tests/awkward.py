"""Small input tables in which nearly every row covers an edge case.

All data is synthetic, including the deliberately malformed payloads and files.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

from skilltide.sources.inputs import TABLE_SCHEMAS
from skilltide.vocabulary import DEFAULT_RULES
from tests.support import fetch_row, landed_row, utc, write_parquet

SKILLS = [
    *"c# c++ ci/cd go java javascript node.js .net o'caml rust sql açaí".split(),
    "never used",
]

_WORDS = [
    *SKILLS[:11],
    *"django trust mysql c++20 asp.net anode.jsnode.js gogo go_lang égo \U0001d400go go² go\u0301 🚀go🚀".split(),
    *"JAVA Node.JS nodexjs AÇAÍ <b>sql</b> ++ \\E Senior jr. lead leading Mid-Level remote HÍBRIDO on-site".split(),
    *("big data", "big  data", "data lake", "mid level", "no remote", "in office"),
]
_DATES = [
    None,
    "",
    "soon",
    "2026-02-30",
    "0000-01-01",
    "2026-5-4",
    "11/05/2026",
    "2025-12-31T23:30:00-03:00",
    "2026-05-1",
]
_COMPANIES = [
    None,
    "",
    "Agency",
    "Agency",
    "Agency",
    "agency",
    " Agency",
    "Zeta",
    "Éta",
    "\U0001d400 Ltd",
    "Ｚ Ltd",
]
_SALARY_RANGES = [
    (None, None),
    (0, 0),
    (-1, 5),
    (90_000, 50_000),
    (40, 60),
    (2**63 - 2, 2**63 - 1),
    (50_000, None),
    *[(50_000, 70_001)] * 3,
]
_TAGS = [
    None,
    [],
    [None],
    ["", " "],
    ["Go", " go ", "GO"],
    ["java", "sql"],
    ["sql", "java"],
    ["\tgo", "startup"],
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(5)
    tables = {
        "raw_postings": _make_landed_postings(rng),
        "feed_fetches": _fetches(rng),
        "raw_files": _make_raw_files(rng),
        "report_requests": REQUESTS,
        "posting_reviews": _make_reviews(rng),
        "known_skills": [{"term": term} for term in SKILLS],
        "label_rules": [
            {"rule_no": 10 * index, **rule._asdict()}
            for index, rule in enumerate(DEFAULT_RULES)
        ][::-1],
        "skill_catalog": CATALOG,
    }
    for name, rows in tables.items():
        # Split each table across files so that duplicate rows are only co-located after a shuffle.
        for part in range(3):
            write_parquet(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                rows[part::3],
                TABLE_SCHEMAS[name],
            )


def write_empty_tables(output_dir: Path) -> None:
    """Write all input tables, leaving them empty except for the skills, label rules and catalog."""
    lookup_tables = {
        "known_skills": [{"term": term} for term in SKILLS],
        "label_rules": [
            {"rule_no": index, **rule._asdict()}
            for index, rule in enumerate(DEFAULT_RULES)
        ],
        "skill_catalog": CATALOG,
    }
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            output_dir / f"{name}.parquet", lookup_tables.get(name, []), schema
        )


def _make_posting(rng: random.Random) -> dict:
    published_date = dt.date(2026, 3, 2) + dt.timedelta(
        days=rng.choice([*range(60), *range(75, 125)])
    )
    typical_range = (rng.randrange(20_000, 60_000), rng.randrange(60, 200) * 1000)
    salary_min, salary_max = rng.choice([*_SALARY_RANGES, *[typical_range] * 5])
    return {
        "position": rng.choice([None, "", " ", "Senior Dev", "Dev Jr", "big"]),
        "company": rng.choice(_COMPANIES),
        "description": rng.choice(
            [
                None,
                "",
                "data go java sql",
                *[rng.choice([" ", ", ", "\n"]).join(rng.sample(_WORDS, 6))] * 9,
            ]
        ),
        "location": rng.choice([None, "", " ", "Lisboa", " LISBOA ", "São Paulo"]),
        "tags": rng.choice(_TAGS),
        "date": rng.choice(
            [rng.choice(_DATES), *[f"{published_date}T23:30:00-03:00"] * 6]
        ),
        "salary_min": salary_min,
        "salary_max": salary_max,
    }


def _make_landed_postings(rng: random.Random) -> list[dict]:
    rows, latest_by_id = [], {}
    for record_id in rng.sample(range(-50, 5000), 1200):
        # Skew the data: one hot key has a third of the rows and is fetched several times a day.
        posting_id = rng.choice(
            [
                "hot",
                str(rng.randrange(300)),
                rng.choice([None, "", "7 ", "07", "É", *map(str, range(300))]),
            ]
        )
        fetched_at = utc("2026-03-02") + dt.timedelta(hours=8 * rng.randrange(380))
        if posting_id not in latest_by_id or rng.random() < 0.3:
            latest_by_id[posting_id] = _make_posting(rng)
        delay = dt.timedelta(
            hours=rng.choice([0, 0, 8, 24, 24, 48, 500]),
            microseconds=rng.choice([0, 0, 1]),
        )
        row = {
            "record_id": record_id,
            "id": posting_id,
            "fetched_at": fetched_at,
            "landed_at": fetched_at + delay,
        }
        rows += [row | latest_by_id[posting_id]] * rng.choice([1, 1, 1, 2, 3])
    burst_rows = [
        landed_row(
            6000 + n, f"burst {n}", "2026-04-08", position="Rust", date="2026-04-07"
        )
        for n in range(40)
    ]
    return rows + burst_rows


def _make_feed_objects(rng: random.Random) -> list[dict]:
    type_mismatches = [
        {},
        {},
        {"salary_min": "5"},
        {"salary_max": 1.5},
        {"tags": "a,b"},
        {"tags": [1, None, ["x"]]},
        {"date": 1777000000},
    ]
    extra_fields = [
        {},
        {"extra": {"id": 1}},
        {"extra": True},
        {"ID": "7"},
        {"extra": "12"},
        {"extra": '{"id": 1}'},
        {'a"b': []},
    ]
    return [
        {
            "id": rng.choice([None, "", 7, "7", *map(str, range(40))]),
            **_make_posting(rng),
            **rng.choice(type_mismatches),
            **rng.choice(extra_fields),
        }
        for _ in range(rng.randrange(1, 12))
    ]


def _fetches(rng: random.Random) -> list[dict]:
    non_postings = [
        {"legal": "notice"},
        {"nested": {"id": 1}},
        '{"id": "a string"}',
        "id",
        3,
        None,
        [{"id": 1}],
    ]
    valid_payloads = [
        json.dumps(
            rng.sample(non_postings, 2) + _make_feed_objects(rng),
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        for _ in range(24)
    ]
    invalid_payloads = [
        None,
        "",
        "null",
        "<html></html>",
        '{"id": 1}',
        valid_payloads[0][:-9],
        valid_payloads[0] + " x",
        "[][]",
        "[],[]",
        "[{'id': 1}]",
    ]
    payloads = [
        *valid_payloads,
        "[]",
        " [ ]\n",
        '[{"legal": "only"}]',
        *invalid_payloads,
    ]
    rng.shuffle(payloads)
    timestamps = [
        "2026-03-01T23:59:59",
        "2026-03-02T00:00:00",
        "2026-03-30T02:00:00",
        *(f"2026-05-{n:02d}T08:00:00" for n in range(1, 20, 2)),
    ]
    rows = [
        fetch_row(
            fetch_id,
            f"{rng.choice(timestamps)}.{rng.choice([0, 5])}",
            payload,
            rng.choice([200] * 8 + [304, 399, 400, None]),
        )
        for fetch_id, payload in enumerate(payloads)
    ]
    return rows + rows[::4]


def _make_raw_files(rng: random.Random) -> list[dict]:
    def make_json_array() -> str:
        return json.dumps(_make_feed_objects(rng), ensure_ascii=rng.random() < 0.5)

    def make_json_lines(separator: str) -> str:
        return separator.join(
            map(json.dumps, _make_feed_objects(rng) + _make_feed_objects(rng))
        )

    bodies = [
        *(make_json_array() for _ in range(10)),
        *(
            "",
            " \n\t\n",
            "[]",
            "{}",
            "[\n]",
            "7",
            '"text"',
            "[1]",
            '[{"id": "1"}, null]',
            '["{}"]',
            "{},{}",
            "{} x",
        ),
        *(
            make_json_array()[:-5],
            f"{make_json_array()}\n\n  {make_json_array()}\r\n",
            make_json_lines("\n"),
            make_json_lines("\r\n") + "\n{",
        ),
        json.dumps(_make_feed_objects(rng), indent=2),
        json.dumps(_make_feed_objects(rng)[0], indent=2),
    ]
    timestamped_paths = [
        f"raw/jobs/2026/03/{n:02d}/jobs_202603{n:02d}T010000Z.json"
        for n in range(1, len(bodies) + 1)
    ]
    edge_case_paths = [
        "copy/jobs_20260302T010000Z.json",
        "raw/jobs/jobs_20261301T000000Z.json",
        "raw/jobs/manual/a b+c%41 é:*?.json",
        "raw/jobs/_manual/.hidden.json",
        "raw/jobs/kind=manual/deep/er/still/upload",
        "../outside.json",
        "/raw//doubled.json",
    ]
    return [
        {"path": path, "body": body}
        for path, body in zip(
            timestamped_paths + edge_case_paths,
            bodies + [make_json_array() for _ in edge_case_paths],
        )
    ]


def _make_reviews(rng: random.Random) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "id": rng.choice(["hot", "", "nobody", *map(str, range(200))]),
            "reviewed_at": utc("2026-07-01") + dt.timedelta(days=rng.randrange(2)),
            "holdout": rng.random() < 0.25,
            "seniority": rng.choice([None, "junior", "pleno", "senior", "Senior"]),
            "work_mode": rng.choice([None, "remote", "onsite"]),
            "skills": rng.choice(
                [None, [], [None, "cobol"], ["go", "go"], rng.sample(SKILLS, 2)]
            ),
        }
        for review_id in range(220)
    ]


CATALOG = [
    dict(zip(("skill_id", "name", "parent_id", "phrases"), entry))
    for entry in [
        (1, "Languages", None, None),
        (2, "Go", 1, ["Go", "go", "go_lang", None, ""]),
        (3, "C family", 1, []),
        (4, "C++", 3, ["c++"]),
        (5, "C++20", 4, ["c++20", "++"]),
        (6, "C#", 3, ["c#", ".net"]),
        (7, ".NET", 6, [".net"]),
        (8, "Big data", 9, ["Big Data"]),
        (9, "Data lake", 8, ["data lake", "data"]),
        (10, "SQL", 9, ["sql", "<b>sql"]),
        (11, "Orphan", 99, ["node.js", "\\E"]),
        (12, "Own parent", 12, ["AÇAÍ", " java"]),
        (13, "Unused", 12, ["never used"]),
    ]
]

_TREND_ROWS = [
    {
        "status": "up",
        "skill": 'né"w {week}',
        "job_count": 42,
        "prev_week_count": 30,
        "delta": 12,
        "comment": "extra",
    },
    {"skill": "php", "job_count": "5", "prev_week_count": 1.5, "delta": -10},
    {},
]

REQUESTS = [
    dict(zip(("request_id", "week_label", "template", "body"), request))
    for request in [
        (1, "2026-08-11", None, json.dumps(_TREND_ROWS, indent=2)),
        (2, None, "", "[]"),
        (
            3,
            "",
            "{week}|{trends_json}|{week}|{other} $1 %s \\",
            json.dumps(_TREND_ROWS[:1] * 2),
        ),
        (4, "{trends_json}", "{trends_json} {week}", json.dumps(_TREND_ROWS[:1])),
        (5, "w", "no placeholders", json.dumps(_TREND_ROWS)),
        (6, "w", "no placeholders", json.dumps(_TREND_ROWS)[:-4]),
        (7, "w", None, json.dumps(_TREND_ROWS[0])),
        (8, "w", None, ""),
        (9, "w", None, "[{}, 1]"),
    ]
]
