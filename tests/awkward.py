"""Small input tables covering as many edge cases as possible. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta

from tests.support import (
    INF,
    NAN,
    A,
    B,
    answer,
    july_date,
    lean,
    make_question,
    make_revision,
)

STATES = [
    "Oakmoor",
    "St. Élan",
    "L'Anse CD-1",
    "a/b:c=d%41+",
    "007",
    "_hidden",
    "Fernvale",
]
_UNPARSEABLE_DATES = [
    None,
    "",
    "TBD",
    "2/30/24",
    "13/1/24",
    "7/4/024",
    "2024-7-4",
    "2024-07-04 24:00:00",
    "7/4/24\n",
]
_EDGE_CASE_DATES = [
    " 7/9/24 ",
    "07/09/1924",
    "2024-07-09 23:59:59",
    "1924-07-12",
    "6/30/24",
    "7/1/24",
    "7/20/2024",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    polls = _make_polls(rng)
    fetches, files = _make_downloads(rng)
    return {
        "polls": polls,
        "poll_revisions": _make_revisions(rng, polls),
        "feed_fetches": fetches,
        "feed_files": files,
        "archived_runs": _make_runs(rng),
        "election_results": _make_results(rng),
        "state_leans": _make_leans(),
        "allocations": _make_allocations(),
        "calendar_events": [
            (july_date(-20), "before"),
            (july_date(7), ' Café \n "debate"'),
            (july_date(11), ""),
        ],
    }


def _vary_state_format(rng: random.Random, state: str | None) -> str | None:
    if state is None:
        return rng.choice([None, None, "", " ", "National", " NATIONAL"])
    return rng.choice([state, state, state.upper(), f" {state}  "])


def _make_polls(rng: random.Random) -> list[dict]:
    rows = []
    for poll_id in range(1, 130):
        state, day = rng.choice([None, None, STATES[0], *STATES]), rng.randint(3, 16)
        poll = {
            "poll_id": poll_id,
            "pollster_id": rng.choice([1, 1, 2, 3, 4, None]),
            "methodology": rng.choice(["Phone", "Online", None]),
            "sample_size": rng.choice(
                [400.0, 625.0, 900.0, 1600.0, 1600.0, 0.0, -1.0, NAN, INF, None]
            ),
            "election_date": "11/5/24",
            "notes": rng.choice([None, 'a, "b"\n調査']),
            "created_at": datetime(2024, 7, day)
            + timedelta(hours=rng.choice([0, 30, 200, 400])),
        }
        for question_index in range(rng.randint(1, 3)):
            candidates = rng.choice(
                [[A, B]] * 7
                + [[A, B, "Cole", "Dunn"], [A, B, "Cole"], ["Cole", B], [A, A], [A]]
            )
            shared_fields = {
                **poll,
                "population": rng.choice(["lv", "lv", "rv", "rv", "LV", None]),
            }
            rows += [
                answer(
                    10 * poll_id + question_index,
                    _vary_state_format(rng, state),
                    day,
                    candidate,
                    rng.uniform(35, 55),
                    **shared_fields,
                )
                for candidate in candidates
            ]
    edge_case_values = {
        "start_date": _UNPARSEABLE_DATES + _EDGE_CASE_DATES,
        "end_date": _UNPARSEABLE_DATES + _EDGE_CASE_DATES,
        "pct": [None, NAN, INF, -1.0, 450.0, 0.0],
        "answer": [None, A.upper(), f"{B} ", ""],
        "question_id": [None, 10],
        "poll_id": [None],
        "created_at": [
            None,
            datetime(2024, 7, 15),
            datetime(2024, 7, 14, 23, 59, 59, 999999),
            datetime(2024, 12, 1),
        ],
    }
    for column, values in edge_case_values.items():
        for value in values * 2:
            rng.choice(rows)[column] = value
    poll_metadata = {
        "created_at": datetime(2024, 7, 20),
        "pollster_id": 9,
        "sample_size": 500.0,
    }
    rows += [
        *make_question(5001, "Latecomer", 110, 48.0, 47.0, **poll_metadata),
        *make_question(5002, "Misspelt", 8, 41.0, 49.0, **poll_metadata),
        *make_question(5003, "Blank", 6, None, None, **poll_metadata),
        *make_question(5004, "Onesided", 6, None, 50.0, **poll_metadata),
        *make_question(5005, STATES[0], 115, 0.0, 0.0, **poll_metadata),
        *make_question(5006, STATES[0], 116, 44.0, 46.0, **poll_metadata),
        *make_question(5006, STATES[1], 127, 45.0, 43.0, **poll_metadata),
        answer(5007, None, 3, A, 47.0, **poll_metadata),
        answer(5007, None, 2, B, 44.0, **poll_metadata),
        *({**row} for row in rng.sample(rows, 8)),
        *({**row, "created_at": datetime(2024, 8, 2)} for row in rng.sample(rows, 8)),
        {},
        {},
    ]
    rng.shuffle(rows)
    return rows


def _make_revisions(rng: random.Random, polls: list[dict]) -> list[dict]:
    changes = [
        {"pct": 33.0},
        {"pct": NAN},
        {"state": "Newland"},
        {"end_date": "8/30/24"},
        {"answer": "Cole"},
        {},
    ]
    targets = rng.sample(polls, 25) + make_question(5002, "Misspelt", 8, 41.0, 49.0)
    rows = [
        make_revision(
            revision_id,
            rng.randint(0, 2),
            {**rng.choice(targets), **rng.choice(changes)},
            rng.random() < 0.25,
        )
        for revision_id in range(50)
    ]
    rows += [
        make_revision(60 + i, 0, row)
        for i, row in enumerate(make_question(6000, "Unpolled", 9, 40.0, 50.0))
    ]
    rows += [
        make_revision(70, 0, answer(5003, "Blank", 6, A, None), withdrawn=True),
        make_revision(71, 0, {}),
    ]
    return rows + rows[::7]


def _make_runs(rng: random.Random) -> list[tuple]:
    labels = ["0.35-0.5-1.5", "0.4-0.5-2.5", "1-2-3"]
    rows = [
        (
            state.lower() if state != "National" else state,
            july_date(day),
            base_share + rng.random(),
            90 - base_share,
            label,
        )
        for state, base_share in zip(
            [*STATES, "National", ""], [46.2, 30, 41, 52, 60, 38, 45, 45, 45]
        )
        for label in labels
        for day in range(2, 14)
        if (state, day) != (STATES[1], 9) and (state, label) != (STATES[2], labels[0])
    ]
    edge_case_labels = [None, "", "1.-2-3", " 1-2-3 ", 'a,"b"\r\nc', "1-2-3\n"]
    edge_case_shares = [NAN, INF, None, 1e-7, 2e7, 3]
    rows += [
        (" OAKMOOR", july_date(5), share, share, label)
        for share, label in zip(edge_case_shares, edge_case_labels)
    ]
    rows += [
        ("fernvale", july_date(14), None, NAN, labels[0]),
        ("national ", None, 1.0, 2.0, labels[0]),
    ]
    rows += [
        (state, july_date(day), 45.0, 45.0, labels[0])
        for state in ("tie b", "tie a")
        for day in range(2, 9)
    ]
    return rows + rows[:12] + [("void", None, None, None, None)]


def _make_results(rng: random.Random) -> list[tuple]:
    rows = [
        (
            year,
            _vary_state_format(rng, state),
            county,
            "CD" in state,
            party,
            rng.randint(2000, 9000),
        )
        for year in range(1972, 2025, 4)
        for state in [*STATES, "Latecomer", "Unpolled"]
        for county in ("North", None)
        for party in ("DEM", "REP", "dem", None)
        if (year, state) != (2020, STATES[4])
    ]
    edge_case_rows = [
        (2016, " ", None, False, "DEM", 99),
        (2016, "Void", None, False, "REP", 0),
        (1978, "Lone CD-1", None, True, "DEM", 5),
    ]
    invalid_rows = [
        (2012, STATES[0], "South", False, "DEM", votes) for votes in (None, -1)
    ]
    return rows + rows[::50] + edge_case_rows + invalid_rows


def _make_leans() -> list[tuple]:
    state_names = [
        *STATES[:-1],
        "Latecomer",
        "Blank",
        "Onesided",
        "Unpolled",
        "National",
    ]
    rows = [lean(state.upper(), 7.0 * i - 2) for i, state in enumerate(state_names)]
    rows += [
        lean(STATES[0], 30.0, 2016),
        lean(STATES[0], 31.0, None),
        rows[1],
        lean(f" {STATES[2]}", 1.0),
    ]
    return rows + [
        lean(None, 1.0),
        lean(" ", 1.0),
        (2020, "Broken", 1.0, NAN, 1.0),
        (2020, STATES[-1], INF, 1.0, 1.0),
    ]


def _make_allocations() -> list[tuple]:
    rows = [
        (state, state[:2], 3 + i)
        for i, state in enumerate([*STATES[:-2], "Tie A", "Tie B", "Unpolled"])
    ]
    rows += [(STATES[0], None, 3), (STATES[0], "AA", 2), (STATES[-1], None, 0)]
    rows += [("Blank", "BL", 4), ("National", "US", 9)]
    return rows + [
        (None, "NO", 5),
        ("", "NO", 5),
        ("Negative", "NE", -1),
        ("Unknown", "UN", None),
    ]


def make_csv_body(
    header: list[str], records: list[list], line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *records])
    return buffer.getvalue()


def _make_downloads(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def make_poll_csv() -> str:
        header = rng.sample(
            [
                "question_id",
                " answer ",
                "pct",
                "state",
                "start_date",
                "url",
                "State",
                "a.b`c",
                "",
            ],
            9,
        )
        values_by_column = {
            "question_id": ["1", "2", " 3 ", "+4", "", "1.0", "9223372036854775808"],
            " answer ": [A, B, ""],
            "pct": ["40", "40", "4e1", ".5", "", "n/a", "1,200", "NaN", "1e999", "1d"],
            "start_date": ["7/4/24", "2/30/24", " 1924-07-04"],
        }
        text_values = [
            "",
            " padded ",
            'say "hi", twice',
            "two\nlines",
            "調査\r\n",
            "#hash",
            "back\\slash\\",
        ]
        records = [
            [rng.choice(values_by_column.get(name, text_values)) for name in header]
            for _ in range(8)
        ]
        return make_csv_body(
            header,
            [*records, [], records[0][1:], [*records[1], "extra"]],
            rng.choice(["\n", "\r\n"]),
        )

    def make_approval_csv() -> str:
        days = (f"7/{rng.randint(1, 12)}/24" for _ in range(25))
        records = [
            [
                _vary_state_format(rng, rng.choice([None, "Oakmoor"])),
                day,
                day,
                rng.randint(35, 45),
                55,
            ]
            for day in days
        ]
        unparseable_record = ["", "7/30/24", "7/30/24", "n/a", 5]
        return make_csv_body(
            ["state", "start_date", "end_date", "approve", "disapprove"],
            [*records, unparseable_record],
        )

    topline_csv = make_csv_body(
        ["model_date", "state", "approve_estimate", "disapprove_estimate"],
        [["7/6/24", "", 40, 54]] * 2,
    )
    downloads = [
        (9, "race_polls", 1, 200, [make_poll_csv(), make_poll_csv().rstrip()]),
        (2, "race_polls", 2, 500, ["<html>\nError, sorry\n</html>"]),
        (3, "race_polls", 3, 200, ["\r\n" + make_poll_csv()]),
        (4, "race_polls", 4, 200, []),
        (5, "race_polls", 5, 200, [make_poll_csv()]),
        (
            6,
            "race_polls",
            5,
            200,
            [
                make_poll_csv(),
                make_poll_csv(),
                None,
                "",
                "pct,answer",
                "pct,pct\n1,2\n",
                'pct\n""\n \n',
            ],
        ),
        (7, "race_polls", 6, None, [make_poll_csv()]),
        (
            10,
            "leader_approval_polls",
            1,
            200,
            [make_approval_csv(), make_approval_csv()],
        ),
        (11, "deputy_approval_polls", 1, 200, [make_approval_csv()]),
        (12, "leader_approval_topline", 1, 200, [topline_csv]),
        (13, "../never up", 1, 404, ["gone"]),
        (14, "", 1, 200, []),
    ]
    fetches = [
        (fetch_id, feed, datetime(2024, 10, day), status)
        for fetch_id, feed, day, status, _ in downloads
    ]
    files = [
        (fetch_id, body) for fetch_id, *_, bodies in downloads for body in bodies
    ] + [(99, make_poll_csv())]
    return fetches, [
        (file_id, fetch_id, body) for file_id, (fetch_id, body) in enumerate(files)
    ]
