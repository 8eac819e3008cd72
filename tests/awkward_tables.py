"""Generate small random edge-case tables that satisfy only the guaranteed key and non-null constraints.

All data is synthetic, including the chat messages and malformed text. The tables are skewed: area 1,
series 1 and session "hot" each account for a large share of their table's rows.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from macroframe.schemas import DAILY_TABLES

NAN, INFINITY = float("nan"), float("inf")
AREAS = [1, 1, 1, 2, 3, -4, 2**40]

EDGE_CASE_CELLS = [
    *(
        None,
        ".",
        ".",
        "",
        " ",
        "''",
        "n/a",
        "1,000",
        "1_000",
        "7d",
        "2f",
        "0x1p4",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
    ),
    *("４.２", "5.1\xa0", "−0.4", " '5' ", "5\n", "\t5", "1e", "+", "1.2.3"),
    *(
        "'3.5'",
        "''4''",
        "' 2 '",
        " 2 ",
        "1e1",
        "+.5",
        "5.",
        "-0",
        "0",
        "1E-999",
        "2.50",
    ),
]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        "null",
        "[]",
        '"ai"',
        '{"type": "ai"',
        '{"type": "ai", "data": {"content": "cut"}',
    ),
    '{"type": "ai", "data": {"content": "x"}} and more',
    '{"type": "ai", "data": {"content": "x"}}]',
    '[{"type": "ai", "data": {"content": "x"}}]',
    "{'type': 'ai', 'data': {'content': 'x'}}",
    '{"type": "Human", "data": {"content": "x"}}',
    '{"type": "tool", "data": {"content": "x"}}',
    '{"data": {"content": "x"}}',
    '{"type": "ai", "data": "x"}',
    '{"type": "ai", "data": {}}',
    '{"type": "ai", "data": {"content": null}}',
    '{"type": "ai", "data": {"content": 12}}',
    '{"type": "ai", "data": {"content": ["x"]}}',
    ' {"extra": [1], "data": {"n": 1, "content": "caf\\u00e9 \\ud83d\\udcc8"}, "type": "ai"}\n',
]
WORDS = "the the the yield Curve rate jobless 2023 10-year über naïve 明日 ٣ x² {history} %s 📈 a_b".split()
REPORTS = [
    "peak_unemployment",
    "longest_expansions",
    "quarter_indicators",
    "median_short_rates",
    "other",
    None,
]


def generate_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    catalog = _random_catalog(rng)
    return {
        **{
            table.name: _random_daily_rows(rng, len(table.measures))
            for table in DAILY_TABLES
        },
        "series_catalog": catalog,
        "series_observations": _random_observations(rng, len(catalog)),
        "series_files": _random_files(rng, catalog),
        "staged_lines": _random_staged_lines(rng),
        "business_cycles": _random_cycles(rng),
        "sql_examples": _random_examples(rng),
        "user_questions": _random_questions(rng),
        "chat_messages": _random_messages(rng),
        "finance_articles": [
            (n, f"https://news.example/{n}", _text(rng), _text(rng, 30))
            for n in range(25)
        ],
        "documents": [(n, _text(rng, 40)) for n in range(60)],
        "benchmark": [(n, _text(rng)) for n in range(12)],
        "embeddings": [(n, _random_vector(rng, 64)) for n in range(80)],
    }


def _random_catalog(rng: Random) -> list[tuple]:
    entries = [
        (area, table.name, measure.upper())
        for area in sorted(set(AREAS))
        for table in DAILY_TABLES
        for measure in table.fetch_order
        if rng.random() < 0.25
    ]
    entries += [
        (1, "economic_indicators", "unrate"),
        (2, "production_data", "DGS2"),
        (9, "yield_curve_prices", "GOLD"),
    ]
    entries += [(1, "weather", "RAIN"), (1, "weather", "SNOW")]
    return [
        (series_id, *entry, rng.randint(1, 12))
        for series_id, entry in enumerate(entries, 1)
    ]


def _random_cell(rng: Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_CELLS)
        if rng.random() < 0.35
        else str(rng.randint(-20, 60) / 4)
    )


def _random_fetch_time(rng: Random) -> datetime:
    return datetime(2023, rng.choice([1, 3, 7, 8, 8]), 1) + timedelta(
        minutes=20 * rng.randint(-4, 4)
    )


def _random_observations(rng: Random, num_series: int) -> list[tuple]:
    cells = {}
    for series_id in [*range(1, num_series + 4), *[1] * 60]:
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            fetched_at = _random_fetch_time(rng)
            step = 1 if series_id == 1 else rng.choice([1, 7, 30])
            for offset in rng.sample(range(-20, 3), rng.choice([1, 2, 4, 20])):
                cells[
                    series_id,
                    date(2023, 8, 2) + timedelta(days=offset * step),
                    fetched_at,
                ] = _random_cell(rng)
    for obs_date in (
        date(1950, 1, 1),
        date(2000, 12, 30),
        date(2000, 12, 31),
        date(2200, 1, 1),
    ):
        cells[num_series, obs_date, datetime(2022, 5, 5)] = "3"
    rows = [
        (series_id, obs_date, cell, fetched_at)
        for (series_id, obs_date, fetched_at), cell in cells.items()
    ]
    rows += rng.choices(rows, k=200)
    return rng.sample(rows, len(rows))


def _random_files(rng: Random, catalog: list[tuple]) -> list[tuple]:
    edge_case_lines = [
        "",
        " ",
        "2023-02-30,1",
        "2023-7-1,1",
        "2023-07-01",
        "2023-07-01,1,2",
        ",",
        "0000-01-01,1",
        "a,b",
    ]
    edge_case_lines += [
        "1999-01-01,1",
        "2024-01-01,1",
        " 2023-07-01,1",
        "2023-07-02,",
        "2023-07-03,4\r",
    ]
    files = []
    for file_id in range(90):
        series_id, _, _, ticker, _ = (
            catalog[0] if file_id % 3 == 0 else rng.choice(catalog)
        )
        lines = [
            f"2023-07-{rng.randint(1, 31):02d},{_random_cell(rng)}"
            for _ in range(rng.randint(0, 14))
        ]
        lines += rng.sample(edge_case_lines, 2)
        rng.shuffle(lines)
        newline = rng.choice(["\n", "\r\n"])
        text = newline.join([f"DATE,{ticker}", *lines]) + rng.choice(
            ["", newline, "\r"]
        )
        if rng.random() < 0.2:
            text = rng.choice(
                [
                    None,
                    "",
                    "\n",
                    "<html>",
                    f"date,{ticker}\n",
                    f"\n{text}",
                    f"DATE,{ticker}",
                ]
            )
        files.append(
            (
                file_id,
                9999 if file_id % 20 == 1 else series_id,
                _random_fetch_time(rng),
                text,
            )
        )
    return files


def _random_staged_lines(rng: Random) -> list[tuple]:
    measure_counts = {table.name: len(table.measures) for table in DAILY_TABLES} | {
        "weather": 5
    }
    lines = []
    for file_no in range(150):
        file_key = (
            rng.choice([*AREAS, 77]),
            rng.choice(list(measure_counts)),
            datetime(2023, 8, 2, *divmod(file_no * 7, 60)),
        )
        start_date = date(2023, 8, 1) + timedelta(days=rng.randint(-3, 14))
        for line_no in range(1, rng.randint(2, 5)):
            day = start_date + timedelta(days=line_no * (rng.random() > 0.1) or 1)
            fields = [
                f"{day} 00:00:00",
                *rng.choices(
                    ["", "1.5", "-2e1", ".5", "7.", "+3"], k=measure_counts[file_key[1]]
                ),
            ]
            if rng.random() < 0.1:
                edge_cases = [
                    "",
                    " 1",
                    "'1'",
                    "NaN",
                    "1e999",
                    "7d",
                    "1,2",
                    "2023-02-30 00:00:00",
                    f"{day} 00:00:01",
                    str(day),
                ]
                fields[rng.choice([0, 1, -1])] = rng.choice(edge_cases)
            lines.append(
                (
                    *file_key,
                    line_no,
                    rng.choice([None, ""]) if rng.random() < 0.02 else ",".join(fields),
                )
            )
    return lines


def _random_daily_rows(rng: Random, num_measures: int) -> list[tuple]:
    date_ranges = {
        1: (date(2019, 12, 20), 1325),
        2: (date(2022, 12, 20), 150),
        3: (date(2021, 2, 20), 30),
    }
    date_ranges[rng.choice([-4, 2**40])] = (date(2023, 7, 30), 3)
    rows = []
    for area, (start_date, num_days) in date_ranges.items():
        constant_index, null_index = rng.sample(range(num_measures), 2)
        for offset in range(num_days):
            values = [rng.randint(-4, 12) / 10 for _ in range(num_measures)]
            values[constant_index], values[null_index] = 0.1, None
            values[rng.randrange(num_measures)] = rng.choice(
                [None, NAN, INFINITY, -INFINITY]
            )
            if rng.random() < 0.9:
                rows.append((area, start_date + timedelta(days=offset), *values))
    return rng.sample(rows, len(rows))


def _random_cycles(rng: Random) -> list[tuple]:
    dates = [
        None,
        date(1999, 5, 1),
        date(2000, 1, 1),
        date(2020, 2, 29),
        date(2021, 1, 1),
        date(2021, 3, 1),
    ]
    dates += [date(2022, 6, 15), date(2023, 1, 1), date(2023, 3, 1)]
    phases = ["Expansion", "Contraction"] * 4 + [None, "expansion", "Contraction "]
    rows = [
        (rng.choice(AREAS), *rng.choices(dates, k=4), rng.choice(phases))
        for _ in range(90)
    ]
    rows += rng.choices(rows, k=20)
    rows += [(1, None, None, date(2023, 4, 1), date(2023, 5, 1), "Contraction")]
    rows += [
        (1, None, None, date(2023, 5, 1), date(2023, month, 1), "Expansion")
        for month in (6, 7)
    ]
    rows += [(2, None, None, date(2023, 3, 1), date(9999, 12, 31), "Expansion")]
    rows += [(3, None, None, date(2150, 1, 1), date(2021, 3, 1), "Contraction")]
    return [
        (cycle_id, *row)
        for cycle_id, row in zip(rng.sample(range(1000), len(rows)), rows)
    ]


def _text(rng: Random, max_words: int = 3) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(
            [None, "", " ", "?!", "the yield", "The  yield", "line\none", "long " * 120]
        )
    return " ".join(rng.choices(WORDS, k=rng.randint(1, max_words)))


def _random_vector(rng: Random, dim: int) -> list | None:
    """Return a random, sometimes invalid vector. A third are identical; multiples of 0.25 make distance ties exact."""
    if rng.random() < 0.33:
        return [0.25] * dim
    vector = [0.25 * rng.choice([1] * 6 + [0, -1]) for _ in range(dim)]
    if rng.random() < 0.2:
        invalid_vectors = (
            [*vector[:5], value, *vector[6:]]
            for value in (None, NAN, INFINITY, -INFINITY)
        )
        return rng.choice([None, [], vector[1:], [*vector, 0.0], *invalid_vectors])
    return vector


def _random_examples(rng: Random) -> list[tuple]:
    return [
        (
            example_id,
            rng.choice(AREAS),
            datetime(2023, rng.choice([3, 7, 8]), 1),
            _text(rng, 2),
            rng.choice([None, "", f"select {example_id % 3}"]),
            rng.choice(REPORTS),
            _random_vector(rng, 32),
        )
        for example_id in range(90)
    ]


def _random_session_time(rng: Random) -> datetime:
    """Return a time near noon in five-minute steps with microsecond jitter, so gaps hit the 600-second boundary."""
    offset = timedelta(
        minutes=5 * rng.randint(-40, 12), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    return datetime(2023, 8, 2, 12) + offset


def _random_questions(rng: Random) -> list[tuple]:
    return [
        (
            question_id,
            rng.choice([*AREAS, 77]),
            rng.choice(["hot", "hot", "a", "b", "", "unknown", None]),
            _random_session_time(rng),
            _text(rng),
            _random_vector(rng, 32),
            rng.choice(REPORTS),
        )
        for question_id in range(120)
    ]


def _random_messages(rng: Random) -> list[tuple]:
    rows = []
    for message_id in rng.sample(range(-50, 1000), 260):
        body = {
            "type": rng.choice(["human", "ai", "system"]),
            "data": {"content": _text(rng)},
        }
        payload = (
            EDGE_CASE_PAYLOADS[len(rows)]
            if len(rows) < len(EDGE_CASE_PAYLOADS)
            else json.dumps(body)
        )
        sent_at = _random_session_time(rng)
        logged_at = sent_at + timedelta(hours=rng.choice([0, 0, 1, 900]))
        rows.append(
            (
                message_id,
                rng.choice(["hot", "hot", "hot", "a", "b", "c", ""]),
                sent_at,
                logged_at,
                payload,
            )
        )
    return rows + rng.choices(rows, k=40)
