"""Small tables of edge-case rows. All data is synthetic, including the malformed bodies."""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.support import day, make_response

NAN = math.nan

COUNTRIES = [(3, "Varendor"), (-4, "Ulmarro, Free State of"), (9, ""), (11, "Ébrunhal")]

CITIES = [
    (1, "Quorvenna", 3),
    (2, "quorvenna", 3),
    (5, " Quorvenna  ", 3),
    (6, 'São "Luz",\r\nAlta\n\\', -4),
    (7, "", -4),
    (8, "\U0001f327 Rain", 3),
    (9, "Ａ Wide", 3),
    (10, "Alone", 9),
    (11, "No country", None),
    (12, "Lost country", 77),
    (13, "Unmeasured", 3),
    (14, "Boundless", 11),
    (2**40, "#Steady\t", 3),
]

CONDITIONS = [
    (1, "Fair", None),
    (2, "Showers, Patchy cloud", 'Wet, "very" wet\nstreets'),
    (4, "Bright", "Sun"),
    (5, " Mist,, Fair ,Mist,mist", ""),
    (6, "", "No label"),
]

FILTERS = [
    (1, None, None, None, None),
    (2, [], None, None, None),
    (3, None, None, ["Quorvenna", "Quorvenna", None, "QUORVENNA", ""], None),
    (4, ["Fair", ""], ["Varendor", ""], None, ["≥30°C", "Unknown"]),
    (5, None, None, ["Unmeasured"], None),
    (6, [None], None, None, None),
    (7, None, [], ["Quorvenna"], None),
    (8, None, None, None, ["<10°C"]),
    (9, ["Bright", None], ["Varendor"], ["quorvenna", "Alone"], ["10–20°C", "20–30°C"]),
]


def make_all_rows():
    """Return the rows of every table, keyed by table name."""
    date_rows = _make_date_rows()
    return {
        "dim_date": date_rows,
        "dim_country": COUNTRIES,
        "dim_city": CITIES,
        "dim_conditions": CONDITIONS,
        "dashboard_filters": FILTERS,
        "tracked_cities": [
            ("Quorvenna",),
            ("Quorvenna",),
            ("Alba",),
            ("Unmeasured",),
            ("",),
        ],
        "fact_observation": _make_fact_rows(date_rows),
        "stage_observation": _make_staging_rows(),
        "api_responses": _make_response_rows(),
    }


def _make_date_rows():
    """Build date rows with some negative and out-of-order IDs, date gaps and null attributes."""
    days = [date(2023, 12, 20) + timedelta(n) for n in range(440) if n not in (40, 200)]
    rows = []
    for index, d in enumerate([date(1999, 12, 31), *days]):
        weekday = d.isoweekday() % 7
        attributes = (
            (d.year, d.month, d.day, weekday, weekday in (0, 6)) if index % 37 else ()
        )
        rows.append(((index + 230) % 450 - 27, d, *attributes))
    return rows


def _make_fact_rows(date_rows):
    rng = Random(1)
    edge_case_temps = [None, NAN, -99.9, 9.999, 10.0, 20.0, 29.999, 30.0, 0.0, -0.0]
    rows = [(9000, 1, 1, 5.0), (5, 2**41, 1, 5.0), (9001, 2**41, 99, 5.0)]
    rows += [(date_id, 14, 1, temp) for date_id, temp in ((5, math.inf), (6, 4.0))]
    for date_id, full_date, *_ in date_rows:
        seasonal_temp = 22 + 11 * math.sin(full_date.toordinal() / 58)
        for city_id in (1, 2, 5, 6, 7, 10, 11, 12):
            if rng.random() < 0.9:
                temp = round(seasonal_temp + rng.gauss(0, 2), 1)
                temp = rng.choice(edge_case_temps) if rng.random() < 0.05 else temp
                condition_id = rng.choice([1, 2, 4] * 9 + [5, 6, 99, None])
                rows.append((date_id, city_id, condition_id, temp))
        rows += [
            (date_id, tied_city_id, 1, float(round(seasonal_temp) + 3))
            for tied_city_id in (8, 9)
        ]
        rows += [(date_id, 13, 1, rng.choice([None, NAN])), (date_id, 2**40, 4, 30.1)]
    timestamps = [None, datetime(2024, 3, 10, 2, 30, 0, 123456)]
    return [
        (3 * index - 50, *row, rng.choice(timestamps)) for index, row in enumerate(rows)
    ]


def _make_staging_rows():
    """Build skewed staging rows: about a third share the same city and date."""
    rng = Random(2)
    cities = [name for _, name, _ in CITIES]
    cities += ["Alba", "ALBA ", "\u00c1lba", "A\u0301lba", "Stateless"]
    dates = [date(2024, 12, 27) + timedelta(n) for n in (*range(9), *range(58, 65))]
    dates += [date(1970, 1, 1), date(1999, 12, 31), date(2000, 1, 1)]
    dates += [date(2099, 1, 1), date(2099, 1, 2)]
    rows = []
    for row_id in rng.sample(range(-200, 5000), 1500):
        is_hot_key = rng.random() < 1 / 3
        city = "Quorvenna" if is_hot_key else rng.choice(cities)
        rows.append(
            (
                row_id,
                city,
                (
                    None
                    if city == "Stateless"
                    else rng.choice(["Varendor", "Newland", "", None])
                ),
                date(2025, 1, 1) if is_hot_key else rng.choice(dates),
                rng.choice([12.5, 12.5, 12.5, 12.5, 13.0, 95.0, -120.0, NAN, None]),
                rng.choice(["Fair"] * 6 + ["", "fair", "Hail", None]),
                rng.choice(["Sun", "", 'a "b"\nc', "long " * 500, None]),
                rng.choice([datetime(2025, 1, 1, 23, 59), datetime(2025, 2, 27), None]),
            )
        )
    return rows


def _make_response_rows():
    valid_day = day("2025-01-01")
    bodies = [
        *(
            None,
            "",
            " ",
            "<html>",
            "null",
            "7",
            '"days"',
            "[]",
            json.dumps([{"days": [valid_day]}]),
        ),
        *(
            '{"days": [{"datetime": "2025-01-01"',
            json.dumps({"days": [valid_day]}) + " junk",
            "{}, {}",
        ),
        *("{}", '{"Days": 1}', '{"days": null}', '{"days": {}}', '{"days": "[]"}', []),
        json.dumps(
            {"x": {"days": 1}, "days": [day("2025-01-02", 1e2, 'é\n"')]}, indent=2
        ),
        [
            None,
            5,
            "2025-01-01",
            [valid_day],
            {},
            {"datetime": None},
            {"datetime": 20250101},
            valid_day,
            valid_day,
        ],
        [
            day(text)
            for text in ("2025-02-30", "2025-1-1", " 2025-01-01", "2025-01-01T00", "")
        ],
        [
            day(text)
            for text in ("2024-02-29", "1999-12-31", "2099-01-01", "2099-01-02")
        ],
        [
            day("2025-01-03", temp)
            for temp in (-3, 0.1, 10**25, "4", None, True, [1], {})
        ],
        [
            day("2025-01-04", 1, conditions)
            for conditions in ("", "New", None, 3, ["Fair"])
        ],
        [day("2025-01-05", description=text) for text in ("Sun", "", None, 7)],
        [
            {
                "datetime": "2025-01-06",
                "Temp": 1,
                "a.b": 2,
                "": 3,
                "hours": [{"temp": 9}],
            }
        ],
    ]
    rows = [make_response(response_id, body) for response_id, body in enumerate(bodies)]
    rng = Random(3)
    for response_id in range(100, 260):
        run_date = date(2025, 3, rng.randint(2, 12))
        day_numbers = rng.choices(range(1, 9), k=4)
        days = [day(f"2025-03-0{n}", rng.randint(0, 30)) for n in day_numbers]
        status = (
            503
            if run_date.day == 5
            else rng.choice([200, 200, 200, 200, 429, 500, 204])
        )
        city = rng.choice(["Quorvenna", "Quorvenna", "Alba", "alba", ""])
        rows.append(
            make_response(
                response_id, days, city, run_date, status, rng.choice([2, 6, 14, 18])
            )
        )
    return rows + rows[::3] + [rows[-1]] * 100
