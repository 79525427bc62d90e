"""Small synthetic tables with ties, duplicates, nulls, non-finite values and malformed payloads."""

import json
import math
import random
from datetime import timedelta

from gridlens.schema import REQUIRED_COLUMNS
from gridlens.sources import eia, owid, worldbank
from tests.support import at

COUNTRY_CODES = ["NGA"] * 4 + [
    "ZAF",
    "KEN",
    "nga",
    "NGA ",
    "",
    "X-1",
    "～",
    "\U0001f50c",
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
PERCENTAGES = [
    0.0,
    10.0,
    30.0,
    30.01,
    60.0,
    85.0,
    100.0,
    100.1,
    -5.0,
    42.0,
    42.0,
    *NON_FINITE_VALUES,
]
MEGAWATTS = [
    0.0,
    -50.0,
    100.0,
    450.0,
    900.0,
    1000.0,
    1000.0,
    2000.0,
    4000.0,
] * 2 + NON_FINITE_VALUES
YEARS = [at(f"{year}-01-01") for year in (1965, *range(2014, 2022))] + [
    at("2019-12-31 23:59:59")
]
MONTHS = [
    at(f"{year}-{month:02d}-01") for year in (2022, 2023) for month in range(1, 13)
]
RAW_CELL_VALUES = [
    1,
    0,
    "0",
    -2.5,
    "7.25",
    "1e2",
    ".5",
    None,
    "",
    "n/a",
    "NaN",
    "1,204.5",
    "1e999",
    True,
    {},
]
# Synthetic response bodies, deliberately corrupted.
MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "<p>503</p>",
    '{"error": 429}',
    "null",
    "5",
    "[]",
    "{'a':1}",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, using low-cardinality values so keys often collide."""
    rng = random.Random(seed)
    observations = [_make_observation(rng) for _ in range(1500)]
    observations += [observations[0]] * 200 + _make_long_drawdown()
    ids = rng.sample(range(-500, 5000), len(observations))
    return {
        "observations": [
            row
            | {"id": row_id, "created_at": rng.choice(MONTHS) + timedelta(minutes=20)}
            for row, row_id in zip(observations, ids)
        ],
        "incoming_rows": _make_incoming_rows(rng),
        "owid_files": [
            {"body": body}
            for body in [_make_csv_body(rng) for _ in range(12)] + MALFORMED_BODIES
        ],
        "worldbank_payloads": _payloads(rng, _make_worldbank_payload),
        "rte_payloads": _payloads(rng, _make_rte_payload),
        "eia_payloads": _payloads(rng, _make_eia_payload),
        "grid_telemetry": [_make_reading(rng) for _ in range(900)],
        "grids": [
            {"country_code": code} for code in ("NGA", "NGA", "KEN", None, "UNK", "ZAF")
        ],
        "countries": [
            {"country_code": "NGA", "country_name": "Nigeria", "region": "africa"},
            {"country_code": "KEN", "country_name": "Kenya", "region": None},
        ],
        "area_profiles": [
            {"country_code": "NGA", "available_mw": 4000.0},
            {
                "country_code": "ZAF",
                "installed_mw": 0,
                "yearly_gain_mw": -900.5,
                "floor_mw": 99,
            },
            {"country_code": "KEN", "installed_mw": 3000.0, "needs_estimate": False},
        ],
    }


def _make_observation(rng: random.Random) -> dict:
    minutes = rng.choice([10, 30, 720]) * rng.randrange(12)
    intraday_timestamp = at("2023-05-31 20:00") + timedelta(minutes=minutes)
    metrics, sources, timestamps, values = rng.choice(
        [
            (
                ["access_pct", "renewables_pct", "per_capita_kwh"],
                ["worldbank"],
                YEARS,
                PERCENTAGES,
            ),
            (list(owid.METRIC_UNITS), ["owid"], YEARS[-4:], PERCENTAGES),
            (
                ["generation_mw", "demand_mw"],
                ["rte", "meter_1", "meterX"],
                [intraday_timestamp],
                MEGAWATTS,
            ),
            (["generation_mw", "demand_mw"], ["nerc_estimated"], MONTHS, MEGAWATTS),
            (
                ["oil_production_kbd", "oil_price_epcbrent"],
                ["eia"],
                MONTHS[3:],
                MEGAWATTS,
            ),
        ]
    )
    metric = rng.choice(metrics)
    return {
        "timestamp": rng.choice(timestamps),
        "country_code": rng.choice(
            ["GLOBAL", "GLOBAL", "global"] if "price" in metric else COUNTRY_CODES
        ),
        "country_name": rng.choice(["Old", "New", "", None]),
        "region": rng.choice(["africa", "europe", None]),
        "metric": metric,
        "value": rng.choice(values),
        "unit": rng.choice(["MW", "mw", "pct", None]),
        "source": rng.choice([*sources * 5, "manual", "", None, None]),
        "quality_flag": rng.choice(["ok", "estimated", None]),
    }


def _make_long_drawdown() -> list[dict]:
    """Build a series whose drawdowns recover only after many readings, or not at all."""
    values = (
        [1000.0] * 3
        + [400.0] * 9
        + [100.0] * 14
        + [380.0] * 11
        + [900.0, 10.0]
        + [20.0] * 9
    )
    series_key = {"country_code": "SLUMP", "metric": "generation_mw", "source": None}
    return [
        series_key
        | {"timestamp": at("2023-01-01") + timedelta(days=day), "value": value}
        for day, value in enumerate(values)
    ]


def _make_incoming_rows(rng: random.Random) -> list[dict]:
    rows = []
    for row_id in range(-20, 1200):
        row = _make_observation(rng) | {
            "row_id": row_id,
            "batch_id": rng.randrange(4),
            "received_at": at("2024-07-01")
            + timedelta(hours=rng.choice([0, 1, 168, 169])),
        }
        if rng.random() < 0.05:
            row |= dict.fromkeys(rng.sample(REQUIRED_COLUMNS, rng.choice([1, 2])))
        rows.append(row)
    rows += rng.sample(rows, 100) + [rows[30]] * 300
    rng.shuffle(rows)
    return rows


def _make_csv_body(rng: random.Random) -> str:
    header = ["country", "year", *rng.sample([*owid.WIDE_COLUMNS[2:], "remark"], 11)]
    rng.shuffle(header)
    choices = {
        "country": [
            "Nigeria",
            "Kenya",
            '"Kenya"',
            "kenya",
            "Kenya ",
            '"Isles, ""Far"""',
            "",
            '""',
        ],
        "year": ["2019", "2020", '"2021"', "2030", "1850", "20x0", "2020.0", ""],
        "iso_code": ["NGA", "NGA", "KEN", "NGA-1", "OWID_WRL", ""],
        "remark": ['"a, b"', ""],
    }
    numbers = [
        "1",
        "0",
        "2.5",
        '"3"',
        "-4e1",
        "5000",
        "",
        "n/a",
        "NaN",
        '"1,204.5"',
        " 7",
        "inf",
    ]
    lines = [
        ",".join(rng.choice(choices.get(name, numbers)) for name in header)
        for _ in range(25)
    ]
    lines += ["", lines[0], lines[1] + ",extra", "short,line", lines[2] + '"open']
    rng.shuffle(lines)
    return rng.choice(["\n", "\r\n"]).join([",".join(header), *lines])


def _payloads(rng: random.Random, make_payload) -> list[dict]:
    valid_payloads = [make_payload(rng) for _ in range(14)]
    body = valid_payloads[0]["body"]
    malformed_bodies = [
        *MALFORMED_BODIES,
        body[:-1],
        body[: len(body) // 2],
        body + " trailing",
    ]
    rows = [
        *valid_payloads,
        valid_payloads[1],
        *(valid_payloads[0] | {"body": text} for text in malformed_bodies),
    ]
    rng.shuffle(rows)
    return rows


def _items(rng: random.Random, count: int, **choices: list) -> list:
    """Generate JSON objects with randomly missing fields, mixed with a few non-object items."""
    items = [
        {
            name: rng.choice(options)
            for name, options in choices.items()
            if rng.random() < 0.93
        }
        for _ in range(count)
    ]
    return [*items[:3], None, 5, [1], *items[3:]]


def _make_worldbank_payload(rng: random.Random) -> dict:
    items = _items(
        rng,
        30,
        countryiso3code=["NGA", "KEN", "X-1", "", None],
        country=[{"value": "Côte"}, {"value": "Kenya"}, None, "Kenya"],
        date=["1999", "2000", "2020", 2022, "2023", "2024", "2020Q1", ""],
        value=RAW_CELL_VALUES,
    )
    return {
        "indicator": rng.choice([*worldbank.INDICATORS, "EG.IMP.CONS.ZS"]),
        "body": json.dumps([{"page": 1}, items], indent=rng.choice([None, 1])),
    }


def _make_rte_payload(rng: random.Random) -> dict:
    start_dates = [
        "2024-10-27T02:00:00+02:00",
        "2024-10-27T02:00:00+01:00",
        "2024-10-27T01:00:00Z",
        "2024-10-27T01:30:00.5Z",
        "2024-10-01T00:00:00Z",
        "2024-09-30T23:59:59Z",
        "2024-10-31T01:00:00+01:00",
        "2024-10-31T00:00:01Z",
        "2024-10-27T02:00:00",
        "2024-02-30T00:00:00Z",
        "",
    ]
    blocks = _items(
        rng,
        4,
        type=["D", "D-1", None],
        values=[
            None,
            [],
            *(
                _items(rng, 8, start_date=start_dates, value=RAW_CELL_VALUES)
                for _ in range(4)
            ),
        ],
    )
    return {
        "fetched_at": at("2024-10-31"),
        "country_code": rng.choice([None, "FR", "X-1"]),
        "country_name": rng.choice([None, "Zone"]),
        "body": json.dumps({"consumption": blocks}),
    }


def _make_eia_payload(rng: random.Random) -> dict:
    periods = [f"2023-{month:02d}" for month in range(1, 14)]
    items = _items(
        rng,
        120,
        period=[
            *periods,
            "2021",
            2020,
            "2023-01-01",
            "2023-02-30",
            "2023-Q1",
            "2023-1",
            "",
        ],
        value=RAW_CELL_VALUES,
        product=["EPCBRENT", "EPCBRENT", "EPCWTI", "epcwti", None],
        series=["RNGC1", "RNGC2", None],
        countryRegionId=["NG", "NG", "GA", "ZZ", None],
        productId=["53", 53, "54", None],
    )
    return {
        "dataset": rng.choice([eia.CRUDE, eia.PRODUCTION] * 2 + [eia.GAS, "coal"]),
        "body": json.dumps({"response": {"data": items}}),
    }


def _make_reading(rng: random.Random) -> dict:
    def sample_measurement(*finite_values: float) -> float | None:
        return rng.choice(NON_FINITE_VALUES if rng.random() < 0.08 else finite_values)

    return {
        "grid_id": rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 9]),
        "read_at": rng.choice(MONTHS[1::2])
        + timedelta(hours=12 * rng.randrange(-3, 7)),
        "generation_mw": sample_measurement(
            -10.0, 0.25, 1000.0, 1999.0, 2000.0, 4000.0
        ),
        "load_mw": sample_measurement(2000.0, 3000.0, 4000.0, 5000.0, 7000.35),
        "days_since_maintenance": rng.choice([0, 5, 30, 31, 31, -1, None]),
        "voltage_variance": sample_measurement(1.0005, 5.0, 5.1),
        "temperature": sample_measurement(-3.0, 38.0, 38.05),
        "oil_price": sample_measurement(1.005, 1.015, -37.0),
        "outage_24h": rng.choice([0, 0, 0, 1, 1, 2, None]),
    }
