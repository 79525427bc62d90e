"""Tests that compare job output on small synthetic inputs with hand-computed results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from gridlens.cli import discover_jobs
from tests.support import at, values, write_tables

ROW_COLUMNS = ("country_code", "timestamp", "value")


def series(metric: str, *rows: tuple, **defaults) -> list[dict]:
    """Build a metric's observations from (country code, timestamp, value[, overrides]) tuples."""
    return [
        {
            "metric": metric,
            **defaults,
            **dict(zip(ROW_COLUMNS, (code, at(timestamp), value))),
            **dict(*overrides),
        }
        for code, timestamp, value, *overrides in rows
    ]


def readings(*rows: tuple, fields: str) -> list[dict]:
    """Build telemetry rows from tuples of grid ID, timestamp and the values for `fields`."""
    return [
        {
            "grid_id": grid_id,
            "read_at": at(timestamp),
            **dict(zip(fields.split(), field_values)),
        }
        for grid_id, timestamp, *field_values in rows
    ]


def make_eia_response(dataset: str, *items: dict) -> dict:
    return {"dataset": dataset, "body": json.dumps({"response": {"data": list(items)}})}


Y19 = "2019-01-01"
Y20 = "2020-01-01"
Y21 = "2021-01-01"
OLD = {"country_name": "Old"}
NEW = {"country_name": "New"}
UNSOURCED = {"source": None}

COUNTRY_TABLES = {
    "observations": [
        *series(
            "access_pct",
            ("A", Y20, 40.0, OLD),
            ("A", Y21, None, NEW),
            ("B", Y20, 85.0),
            ("B", Y20, 10.0, UNSOURCED),
            ("C", Y19, None),
        ),
        *series(
            "renewables_pct", ("A", Y20, 30.0), ("B", Y20, 30.0), ("C", Y20, 104.0)
        ),
        *series(
            "per_capita_kwh",
            ("A", Y19, 999.0),
            ("B", Y21, 1000.0),
            ("C", Y21, math.nan),
        ),
    ],
    "owid_files": [
        {
            "body": "country,year,iso_code,population\nA,2019,A,100\nA,2021,A,900\nB,2020,B,0"
        },
        {"body": "year,iso_code,population,country\n2019,A,50,A\n2018,A,70,A"},
    ],
}

INCREMENTAL_LOAD_TABLES = {
    "observations": series("m", ("A", Y20, 1.0), ("A", Y21, None)),
    "incoming_rows": series(
        "m",
        ("A", Y20, 4.0),
        ("A", Y20, 1.0),
        ("A", Y21, 2.0),
        ("A", Y20, math.nan, UNSOURCED),
        ("A", Y20, 7.0, UNSOURCED),
        ("A", Y20, 1.0, {"batch_id": 2}),
        (None, Y20, 1.0),
    ),
}

AUDIT_TABLES = {
    "observations": [
        *series(
            "access_pct",
            ("A", Y20, 101.0),
            ("A", Y20, 100.0),
            ("a ", Y20, -1.0),
            unit="pct",
        ),
        *series("access_pct", ("B", Y20, math.inf), unit="PCT"),
        *series("oil_price_x", ("X-1", Y20, -3.0), unit="USD"),
        *series(
            "access_to_electricity",
            ("A", Y20, 98.5),
            ("C", Y20, 5.0),
            source="owid",
            unit="%",
        ),
    ]
}

METER_TABLES = {
    "observations": [
        *series(
            "demand_mw",
            ("A", "2023-12-31 21:00", 10.0, {"created_at": at("2023-12-31 21:30")}),
            ("A", "2023-12-31 21:30", 40.0, {"created_at": at("2024-01-02")}),
            ("A", "2023-12-31 22:00", None),
            ("A", "2023-12-31 23:10", 40.0),
            source="meter_1",
        ),
        *series("demand_mw", ("B", Y20, -2.0), ("B", Y21, 0.0), source="operator"),
    ]
}

POWER = {
    "observations": [
        *series(
            "generation_mw",
            ("NGA", "2020-05-31", 1000.0),
            ("NGA", "2020-06-01", 400.0),
            ("NGA", "2020-06-02", 100.0),
            ("NGA", "2020-06-30", 850.0),
            ("A", "2022-12-01", None),
        ),
        *series("demand_mw", ("NGA", "2020-11-30", 900.0)),
    ],
    "area_profiles": [{"country_code": "NGA", "installed_mw": 9000.0}],
}

ENERGY_MIX_TABLES = {
    "observations": [
        {**row, "source": "owid"}
        for metric, value_2020, value_2021 in [
            ("electricity_generation", 10.0, 20.0),
            ("fossil_electricity", 6.0, 10.0),
            ("hydro_electricity", 2.0, 8.0),
            ("solar_electricity", 1.0, 4.0),
            ("wind_electricity", None, 0.0),
        ]
        for row in series(metric, ("A", Y20, value_2020), ("A", Y21, value_2021))
    ]
}

MONTHS = [f"2023-{month:02d}" for month in range(1, 10)]
OIL_TABLES = {
    "observations": [
        *series("oil_production_kbd", ("NGA", Y20, 5.0), ("NGA", "2020-02-01", 7.0)),
        *series(
            "oil_price_epcbrent", ("GLOBAL", Y20, 60.0), ("GLOBAL", "2020-02-02", 80.0)
        ),
        *series("oil_price_epcbrent", ("other", Y20, 61.0)),
        # A constant price, with a different number of quotes in each month.
        *(
            quote
            for count, month in zip((1, 23, 7, 3, 19, 6, 11, 22, 13), MONTHS)
            for quote in series("oil_price_epcbrent", ("GLOBAL", f"{month}-05", 80.1))
            * count
        ),
    ],
    "grids": [{"country_code": "NGA"}],
    "grid_telemetry": readings(
        *(
            (1, f"{month}-09", int(index % 3 == 0))
            for index, month in enumerate(MONTHS)
        ),
        fields="outage_24h",
    ),
}

# Risk scores per reading: 15, 15 + 35 + 25, 15 + 20 + 25, 15 + 10 + 25, 15 and 15 + 10.
GRID_TABLES = {
    "grid_telemetry": readings(
        (1, "2023-07-02 23:30", 2000.25, 2100.5, 0),
        (1, "2023-07-03", 1000.0, 4001.0, 1),
        (1, "2023-07-04", 1500.0, 4500.0, 1),
        (1, "2023-07-06", 1999.0, 3000.0, 0),
        (2, "2023-07-03", math.nan, 9000.0, 1),
        (3, "2023-12-01", 4000.0, 4000.0, None),
        fields="generation_mw load_mw outage_24h",
    ),
    "grids": [{"country_code": "KEN"}, {"country_code": "KEN"}],
    "countries": [{"country_code": "KEN", "country_name": "Kenya", "region": "africa"}],
}

INDICATOR_ITEMS = [
    {"countryiso3code": "KEN", "date": "2020", "value": "71.4"},
    {"countryiso3code": "", "date": "2020", "value": 1},
    {"countryiso3code": "KEN", "date": "1999", "value": 1},
]
DEMAND_ITEMS = [
    {"start_date": "2024-06-01T02:00:00+02:00", "value": "n/a"},
    {"start_date": "2024-05-31T23:30:00Z", "value": 1},
    {"start_date": "2024-07-01T00:30:00Z", "value": 1},
]
DOWNLOAD_TABLES = {
    "owid_files": [
        {"body": "country,year,gdp\nKenya,2020,3\nkenya,2020,4\nFrance,2020,5"}
    ],
    "worldbank_payloads": [
        {"body": json.dumps([{}, INDICATOR_ITEMS])},
        {"body": json.dumps([{}, INDICATOR_ITEMS[:1]]), "indicator": "SP.POP"},
    ],
    "rte_payloads": [
        {
            "country_code": None,
            "body": json.dumps({"consumption": [{"values": DEMAND_ITEMS}]}),
        }
    ],
    "eia_payloads": [
        make_eia_response(
            "gas",
            {"period": "2020-01", "series": "RNGC1", "value": 0},
            {"period": "2020-01", "series": "RNGC2", "value": 1},
        ),
        make_eia_response(
            "production",
            {"period": "2020", "countryRegionId": "GA", "productId": 53, "value": 200},
            {"period": "2020", "countryRegionId": "US", "value": 9},
            {"period": "2020", "countryRegionId": "GA", "productId": "57", "value": 1},
        ),
    ],
}

PRODUCER_TABLES = {
    "eia_payloads": [
        make_eia_response(
            dataset, *({"period": m, "value": v, **facet} for m, v in zip(MONTHS, data))
        )
        for dataset, facet, data in [
            ("crude", {"product": "EPCBRENT"}, [1, 2, 3, 4, 5]),
            ("crude", {"product": "EPCBRENT"}, [9, 9, 9, 9, 9]),
            ("production", {"countryRegionId": "NG"}, [20, 10, 40, 30, 50]),
            ("production", {"countryRegionId": "AO"}, [7, 7, 7, 7, 7]),
            ("production", {"countryRegionId": "GA"}, [1, 2, 3, 4]),
        ]
    ]
}

HEADER = "country,year,iso_code,population,electricity_demand,access_to_electricity\n"
REGION_TABLES = {
    "countries": [
        {"country_code": code, "country_name": code, "region": region}
        for code, region in [("A", "africa"), ("B", "africa"), ("C", None)]
    ],
    "owid_files": [
        {"body": HEADER + "a,2020,A,1e6,9,40\nb,2020,B,2e6,0,101"},
        {"body": HEADER + "c,2020,C,1e6,9,\nw,2020,W,9e9,9,9"},
        {"body": HEADER + "a,2020,A,,3,\na,2020,A,,2,\na,2021,A,1e6,,"},
    ],
}

# The baseline values 10 and 20 give five bin edges at 10 and four at 20, so they fall into bins
# 0 and 5. March 2024 falls into bin 9 and the missing-value bin. Each of these four bins adds
# ln(3) / 7.5 to the drift score.
DRIFT_TABLES = {
    "grid_telemetry": readings(
        (1, "2022-03-01", 10.0),
        (1, "2023-03-31", 20.0),
        (1, "2024-03-01", 21.0),
        (1, "2024-03-02", math.nan),
        (1, "2024-04-01", 15.0),
        fields="temperature",
    )
}
STABLE_FEATURES = "consecutive_low_gen days_since_maintenance generation_gap generation_mw load_mw oil_price"

# Job name -> (input tables, columns to compare, expected rows in sorted order).
EXAMPLES = {
    "latest_per_country": (
        {"observations": COUNTRY_TABLES["observations"][:5]},
        "country_code timestamp country_name value",
        [
            ("A", at(Y21), "New", 40.0),
            ("B", at(Y20), None, 85.0),
            ("C", at(Y19), None, None),
        ],
    ),
    "store_summary": (COUNTRY_TABLES, "*", [(11, at(Y19), at(Y21), 3, 1)]),
    "distinct_profile": (
        {
            "observations": series(
                "m", ("A", Y20, 1.0), ("a", Y20, 1.0), ("A", Y21, 1.0, UNSOURCED)
            )
        },
        "*",
        [
            ("country_code", "A", 2, 2),
            ("country_code", "a", 1, 2),
            ("country_name", None, 3, 0),
            ("metric", "m", 3, 1),
            ("quality_flag", None, 3, 0),
            ("region", None, 3, 0),
            ("source", None, 1, 1),
            ("source", "worldbank", 2, 1),
            ("unit", None, 3, 0),
        ],
    ),
    "recent_observations": (
        {
            "observations": series("demand_mw", ("A", Y21, 1.0))
            + series(
                "access_pct", *(("A", f"{2021 - age}-01-01", None) for age in range(22))
            )
        },
        "position id",
        [(position, 22 - position) for position in range(1, 21)],
    ),
    "series_extract": (
        OIL_TABLES,
        "*",
        [(1, "NGA", at(Y20), 5.0), (2, "NGA", at("2020-02-01"), 7.0)],
    ),
    "new_rows": (
        INCREMENTAL_LOAD_TABLES,
        "row_id source value",
        [(4, None, None), (5, None, 7.0)],
    ),
    "dedup_first_wins": (
        INCREMENTAL_LOAD_TABLES,
        "batch_id row_id value n_offered",
        [(1, 1, 4.0, 2), (1, 3, 2.0, 1), (1, 4, None, 2), (2, 6, 1.0, 1)],
    ),
    "lost_revisions": (INCREMENTAL_LOAD_TABLES, "*", [("A", "m", 3, 3, 2, 3.0)]),
    "store_quality_audit": (
        AUDIT_TABLES,
        "id issue",
        [
            (1, "over_100"),
            (2, "repeated_key"),
            (3, "bad_code"),
            (3, "negative_value"),
            (4, "missing_value"),
            (4, "odd_unit"),
        ],
    ),
    "source_reconciliation": (
        AUDIT_TABLES,
        "country_code worldbank_value owid_value difference status",
        [
            ("A", 101.0, 98.5, -2.5, "both"),
            ("C", None, 5.0, None, "only_owid"),
            ("a ", -1.0, None, None, "only_worldbank"),
        ],
    ),
    # The ingestion lags are 0, 26, 2 and 0 hours, and the second row arrived out of order.
    "feed_freshness": (
        {"observations": METER_TABLES["observations"][:4]},
        "*",
        [
            (
                "meter_1",
                "demand_mw",
                4,
                1,
                at("2023-12-31 23:10"),
                at("2024-01-02"),
                0,
                26,
                1,
            )
        ],
    ),
    "series_gaps": (
        METER_TABLES,
        "last_before first_after missing_slots",
        [(at("2023-12-31 21:30"), at("2023-12-31 23:10"), 3)],
    ),
    "league_table": (
        COUNTRY_TABLES,
        "board position country_code tier",
        [
            ("access", 1, "A", "Faible (30-60%)"),
            ("access", 2, "B", "Moyen (60-85%)"),
            ("access", 3, "C", None),
            ("transition", 1, "C", None),
            ("transition", 2, "A", "Début transition"),
            ("transition", 3, "B", "Début transition"),
        ],
    ),
    "per_capita_ranking": (
        COUNTRY_TABLES,
        "position country_code value",
        [(1, "B", 1000.0), (2, "A", 999.0), (3, "C", None)],
    ),
    "access_vs_consumption": (
        COUNTRY_TABLES,
        "*",
        [
            ("A", None, None, 999.0, 40.0, False, False),
            ("B", None, None, 1000.0, 85.0, True, True),
        ],
    ),
    "energy_mix_top": (
        COUNTRY_TABLES,
        "position country_code fossil_pct",
        [(1, "C", -4.0), (2, "A", 70.0), (3, "B", 70.0)],
    ),
    "population_without_access": (
        COUNTRY_TABLES,
        "*",
        [("A", 2020, 40.0, 2019, 50.0, 30.0), ("B", 2020, 85.0, None, None, None)],
    ),
    "electricity_mix": (
        ENERGY_MIX_TABLES,
        "*",
        [
            ("A", 2020, 10.0, 60.0, 20.0, 10.0, None, None, None),
            ("A", 2021, 20.0, 50.0, 40.0, 20.0, 0.0, -10.0, -10.0),
        ],
    ),
    "country_year_panel": (
        OIL_TABLES,
        "*",
        [("NGA", 2020, None, None, None, None, None, 6.0, 2, 70.0)],
    ),
    "region_energy_gap": (
        REGION_TABLES,
        "*",
        [
            ("africa", 2020, 2, 3e6, 3.0, 1000.0, 75.0, 25.0, 2, 6e5),
            ("unknown", 2020, 1, 1e6, 9.0, 9000.0, 25.0, 75.0, 0, None),
        ],
    ),
    "generation_timeline": (
        POWER,
        "id position is_wet_season installed_mw available_mw",
        [
            *((n, n, n > 1, 9000.0, 4500.0) for n in range(1, 5)),
            (5, 1, False, None, None),
        ],
    ),
    "wet_season_bands": (
        POWER,
        "*",
        [
            ("A", 2022, date(2022, 6, 1), date(2022, 11, 30)),
            ("NGA", 2020, date(2020, 6, 1), date(2020, 11, 30)),
        ],
    ),
    "generation_drops": (
        POWER,
        "timestamp previous_mw drop_pct recovered_at",
        [
            (at("2020-06-01"), 1000.0, 60.0, None),
            (at("2020-06-02"), 400.0, 75.0, at("2020-06-30")),
        ],
    ),
    "daily_load_summary": (
        METER_TABLES,
        "day n_readings mean_mw min_mw peak_mw peak_at load_factor",
        [
            (date(2020, 1, 1), 1, -2.0, -2.0, -2.0, at(Y20), None),
            (date(2021, 1, 1), 1, 0.0, 0.0, 0.0, at(Y21), None),
            (date(2023, 12, 31), 3, 30.0, 10.0, 40.0, at("2023-12-31 21:30"), 0.75),
        ],
    ),
    "rolling_volatility": (
        POWER,
        "day n_observations mean_mw std_mw max_swing_mw",
        [
            (date(2020, 6, 2), 3, 500.0, math.sqrt(210_000), 900.0),
            (date(2020, 6, 30), 3, 450.0, math.sqrt(142_500), 750.0),
        ],
    ),
    "seasonal_capacity_use": (
        POWER,
        "*",
        [
            ("NGA", 2020, "dry", 1, 1000.0, None, None, 100 / 9, 200 / 9),
            ("NGA", 2020, "wet", 3, 450.0, 900.0, 50.0, 5.0, 10.0),
        ],
    ),
    "series_align": (
        OIL_TABLES,
        "production_id price_id brent_price",
        [(1, 3, 60.0), (1, 5, 61.0)],
    ),
    "eia_correlation_report": (
        PRODUCER_TABLES,
        "*",
        [("AGO", 5, None, 3.0, 7.0, None), ("NGA", 5, 0.8, 3.0, 30.0, "strong")],
    ),
    "oil_price_grid_stability": (
        OIL_TABLES,
        "*",
        [("NGA", 0, 9, 1 / 3, None), ("NGA", 3, 6, 1 / 3, None)],
    ),
    "outage_features": (
        {"grid_telemetry": GRID_TABLES["grid_telemetry"][::4]},
        "date hour day_of_week is_wet_season generation_mw generation_gap",
        [
            (date(2023, 7, 2), 23, 6, 1, 2000.2, 100.2),
            (date(2023, 7, 3), 0, 0, 1, None, None),
        ],
    ),
    "risk_levels": (
        GRID_TABLES,
        "grid_id n_labelled risk_score probability risk_level",
        [(1, 4, 50.0, "50.0%", "ÉLEVÉ"), (2, 1, 100.0, "100.0%", "CRITIQUE")],
    ),
    "classifier_metrics": (
        GRID_TABLES,
        "*",
        [
            *(
                (threshold, 2, 1, 1, 1, 0.667, 0.667, 0.6)
                for threshold in range(15, 50, 5)
            ),
            *(
                (threshold, 2, 0, 1, 2, 1.0, 0.667, 0.6)
                for threshold in range(50, 60, 5)
            ),
            *(
                (threshold, 1, 0, 2, 2, 1.0, 0.333, 0.6)
                for threshold in range(60, 75, 5)
            ),
            *(
                (threshold, 0, 0, 3, 2, 0.0, 0.0, 0.6)
                for threshold in range(75, 100, 5)
            ),
        ],
    ),
    "country_risk_rollup": (
        GRID_TABLES,
        "*",
        [
            ("all", None, None, 3, 30.0, 50, 0),
            ("country", "africa", "KEN", 2, 32.5, 50, 0),
            ("country", "unknown", "UNK", 1, 25.0, 25, 0),
            ("region", "africa", None, 2, 32.5, 50, 0),
            ("region", "unknown", None, 1, 25.0, 25, 0),
        ],
    ),
    "low_generation_spells": (
        GRID_TABLES,
        "*",
        [
            (1, date(2023, 7, 3), date(2023, 7, 4), 2, 1000.0, 2),
            (1, date(2023, 7, 6), date(2023, 7, 6), 1, 1999.0, 0),
        ],
    ),
    "feature_drift": (
        DRIFT_TABLES,
        "*",
        [
            *(
                (name, date(2024, 3, 1), 2, 0, 0, 0.0)
                for name in STABLE_FEATURES.split()
            ),
            ("temperature", date(2024, 3, 1), 2, 1, 1, 4 * math.log(3) / 7.5),
            ("voltage_variance", date(2024, 3, 1), 2, 0, 0, 0.0),
        ],
    ),
    "owid_select": (
        DOWNLOAD_TABLES,
        "country year gdp population",
        [("Kenya", 2020, 3.0, None)],
    ),
    "worldbank_normalize": (
        DOWNLOAD_TABLES,
        "*",
        [
            (
                1,
                at(Y20),
                "KEN",
                None,
                "africa",
                "access_pct",
                71.4,
                "pct",
                "worldbank",
                "ok",
            )
        ],
    ),
    "rte_normalize": (
        DOWNLOAD_TABLES,
        "*",
        [
            (
                1,
                at("2024-06-01"),
                "FR",
                "France",
                "europe",
                "demand_mw",
                None,
                "MW",
                "rte",
                "ok",
            )
        ],
    ),
    "eia_gas_prices": (
        DOWNLOAD_TABLES,
        "timestamp country_code region metric value unit",
        [(at(Y20), "GLOBAL", "global", "gas_price_henry_hub", 0.0, "USD_per_mmbtu")],
    ),
    "eia_oil_production": (
        DOWNLOAD_TABLES,
        "country_code country_name metric value",
        [
            ("GAB", "Gabon", "oil_production_kbd", 200.0),
            ("UNK", "Unknown", "oil_production_kbd", 9.0),
        ],
    ),
    "union_sources": (
        DOWNLOAD_TABLES,
        "source country_code",
        [("eia", "GAB"), ("eia", "GLOBAL"), ("eia", "UNK"), ("worldbank", "KEN")],
    ),
    "code_lookup": (
        DOWNLOAD_TABLES,
        "*",
        [
            ("eia", "GA", "GAB", "Gabon", 2),
            ("eia", "US", "UNK", "Unknown", 1),
            ("worldbank", "EG.ELC.ACCS.ZS", "access_pct", "pct", 3),
            ("worldbank", "SP.POP", None, None, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently for speed and yield their futures by job name."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        tables, columns, _ = EXAMPLES[name]
        return values(
            discover_jobs()[name](spark, write_tables(base_dir / name, **tables)),
            *columns.split(),
        )

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_example, name)
            for name in (i.callspec.params["name"] for i in module_items)
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_computed_result(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXAMPLES[name][2]
    ]
    assert results[name].result() == expected
