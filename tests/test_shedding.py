"""Load shedding on a few synthetic readings, checked against hand-computed values."""

import math
from datetime import date

import pytest

from gridlens.operators import shedding
from gridlens.plans import telemetry
from tests.support import assert_matches_reference_sql, at, make_input_df, values

# Grid ID, timestamp, generation and load, in arrival order.
READINGS = [
    (1, "2024-01-31 12:00", 0, 999),
    (1, "2024-01-31 12:00", 60, 100),
    (1, "2024-01-31 20:00", math.nan, 100),
    (1, "2024-02-01 06:00", 200, 100),
    (2, "2024-02-01 05:00", 0, 10),
    (2, "2024-02-01 06:00", 5, 50),
    (2, "2024-02-01 07:00", 0, 999),
    (2, "2024-02-01 07:00", -1, 999),
    (3, "2024-03-31 00:00", 0, 0),
]


def test_readings_are_forward_filled_and_split_across_months(spark):
    rows = [
        {
            "grid_id": grid_id,
            "read_at": at(timestamp),
            "generation_mw": generation,
            "load_mw": load,
        }
        for grid_id, timestamp, generation, load in READINGS
    ]
    grids_df = make_input_df(spark, "grids", [{"country_code": "NGA"}] * 2)
    assert values(
        shedding.compute_unserved_energy(
            make_input_df(spark, "grid_telemetry", rows), grids_df
        )
    ) == [
        ("NGA", date(2024, 1, 1), 1, 12, 12, 1200, 480, 40, 40),
        (
            "NGA",
            date(2024, 2, 1),
            2,
            55,
            31,
            4210,
            1330,
            pytest.approx(133_000 / 4210),
            50,
        ),
        ("UNK", date(2024, 3, 1), 1, 24, 0, 0, 0, None, 0),
    ]


@pytest.mark.parametrize("slot_days", [1, 1000])
def test_result_is_independent_of_slot_length(
    spark, awkward_dir, monkeypatch, slot_days
):
    monkeypatch.setattr(shedding, "SLOT_SECONDS", slot_days * 86_400)
    job = telemetry.unserved_energy
    assert_matches_reference_sql(job(spark, awkward_dir), job, awkward_dir)
