from datetime import date, datetime

import pytest

from tillhouse.periods import Period, cumulative_period, monthly_load_window, parse_day


@pytest.mark.parametrize(
    "given", ["20210102", "2021-01-02", date(2021, 1, 2), datetime(2021, 1, 2, 9)]
)
def test_parse_day_accepts_supported_formats(given):
    assert parse_day(given) == date(2021, 1, 2)


@pytest.mark.parametrize(
    "given",
    ["20210230", "2021-1-2", "20210102 ", "02.01.2021", "2021-W01-1", "00000101", ""],
)
def test_parse_day_rejects_invalid_input(given):
    with pytest.raises(ValueError):
        parse_day(given)


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Period.of("20210301", "20210228")


@pytest.mark.parametrize(
    ("run_date", "window", "period"),
    [
        (date(2021, 1, 1), "20201201_to_20210101", "20210101_to_20210131"),
        (date(2021, 12, 31), "20211101_to_20211231", "20210101_to_20211231"),
        (date(2024, 2, 1), "20240101_to_20240201", "20210101_to_20240229"),
    ],
)
def test_run_date_determines_load_window_and_report_period(run_date, window, period):
    assert monthly_load_window(run_date) == Period.from_label(window)
    assert cumulative_period(run_date).label == period


def test_months_cover_the_period():
    months = Period.of("20201231", "20210201").months()
    assert [month.end for month in months] == [
        date(2020, 12, 31),
        date(2021, 1, 31),
        date(2021, 2, 28),
    ]
