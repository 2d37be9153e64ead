from contextlib import nullcontext
from datetime import datetime

import pytest

from tests.made_up import make_dataframe
from tillhouse.plans import audit_log
from tillhouse.plans.audit_log import REJECTED_CALLS, AuditLog
from tillhouse.schemas import LOG_CALLS

NOON = datetime(2021, 1, 15, 12)


def test_entries_are_normalised_with_sequential_ids_across_appends(spark, warehouse):
    calls = [
        (9, NOON, "Info", "", None, "u"),
        (2, NOON, "INFO ", "x", "J", "u"),
        (5, NOON, "error", None, "ЖЖ", "u"),
    ]
    AuditLog(warehouse).write("error", "Load", None, "it's\n'quoted'")
    assert AuditLog(warehouse).append_calls(
        make_dataframe(spark, LOG_CALLS, calls)
    ) == (2, 1)
    assert AuditLog(warehouse).append_calls(make_dataframe(spark, LOG_CALLS, [])) == (
        0,
        0,
    )
    AuditLog(warehouse).write("info", None, None)

    assert sorted(
        AuditLog(warehouse).read().drop("log_timestamp", "log_user").collect()
    ) == [
        (1, "ERROR", "empty", "load", True),
        (2, "ERROR", "it's\n'quoted'", "load", True),
        (3, "ERROR", "empty", "жж", True),
        (4, "INFO", "", None, False),
        (5, "INFO", "empty", None, False),
    ]
    assert warehouse.read(REJECTED_CALLS).collect() == [calls[1]]


@pytest.mark.parametrize("log_type", ["warn", "INFO ", "", None])
def test_rejects_invalid_log_type(warehouse, log_type):
    with pytest.raises(ValueError, match="log type"):
        AuditLog(warehouse).write(log_type, "job", "message")


def test_failed_job_is_logged_with_failed_status(warehouse):
    log = AuditLog(warehouse)
    assert log.logged("job", lambda: 7) == 7
    with pytest.raises(ZeroDivisionError):
        log.logged("job", lambda: 1 // 0)
    runs = sorted(log.runs().collect())
    assert [(run.status, run.rows_inserted) for run in runs] == [
        ("finished", 7),
        ("failed", None),
    ]


def test_concurrent_writers_get_unique_log_ids(warehouse, monkeypatch):
    log = AuditLog(warehouse)
    original_touch = audit_log.touch

    def touch_after_concurrent_write(*args) -> None:
        monkeypatch.setattr(audit_log, "touch", original_touch)
        AuditLog(warehouse).write("info", "other", "one", "two")
        original_touch(*args)

    monkeypatch.setattr(audit_log, "_numbering", nullcontext())
    monkeypatch.setattr(audit_log, "touch", touch_after_concurrent_write)
    log.write("info", "own", "three")
    assert sorted(log.read().select("log_id", "log_msg").collect()) == [
        (1, "one"),
        (2, "two"),
        (3, "three"),
    ]
