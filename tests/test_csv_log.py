"""Event logs staged as CSV files. The rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans.history import load_event_log

HEADER = "user_id,country_code,platform,first_ts,first_dt,event_ts,event_name,amount,asset,risk_level\n"
GOOD = '''u1,RU,ios,2025-06-09 12:00:00,2025-06-09,2025-06-09 12:00:01.000002,"a, ""b""\r\nc",0.1,""," low "\n'''


def test_text_times_and_nulls_come_back_exactly(spark, tmp_path):
    (tmp_path / "log.csv").write_bytes((HEADER + GOOD + GOOD.replace("0.1,\"\"", ",")).encode())
    first, second = load_event_log(spark, str(tmp_path)).orderBy("row_no").collect()
    assert first["event_ts"] == dt.datetime(2025, 6, 9, 12, 0, 1, 2)
    assert (first["event_name"], first["amount"], first["asset"], first["risk_level"]) == ('a, "b"\r\nc', 0.1, "", " low ")
    assert (second["amount"], second["asset"]) == (None, None)


@pytest.mark.parametrize("good, bad", [("12:00:01.000002", "25:00:01"), ("2025-06-09,", "2025-06-39,"), ("0.1", "0.1x")])
def test_a_malformed_value_stops_the_load(spark, tmp_path, good, bad):
    (tmp_path / "log.csv").write_bytes((HEADER + GOOD + GOOD.replace(good, bad)).encode())
    with pytest.raises(Exception, match="(?i)malformed|parse|FAILED_READ_FILE"):
        load_event_log(spark, str(tmp_path))
