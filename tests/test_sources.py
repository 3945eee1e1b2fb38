"""Parsing of delimited log lines and web-server lines, on lines built here,
including broken ones."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlens.plans import ingest
from eventlens.sources.access_log import accepted_access_records, parse_access_log, rejected_access_lines
from eventlens.sources.delimited import RejectedLine


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "seq long, line string")


def test_behavior_lines_typed_and_rejected(spark):
    lines = ["1,2,3,pv,1759622400", "4,5,6,pv ,1759622401", "x,2,3,pv,1", "1,2,3,pv", "1,2,3,buy,1.5",
             "7,8,9,,1759622402,extra", "", "4,5,,pv,1759622401"]
    parsed = ingest.parse_lines(_lines(spark, lines), ingest.BEHAVIOR_FIELDS).orderBy("seq").collect()
    assert [r.reason for r in parsed] == [None, None, "bad_user_id", "too_few_fields", "bad_epoch_s", None,
                                          "too_few_fields", "bad_category_id"]
    ok = {r.seq: r for r in ingest.ingest_behavior_lines(_lines(spark, lines)).collect()}
    assert sorted(ok) == [0, 1, 5]
    assert ok[1].behavior == "pv " and ok[5].behavior == ""
    assert ok[0].ts == dt.datetime(2025, 10, 5, 0, 0)


def test_strict_ingest_fails_on_a_bad_line(spark):
    with pytest.raises(RejectedLine):
        ingest.ingest_login_lines(_lines(spark, ["1,10.0.0.1,fail,5", "oops"]), strict=True).collect()


def test_order_lines_keep_missing_tx_as_null(spark):
    rows = ingest.ingest_order_lines(_lines(spark, ["9,create,,100", "9,pay,tx-1,160"])).orderBy("seq").collect()
    assert [(r.order_id, r.event_type, r.tx_id, r.epoch_s) for r in rows] == [(9, "create", None, 100),
                                                                                (9, "pay", "tx-1", 160)]


def test_sensor_lines_keep_leading_zeros(spark):
    rows = ingest.ingest_sensor_lines(_lines(spark, ["sensor_0000042,10,7.25", "sensor_0000001,11,"])).collect()
    got = {r.id: r.level for r in rows}
    assert got == {"sensor_0000042": 7.25}


def test_access_log_years_and_quarantine(spark):
    lines = [
        "192.0.2.1 - - 05/10/2026:00:00:01 +0000 GET /api/v2/feed 200 12",
        "192.0.2.2 alice - 05/10/26:00:00:02 +0000 GET /a 404 0",
        "192.0.2.3 - - 05/10/2026:00:00:03 +0000 GET",
        "#192.0.2.4 - - 99/99/2026:00:00:03 +0000 GET /b 200 1",
        "",
    ]
    parsed = parse_access_log(_lines(spark, lines))
    ok = {r.seq: r for r in accepted_access_records(parsed).collect()}
    assert sorted(ok) == [0, 1]
    assert ok[1].ts == dt.datetime(2026, 10, 5, 0, 0, 2) and ok[1].user == "alice" and ok[1].url == "/a"
    bad = {r.seq: r.reason for r in rejected_access_lines(parsed).collect()}
    assert bad == {2: "too_few_fields", 3: "bad_time", 4: "too_few_fields"}
