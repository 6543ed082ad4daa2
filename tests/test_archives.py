"""ZIP deliveries made up for the test: resent, damaged, without the export, columns in another order."""

import datetime as dt
import io
import zipfile

from barline.sources.archives import MEMBER, archive_report, archived_export


def packed(text, member=MEMBER):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("readme.txt", "weekly export")
        archive.writestr(member, text)
    return out.getvalue()


def test_last_readable_delivery_counts(spark):
    first = packed('feed_id,datetime,btc_usdt_1h_close,funding_rate\n1,"2024-01-01 00:00:00",5.5,""\n')
    second = packed('datetime,feed_id,funding_rate,btc_usdt_1h_close\n"2024-01-01 00:00:00",1,"<1",\n"2024-01-01 01:00:00",1,,6\n')
    at = lambda d: dt.datetime(2024, 1, d)
    rows = [
        (1, "a", at(1), first), (2, "a", at(3), second), (3, "a", at(4), second[:60]), (4, "b", at(1), None),
        (5, "b", at(2), packed("x", MEMBER.upper())), (6, "c", at(2), first), (7, "c", at(2), first),
    ]
    archives = spark.createDataFrame(rows, "archive_id long, name string, received_at timestamp, content binary")
    report = archive_report(archives)
    states = {r.archive_id: (r.state, r.used) for r in report.collect()}
    assert states == {
        1: ("read", False), 2: ("read", True), 3: ("damaged", False), 4: ("damaged", False),
        5: ("missing", False), 6: ("read", False), 7: ("read", True),
    }
    found = archived_export(archives, report).select("feed_id", "datetime", "btc_usdt_1h_close", "funding_rate", "btc_usdt_1h_open")
    hours = ["2024-01-01 00:00:00", "2024-01-01 01:00:00"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(1, hours[0], None, "<1", None), (1, hours[1], 6.0, None, None), (1, hours[0], 5.5, "", None)], key=repr
    )
