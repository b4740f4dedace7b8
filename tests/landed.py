"""A small landed history over three ingest dates.  All rows are made up for the test.

It holds late rows, re-sends that win and lose, an invalid newer copy, exact
copies of a whole batch, NULL and unreadable fields, and an empty vehicle id.
"""

import datetime as dt


def _r(rid, veh, ts, lat, lon, speed, line, ingest):
    t = dt.datetime.fromisoformat(ingest)
    return (rid, veh, ts, lat, lon, speed, "90", line, None if line is None else f"Line {line}",
            t, t.date())


DAY1 = "2025-05-01 06:00:00"
DAY2 = "2025-05-02 06:00:00"
DAY3 = "2025-05-03 06:00:00"

ROWS = [
    _r(1, "A", "2025-05-01 05:00:00", "-19.91", "-43.93", "20", "L1", DAY1),
    _r(2, "A", "2025-05-01 05:01:00", "-19.912", "-43.931", "0", "L1", DAY1),
    _r(3, "A", "2025-05-01 05:02:00", "-19.912", "-43.931", "0", "L1", DAY1),
    _r(4, "B", "2025-05-01 05:00:00", "-19.95", "-44.00", " 35.5 ", "L2", DAY1),
    _r(5, "B", "2025-05-01 05:30:00", "-19.96", "-44.01", "101", "L2", DAY1),
    _r(6, "", "2025-05-01 05:10:00", "-19.80", "-43.90", "12", None, DAY1),
    _r(7, "C", "2025-05-01T05:00:00", "-19.80", "-43.90", "12", "L3", DAY1),
    _r(8, "C", "2025-05-01 05:20:00", "-21.00", "-43.90", "12", "L3", DAY1),
    _r(9, "A", "2025-05-01 05:00:00", "-19.91", "-43.93", "25", "L1", DAY2),
    _r(10, "A", "2025-05-02 07:00:00", "-19.91", "-43.93", "30", "L1", DAY2),
    _r(11, "B", "2025-05-01 05:00:00", "-19.95", "-44.00", "150", "L2", DAY2),
    _r(12, "D", "2025-05-02 08:00:00", "-19,90", "-43.90", "10", "L4", DAY2),
    _r(13, "D", "2025-05-02 08:05:00", "-19.90", "-43.90", None, "L4", DAY2),
    _r(14, "A", "2025-05-01 05:02:00", "-19.912", "-43.931", "1", "L9", DAY3),
    _r(15, "E", "2025-05-02 23:59:59", "-19.75", "-43.85", "NaN", "L5", DAY3),
    _r(16, "E", "2025-05-03 00:00:00", "-20.05", "-44.05", "-1", "L5", DAY3),
    _r(16, "E", "2025-05-03 00:00:00", "-20.05", "-44.05", "-1", "L5", DAY3),
    _r(17, "F", "2025-05-03 01:00:00", "-19.85", "-43.95", "40", "L6", DAY3),
    _r(17, "F", "2025-05-03 01:00:00", "-19.85", "-43.95", "40", "L6", DAY3),
]
