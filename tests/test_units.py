"""Golden and property checks of the column expressions and operators on
small hand-written rows (all addresses and times here are made up)."""

from __future__ import annotations

import datetime as dt
import random

from footfall.functions import hour_start, parse_wallclock, ten_minute_label, whole_minutes
from footfall.operators import loyalty, occupancy, traffic
from footfall.operators.ingest import parse_sightings, quarantine_sightings
from footfall.operators.visits import consolidate
from footfall.sources.tables import SIGHTINGS, VISITS

T = dt.datetime
D = dt.date
RECEIVED = T(2024, 2, 15, 1, 0, 0)


def raw_rows(spark, rows):
    full = [(s, m, a, b, p, path, RECEIVED) for s, m, a, b, p, path in rows]
    return spark.createDataFrame(full, SIGHTINGS)


def test_parse_wallclock_accepts_only_real_padded_times(spark):
    texts = [
        (" 2024-02-14 10:00:00", T(2024, 2, 14, 10, 0, 0)),
        ("\t2024-02-14 10:00:00\r", T(2024, 2, 14, 10, 0, 0)),
        ("  2024-02-14 10:00:00 \n", T(2024, 2, 14, 10, 0, 0)),
        ("2024-02-30 10:00:00", None),
        ("2024-02-14 25:00:00", None),
        ("2024-02-14T10:00:00", None),
        ("2024-02-14", None),
        ("not a time", None),
        ("NULL", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_wallclock("t")).collect()]
    assert got == [want for _, want in texts]


def test_whole_minutes_truncates_toward_zero(spark):
    pairs = [
        (T(2024, 1, 1, 10, 0, 50), T(2024, 1, 1, 10, 1, 10), 0),
        (T(2024, 1, 1, 10, 0, 0), T(2024, 1, 1, 10, 59, 59), 59),
        (T(2024, 1, 1, 10, 1, 10), T(2024, 1, 1, 10, 0, 0), -1),
        (T(2024, 1, 1, 10, 0, 0), T(2024, 1, 1, 10, 0, 0), 0),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(whole_minutes("a", "b")).collect()]
    assert got == [m for _, _, m in pairs]


def test_clock_buckets_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        df = spark.createDataFrame([(T(2020, 3, 8, 2, 20, 0),)], "t timestamp_ntz")
        row = df.select(hour_start("t").alias("h"), ten_minute_label("t").alias("s")).first()
        assert row.h == T(2020, 3, 8, 2, 0, 0)
        assert row.s == "02:20"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_consolidation_rules(spark):
    rows = [
        # Two sightings of one device merge; a gap never splits the visit.
        ("s1", "aa", " 2024-02-14 09:00:00", " 2024-02-14 09:10:00", -60, "raw/s1/a.csv"),
        ("s1", "aa", " 2024-02-14 18:00:00", " 2024-02-14 18:05:00", -70, "raw/s1/a.csv"),
        # Upper case is another device; a repeat changes nothing.
        ("s1", "AA", " 2024-02-14 10:00:00", " 2024-02-14 10:01:00", None, "raw/s1/a.csv"),
        ("s1", "AA", " 2024-02-14 10:00:00", " 2024-02-14 10:01:00", None, "raw/s1/a.csv"),
        # Crossing midnight counts for no day.
        ("s1", "bb", " 2024-02-14 23:50:00", " 2024-02-15 00:10:00", -50, "raw/s1/a.csv"),
        # Null address is one group.
        ("s1", None, " 2024-02-14 11:00:00", " 2024-02-14 11:30:00", -40, "raw/s1/a.csv"),
        ("s1", None, " 2024-02-14 12:00:00", " 2024-02-14 12:30:00", -45, "raw/s1/a.csv"),
        # Side-car rows and bad times never reach visits.
        ("s1", "cc", " 2024-02-14 12:00:00", " 2024-02-14 12:30:00", -45, "raw/s1/a.csv.metadata"),
        ("s1", "dd", "2024-02-30 12:00:00", " 2024-02-14 12:30:00", -45, "raw/s1/a.csv"),
    ]
    raw = raw_rows(spark, rows)
    got = {(r.mac, r.dt): r for r in consolidate(parse_sightings(raw)).collect()}
    assert set(got) == {("aa", D(2024, 2, 14)), ("AA", D(2024, 2, 14)), (None, D(2024, 2, 14))}
    aa = got[("aa", D(2024, 2, 14))]
    assert (aa.first_seen, aa.last_seen, aa.power) == (T(2024, 2, 14, 9), T(2024, 2, 14, 18, 5), -70)
    assert got[("AA", D(2024, 2, 14))].power is None
    assert got[(None, D(2024, 2, 14))].power == -45
    bad = quarantine_sightings(raw).collect()
    assert [(r.mac, r.reason) for r in bad] == [("dd", "first_seen")]


def _visits(spark, rows):
    return spark.createDataFrame(
        [(s, d.date(), m, d, e, None) for s, m, d, e in rows], VISITS
    )


def test_peak_occupancy_counts_touching_visits(spark):
    v = _visits(
        spark,
        [
            ("s", "a", T(2024, 1, 1, 10, 0, 0), T(2024, 1, 1, 10, 5, 0)),
            ("s", "b", T(2024, 1, 1, 10, 5, 0), T(2024, 1, 1, 10, 9, 0)),
            ("s", "c", T(2024, 1, 1, 10, 5, 1), T(2024, 1, 1, 10, 6, 0)),
            ("s", "d", T(2024, 1, 1, 11, 0, 0), T(2024, 1, 1, 10, 0, 0)),
        ],
    )
    row = occupancy.peak_occupancy(v).first()
    assert (row.peak, row.peak_at) == (2, T(2024, 1, 1, 10, 5, 0))


def test_quarter_hours_and_reach_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        day = D(2024, 1, 1) + dt.timedelta(days=rnd.randrange(40))
        start = T(day.year, day.month, day.day, rnd.randrange(24), rnd.randrange(60), rnd.randrange(60))
        end = min(start + dt.timedelta(minutes=rnd.randrange(-5, 90)), T(day.year, day.month, day.day, 23, 59, 59))
        rows.append((f"s{rnd.randrange(3)}", f"m{rnd.randrange(25)}", start, end))
    # One visit per store, day and device, as in a visit table.
    unique = {}
    for s, m, a, b in rows:
        unique.setdefault((s, a.date(), m), (s, m, a, b))
    v = _visits(spark, list(unique.values()))

    slots = {}
    for s, m, a, b in unique.values():
        if b < a:
            continue
        t = a.replace(minute=a.minute - a.minute % 15, second=0)
        while t <= b:
            slots.setdefault((s, t), set()).add(m)
            t += dt.timedelta(minutes=15)
    got = {(r.store_id, r.slot): r.devices for r in occupancy.occupancy_by_slot(v, 15).collect()}
    assert got == {k: len(x) for k, x in slots.items()}

    days = {(s, a.date()) for s, m, a, b in unique.values()}
    want = {}
    for s, d in days:
        lo = d - dt.timedelta(days=6)
        want[(s, d)] = len({m for (s2, d2, m) in unique if s2 == s and lo <= d2 <= d})
    got = {(r.store_id, r.dt): r.devices for r in loyalty.rolling_unique(v, 7).collect()}
    assert got == want


def test_sessions_follow_the_gap_rule_across_midnight(spark):
    def s(a, b, p=-50):
        return ("s", "x", a, b, p, "f", RECEIVED)

    rows = [
        s(T(2024, 1, 1, 23, 40), T(2024, 1, 1, 23, 55)),
        s(T(2024, 1, 2, 0, 20), T(2024, 1, 2, 0, 30)),  # 25 minutes later: same session
        s(T(2024, 1, 2, 0, 20), T(2024, 1, 2, 0, 30)),  # repeat
        s(T(2024, 1, 2, 1, 1), T(2024, 1, 2, 1, 2)),  # 31 minutes later: new session
        s(T(2024, 1, 2, 5, 0), T(2024, 1, 2, 3, 0)),  # reversed: left out
    ]
    schema = "store_id string, mac string, first_seen timestamp_ntz, last_seen timestamp_ntz, power int, src_path string, received_at timestamp_ntz"
    got = occupancy.sessionize(spark.createDataFrame(rows, schema), 30).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.sightings) for r in got] == [
        (T(2024, 1, 1, 23, 40), T(2024, 1, 2, 0, 30), 2),
        (T(2024, 1, 2, 1, 1), T(2024, 1, 2, 1, 2), 1),
    ]


def test_busiest_hour_takes_the_earliest_tie(spark):
    v = _visits(
        spark,
        [
            ("s", "a", T(2024, 1, 1, 9, 10), T(2024, 1, 1, 9, 20)),
            ("s", "b", T(2024, 1, 1, 8, 10), T(2024, 1, 1, 8, 20)),
            ("s", None, T(2024, 1, 1, 9, 30), T(2024, 1, 1, 9, 40)),
            ("s", "c", T(2024, 1, 1, 8, 50), T(2024, 1, 1, 9, 40)),
        ],
    )
    row = traffic.busiest_hour(v).first()
    assert (row.hour, row.visits) == (T(2024, 1, 1, 8, 0), 2)
    assert traffic.daily_metrics(v).first().unique_devices == 3


def test_long_store_lists_filter_like_short_ones(spark):
    from footfall.operators.metrics import only_stores

    v = _visits(
        spark,
        [(f"s{i}", "m", T(2024, 1, 1, 10), T(2024, 1, 1, 11)) for i in range(5)],
    )
    short = ["s1", "s3"]
    long = short + [f"x{i}" for i in range(1001)]
    got_short = sorted(r.store_id for r in only_stores(v, short).collect())
    got_long = sorted(r.store_id for r in only_stores(v, long).collect())
    assert got_short == got_long == ["s1", "s3"]


def test_raw_scanner_files_keep_padding_and_skip_side_cars(spark):
    # Made-up scanner upload folders: raw/<store>/<date>/scan_<hhmm>_<batch>.csv and a side-car.
    import os
    import tempfile

    from footfall.sources.tables import read_raw_scans

    base = tempfile.mkdtemp(prefix="raw-")
    folder = os.path.join(base, "raw", "s1", "2024-02-14")
    os.makedirs(folder)
    with open(os.path.join(folder, "scan_1015_7.csv"), "w") as f:
        f.write("mac,first_seen,last_seen,power\n")
        f.write("aa, 2024-02-14 10:00:00,\t2024-02-14 10:05:00,-60\n")
        f.write("bb,2024-02-14 10:01:00,2024-02-14 10:02:00,\n")
    with open(os.path.join(folder, "scan_1015_7.csv.metadata"), "w") as f:
        f.write("mac,first_seen,last_seen,power\n")
        f.write("zz,2024-02-14 10:00:00,2024-02-14 10:05:00,-1\n")
    rows = read_raw_scans(spark, os.path.join(base, "raw")).orderBy("mac").collect()
    assert [r.mac for r in rows] == ["aa", "bb"]
    assert rows[0].first_seen == " 2024-02-14 10:00:00" and rows[0].last_seen == "\t2024-02-14 10:05:00"
    assert rows[1].power is None
    assert {r.store_id for r in rows} == {"s1"}
    assert rows[0].src_path == "raw/s1/2024-02-14/scan_1015_7.csv"
    assert rows[0].received_at is not None
    parsed = parse_sightings(read_raw_scans(spark, os.path.join(base, "raw")))
    assert parsed.count() == 2


def test_a_campaign_date_ends_where_it_should(spark):
    from footfall.operators.campaigns import DATE_SHAPE

    dates = spark.createDataFrame([("2024-02-14",), ("2024-02-14\n",), (" 2024-02-14",)], "d string")
    assert [r[0] for r in dates.select(dates.d.rlike(DATE_SHAPE)).collect()] == [True, False, False]
