import random

from builders import BASE_HOUR, at_hour, at_ms, tx_rows

from tillstream.operators import registers as reg
from tillstream.plans import registers as plans

T0 = 1_778_000_000_000  # a few days into May 2026, in milliseconds


def _scans(spark, entries):
    """entries: (store, register, ms offset from T0)."""
    return tx_rows(spark, [{"store_number": s, "register": r, "order_time": at_ms(T0 + t)} for s, r, t in entries])


def _status(spark, offsets, register="7"):
    rows = plans.register_status(_scans(spark, [("1", register, t) for t in offsets])).collect()
    assert len(rows) == 1
    return [(int(x.time.timestamp() * 1000) - T0, x.active) for x in rows[0].state]


def test_one_scan_or_ten_minutes_apart_gives_empty_list(spark):
    assert _status(spark, [0]) == []
    assert _status(spark, [0, 600_000]) == []


def test_gap_of_more_than_ten_minutes(spark):
    assert _status(spark, [0, 600_001]) == [(0, False), (600_001, True)]


def test_lone_scan_between_two_gaps_is_active_then_inactive(spark):
    assert _status(spark, [0, 1_200_000, 2_400_000]) == [
        (0, False), (1_200_000, True), (1_200_000, False), (2_400_000, True)]


def test_late_scan_erases_a_gap(spark):
    assert _status(spark, [0, 1_000_000]) == [(0, False), (1_000_000, True)]
    assert _status(spark, [0, 1_000_000, 500_000]) == []


def test_repeated_times_give_no_gap_and_count_in_activity(spark):
    tx = _scans(spark, [("1", "7", 0), ("1", "7", 0), ("1", "7", 5_000)])
    assert plans.register_idle_gaps(tx).count() == 0
    activity = reg.scan_lists(tx).collect()
    assert [int(t.timestamp() * 1000) - T0 for t in activity[0].scan_times] == [0, 0, 5_000]


def _brute_force(entries):
    by_register = {}
    for s, r, t in entries:
        by_register.setdefault((s, r), []).append(t)
    gaps, sessions = set(), set()
    for key, times in by_register.items():
        times.sort()
        start, count = times[0], 1
        for prev, cur in zip(times, times[1:]):
            if cur - prev > 600_000:
                gaps.add((*key, prev, cur, cur - prev))
                sessions.add((*key, start, prev, count))
                start, count = cur, 1
            else:
                count += 1
        sessions.add((*key, start, times[-1], count))
    return gaps, sessions


def test_gaps_and_sessions_match_brute_force_across_slots(spark):
    # Made-up scans: a hot register with long quiet spells, several small ones, and null keys.
    rnd = random.Random(7)
    entries = []
    t = 0
    for _ in range(3000):
        t += rnd.choice([0, 1_000, 30_000, 599_999, 600_000, 600_001, 3_600_000, 9_000_000])
        entries.append(("1", "hot", t))
    for key in [("1", "2"), ("2", "1"), (None, "1"), ("3", None)]:
        for _ in range(60):
            entries.append((*key, rnd.randrange(0, 40 * 3_600_000)))
    tx = _scans(spark, entries)
    expected_gaps, expected_sessions = _brute_force(entries)

    def ms(x):
        return int(x.timestamp() * 1000) - T0

    got_gaps = {(r.store_number, r.register, ms(r.idle_from), ms(r.idle_to), r.idle_ms)
                for r in plans.register_idle_gaps(tx).collect()}
    assert got_gaps == expected_gaps
    got_sessions = {(r.store_number, r.register, ms(r.session_start), ms(r.session_end), r.scans)
                    for r in plans.register_sessions(tx).collect()}
    assert got_sessions == expected_sessions
    per_register = {}
    for s, r, *_ in expected_sessions:
        per_register[(s, r)] = per_register.get((s, r), 0) + 1
    for (s, r), n in per_register.items():
        assert n == 1 + sum(1 for g in expected_gaps if g[:2] == (s, r))


def test_transitions_flatten_status_lists(spark):
    tx = _scans(spark, [("1", "7", t) for t in (0, 1_200_000, 2_400_000, 2_500_000, 4_000_000)])
    status = plans.register_status(tx).collect()[0].state
    flat = reg.transitions(plans.register_idle_gaps(tx)).orderBy("seq").collect()
    assert [(x.time, x.active) for x in status] == [(r.time, r.active) for r in flat]
    assert [r.seq for r in flat] == list(range(len(flat)))
    assert [x.active for x in status] == [False, True] * (len(status) // 2)


def test_status_json_round_trips(spark):
    tx = _scans(spark, [("1", "7", 0), ("1", "7", 700_000), (None, "8", 5)])
    report = plans.register_status(tx)
    values = plans.register_status_json(report)
    lines = sorted(r.value for r in values.collect())
    assert any('"store":null' in line and '"state":[]' in line for line in lines)
    back = plans.read_register_status_json(values)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_idle_summary_and_percentiles(spark):
    tx = _scans(spark, [("1", "7", t) for t in (0, 700_000, 2_000_000)] + [("1", "8", 0), ("2", "9", 0)])
    summary = {r.register: r for r in plans.register_idle_summary(tx).collect()}
    assert (summary["7"].gaps, summary["7"].idle_ms, summary["7"].longest_idle_ms) == (2, 2_000_000, 1_300_000)
    assert (summary["8"].gaps, summary["8"].idle_ms, summary["8"].longest_idle_ms) == (0, 0, None)
    pct = {r.store_number: r for r in plans.store_idle_gap_percentiles(tx).collect()}
    assert set(pct) == {"1"}
    assert (pct["1"].gaps, pct["1"].p50_ms, pct["1"].p99_ms) == (2, 700_000, 1_300_000)


def test_line_items_are_scanned_once(spark, data_root):
    for run in (plans.run_register_status, plans.run_register_sessions, plans.run_register_idle_summary):
        plan = run(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1


def test_peak_registers_equal_brute_force(spark):
    draw = random.Random(12)
    minutes = {(store, register): sorted(draw.sample(range(0, 400), draw.choice([1, 8, 60])))
               for store in ("1", "2", None) for register in ("1", "2", "3", None)}
    minutes["1", "edge"] = [50, 60, 70, 120, 180]  # a session that ends where an hour starts, and lone scans at full hours
    minutes["1", "touch"] = [70, 75]  # starts at the instant at which another session ends
    tx = tx_rows(spark, [{"order_time": at_hour(BASE_HOUR, m), "store_number": store, "register": register}
                         for (store, register), scans in minutes.items() for m in scans])
    sessions = []
    for (store, _), scans in minutes.items():
        starts = [m for i, m in enumerate(scans) if not i or m - scans[i - 1] > 10]
        ends = [m for i, m in enumerate(scans) if i == len(scans) - 1 or scans[i + 1] - m > 10]
        sessions += [(store, a, b) for a, b in zip(starts, ends, strict=True)]
    expected = {}
    for store in {s for s, _, _ in sessions}:
        for minute in range(420):
            active = sum(s == store and a <= minute <= b for s, a, b in sessions)
            if active > expected.get((store, minute // 60), (0, 0))[0]:
                expected[store, minute // 60] = (active, minute)
    got = {(r.store_number, r.epoch_hour - BASE_HOUR): (r.peak_registers, (r.peak_time.timestamp() - BASE_HOUR * 3600) / 60)
           for r in reg.peak_active(reg.sessions(reg.scan_slots(tx))).collect()}
    assert got == expected
