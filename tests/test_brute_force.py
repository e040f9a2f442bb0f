"""Reports against plain walks over the rows of small tables, NULLs and repeated rows included."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import NormalDist

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from partnerlens.operators.lifecycle import order_state_conflicts
from partnerlens.plans import reports
from partnerlens.sources import SCHEMAS
from tests.conftest import data_dir

FIRST, LAST = dt.date(2014, 1, 1), dt.date(2020, 11, 1)


def month(day):
    return dt.date(day.year, day.month, 1) if day else None


def later(day, months):
    n = day.year * 12 + day.month - 1 + months
    return dt.date(n // 12, n % 12 + 1, 1)


def age(day, start):
    return (day.year - start.year) * 12 + day.month - start.month + 1


MONTHS = [later(FIRST, i) for i in range(age(LAST, FIRST))]


class Programme:
    """The tables of one folder as lists of dictionaries."""

    def __init__(self, folder):
        self.folder = folder
        read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        self.actions, self.log, self.loads = read("actions"), read("action_log"), read("action_loads")
        self.affiliates = read("affiliate_infos")
        external = {a["affiliate_id"]: a for a in self.affiliates if a["internal"] == 0}
        parents = {u["id"]: u["parent_id"] for u in read("users")}
        self.dim = {a["marker"]: (external.get(parents[i], {}).get("marker"), a["created_at"])
                    for i, a in external.items() if i in parents}
        self.external = {a["marker"] for a in external.values()}

    def child(self, marker):
        return int(self.dim[marker][0] is not None)

    def bookings(self, states=("paid",)):
        return [a for a in self.actions if a["type"] == "action" and a["action_type"] == "booking"
                and a["action_state"] in states and a["booked_at"] >= dt.datetime(2014, 1, 1)]


def usd(row, column="action_profit"):
    """Exact, or None without a rate."""
    return None if row["rate_usd"] is None else Decimal(row[column] or 0) * row["rate_usd"] / 100


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request):
    return Programme(data_dir(request.param))


def same(got, expected, keys):
    """Compare rows by their first columns; doubles may differ in the last digits."""
    got = {tuple(r[:keys]): r[keys:] for r in map(tuple, got.collect())}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        for a, b in zip(got[key], values, strict=True):
            if isinstance(a, float):
                assert math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12), (key, got[key], values)
            else:
                assert a == b, (key, got[key], values)


def earnings(world, rows):
    """(campaign, month) -> the columns of the monthly earnings report."""
    groups = defaultdict(list)
    for a in rows:
        if a["campaign_id"] and a["marker"] in world.dim:
            groups[a["campaign_id"], month(a["booked_at"])].append(a)
    out = {}
    for key, own in groups.items():
        kinds = [[a for a in own if world.child(a["marker"]) == flag] for flag in (1, 0)] + [own]
        affs = [len({a["marker"] for a in k}) for k in kinds]
        parents = len({world.dim[a["marker"]][0] for a in own} - {None})
        units = [len({a["internal_id"] for a in k}) for k in kinds]
        money = [sum((usd(a, c) or 0 for a in k), Decimal(0)) for c in ("action_profit", "affiliate_commission")
                 for k in kinds]
        out[key] = (*affs, parents, *units, *money)
    return out


def test_monthly_earnings(spark, world):
    same(reports.monthly_earnings(spark, world.folder), earnings(world, world.bookings()), 2)


def test_monthly_earnings_after_every_load(spark, world):
    units = {a["internal_id"]: a for a in world.bookings()}
    loads = defaultdict(list)
    for load in world.loads:
        if load["internal_id"] in units:
            loads[load["loaded_at"]].append(units[load["internal_id"]])
    expected, so_far = {}, []
    for at in sorted(loads):
        so_far += loads[at]
        touched = earnings(world, loads[at])
        pairs = {k for k in touched}
        now = earnings(world, [a for a in so_far if (a["campaign_id"], month(a["booked_at"])) in pairs])
        expected |= {(at, *k): now[k] for k in touched}
    same(reports.monthly_earnings_refresh_batches(spark, world.folder), expected, 3)


def test_affiliate_growth(spark, world):
    segments = [lambda c: c not in (None, 0, 100, 101), lambda c: c in (100, 101), lambda c: c not in (None, 0)]
    active = [defaultdict(set) for _ in segments]
    for a in world.bookings():
        for known, segment in zip(active, segments):
            if a["marker"] in world.dim and segment(a["campaign_id"]):
                known[month(a["booked_at"])].add(a["marker"])

    def kinds(markers, m):
        since = lambda a: month(world.dim[a][1])
        return tuple(sum(1 for a in markers if since(a) and world.child(a) == flag and when(since(a)))
                     for when in (lambda s: s == m, lambda s: s < m) for flag in (1, 0))

    expected = {(m,): kinds(world.dim, m) + sum(
        (kinds(known[m], m) if m in known else (None,) * 4 for known in active), ()) for m in MONTHS}
    same(reports.affiliate_growth(spark, world.folder), expected, 1)


def cohort_months(world):
    """(marker, month) -> (booked units, revenue) of affiliates registered since 2014."""
    out = defaultdict(lambda: (set(), Decimal(0)))
    for a in world.bookings(("paid", "processing")):
        units, revenue = out[a["marker"], month(a["booked_at"])]
        out[a["marker"], month(a["booked_at"])] = units | {a["internal_id"]}, revenue + (usd(a) or 0)
    since = {m: month(c) for m, (_, c) in world.dim.items() if c and c >= dt.datetime(2014, 1, 1)}
    return since, {(a, m): v for (a, m), v in out.items() if a in since and since[a] <= m <= LAST}


def test_cohort_ltv(spark, world):
    since, activity = cohort_months(world)
    sizes = Counter((s, world.child(a)) for a, s in since.items())
    expected = {(s, age(m, s), flag): [n, 0, 0, Decimal(0)] for (s, flag), n in sizes.items() for m in MONTHS if m >= s}
    for (a, m), (units, revenue) in activity.items():
        row = expected[since[a], age(m, since[a]), world.child(a)]
        row[1], row[2], row[3] = row[1] + 1, row[2] + len(units), row[3] + revenue
    same(reports.cohort_ltv(spark, world.folder), expected, 3)
    running, cumulative = defaultdict(lambda: [0, Decimal(0)]), {}
    for s, n, flag in sorted(expected):
        markers, _, units, revenue = expected[s, n, flag]
        total = running[s, flag]
        total[0], total[1] = total[0] + units, total[1] + revenue
        cumulative[s, n, flag] = (markers, *total, float(total[1]) / markers)
    same(reports.cumulative_cohort_ltv(spark, world.folder), cumulative, 3)


def test_affiliate_churn(spark, world):
    active, revenue = defaultdict(set), defaultdict(Decimal)
    for a in world.bookings():
        if a["marker"] in world.dim:
            active[month(a["booked_at"])].add(a["marker"])
            revenue[a["marker"], month(a["booked_at"])] += usd(a) or 0
    expected, seen = {}, set()
    for m in MONTHS:
        before = later(m, -1)
        for flag in (0, 1):
            here, last = ({a for a in active[x] if world.child(a) == flag} for x in (m, before))
            expected[m, flag] = (len(here), len(here - seen), len(here & last), len((here & seen) - last),
                                 len(last - here), sum((revenue[a, before] for a in last - here), Decimal(0)))
        seen |= active[m]
    same(reports.affiliate_churn(spark, world.folder), expected, 2)
    for m in MONTHS[1:]:
        for flag in (0, 1):
            assert expected[later(m, -1), flag][0] == expected[m, flag][2] + expected[m, flag][4]


def test_referred_affiliate_uplift(spark, world):
    since, activity = cohort_months(world)
    value = {a: Decimal(0) for a in since}
    for (a, m), (_, revenue) in activity.items():
        if age(m, since[a]) <= 12:
            value[a] += revenue
    expected = {}
    for year in range(2014, 2020):
        ones, zeros = ([value[a] for a, s in since.items() if s.year == year and world.child(a) == f] for f in (1, 0))
        if ones and zeros:
            share = sum(Fraction(2 * (x > y) + (x == y), 2) for x in ones for y in zeros) / (len(ones) * len(zeros))
            n = len(ones) + len(zeros)
            ties = sum(t ** 3 - t for t in Counter(ones + zeros).values())
            s = math.sqrt(Fraction(len(ones) * len(zeros), 12) * (n + 1 - Fraction(ties, n * n - n)))
            z = float(share - Fraction(1, 2)) * len(ones) * len(zeros) / s if s else None
            p = 2 * NormalDist().cdf(-abs(z)) if s else None
            expected[year,] = (len(ones), len(zeros), float(sum(ones)) / len(ones), float(sum(zeros)) / len(zeros),
                               float(share), z, p)
    assert expected
    same(reports.referred_affiliate_uplift(spark, world.folder), expected, 1)


def at_least(n, k, p):
    return float(sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k, n + 1)))


def test_booking_spikes(spark, world):
    days = defaultdict(set)
    for a in world.actions:
        if a["type"] == "action" and a["action_type"] == "booking":
            days[a["marker"], a["booked_at"].date()].add((a["internal_id"], a["action_state"]))
    expected = {}
    for (marker, day), units in days.items():
        n = sum(len(days.get((marker, day - dt.timedelta(i)), ())) for i in range(29))
        p = at_least(n, len(units), Fraction(1, 29))
        if p < 0.01:
            expected[marker, day] = (len(units), n, sum(s == "cancelled" for _, s in units), p)
    assert expected
    same(reports.booking_spikes(spark, world.folder, alpha=0.01), expected, 2)


def test_affiliate_statements(spark, world):
    units = {a["internal_id"]: a for a in world.actions if a["type"] in ("action", "referral")
             and a["action_type"] == "booking" and a["action_state"] == "paid" and a["marker"] in world.external}
    groups = defaultdict(list)
    for a in units.values():
        groups[a["marker"], month(a["booked_at"])].append(a)
    expected, balance = {}, defaultdict(Decimal)
    for marker, m in sorted(groups):
        own, others = ([a for a in groups[marker, m] if a["type"] == t] for t in ("action", "referral"))
        money = [sum((usd(a, "affiliate_commission") or 0 for a in k), Decimal(0)) for k in (own, others)]
        balance[marker] += sum(money)
        expected[marker, m] = (len(own), len(others), sum(a["rate_usd"] is None for a in own + others), *money,
                               sum(money), balance[marker])
    same(reports.affiliate_statements(spark, world.folder), expected, 2)


def test_order_state_conflicts(spark, world):
    order = ["cancelled", "paid", "processing"]
    latest = {}
    for r in world.log:
        state = r["action_state"]
        rank = (order.index(state), "") if state in order else (3, state)
        at = latest.get(r["id"])
        if at is None or (r["updated_at"], at[1]) > (at[0], rank):
            latest[r["id"]] = r["updated_at"], rank, state
    units = defaultdict(dict)
    for a in world.actions:
        if a["type"] in ("action", "referral") and a["action_type"] == "booking":
            units[a["id"]][a["internal_id"]] = a
    expected = {}
    for i, (at, _, state) in latest.items():
        own = units[i].values()
        states = sorted({a["action_state"] for a in own if a["type"] == "action"})
        if state not in states:
            expected[i,] = (state, at, states, sum(
                (usd(a, "affiliate_commission") or 0 for a in own if a["action_state"] == "paid"), Decimal(0)))
    same(reports.order_state_conflicts(spark, world.folder), expected, 1)


def test_order_state_conflicts_on_odd_rows(spark):
    at = [dt.datetime(2021, 3, d) for d in range(1, 4)]
    log = [("a", "paid", at[0]), ("a", "odd", at[2]), ("a", "Odd", at[2]), ("b", "odd", at[1]), ("b", "paid", at[1]),
           ("c", "paid", None), ("c", "cancelled", at[0]), ("d", None, at[0]), ("e", "paid", None), ("f", "paid", at[0]),
           (None, "paid", at[0])]
    ledger = [("a", 1, "action", "paid", 500), ("a", 1, "action", "paid", 500), ("a", 2, "referral", "paid", None),
              ("b", 3, "referral", "cancelled", 700), ("f", 4, "action", "paid", 1), (None, 5, "action", "paid", 1)]
    rows = lambda data, names, table: spark.createDataFrame(
        [{**dict.fromkeys(SCHEMAS[table].names), "action_type": "booking", **dict(zip(names, r))} for r in data],
        SCHEMAS[table])
    found = order_state_conflicts(
        rows([(*r, Decimal(2)) for r in ledger],
             ("id", "internal_id", "type", "action_state", "affiliate_commission", "rate_usd"), "actions"),
        rows(log, ("id", "action_state", "updated_at"), "action_log"))
    assert {tuple(r) for r in found.withColumn("ledger_states", F.array_join("ledger_states", ",")).collect()} == {
        ("a", "Odd", at[2], "paid", Decimal(10)), ("b", "paid", at[1], "", Decimal(0)),
        ("c", "cancelled", at[0], "", Decimal(0)), ("e", "paid", None, "", Decimal(0)),
        (None, "paid", at[0], "", Decimal(0))}


def test_self_referral_screen(spark, world):
    units = defaultdict(set)
    for a in world.actions:
        if a["type"] == "action" and a["action_type"] == "booking" and a["action_state"] == "paid":
            units[a["marker"], month(a["booked_at"])].add(a["internal_id"])
    count = lambda who, start: sum(len(units.get((who, later(start, i)), ())) for i in range(6))
    expected = {}
    for marker, (parent, _) in world.dim.items():
        start = min((m for a, m in units if a == marker), default=None)
        if parent not in (None, marker) and start and dt.date(2014, 7, 1) <= start <= dt.date(2020, 6, 1):
            before, after, own = count(parent, later(start, -6)), count(parent, start), count(marker, start)
            expected[marker,] = (parent, start, before, after, own, max(0, min(before - after, own)),
                                 at_least(before + after, before, Fraction(1, 2)))
    assert expected
    same(reports.self_referral_screen(spark, world.folder), expected, 1)


def test_affiliate_survival(spark, world):
    last = {}
    for a in world.bookings():
        if a["booked_at"] < dt.datetime(2020, 12, 1):
            last[a["marker"]] = max(last.get(a["marker"], FIRST), month(a["booked_at"]))
    lives = Counter()
    for marker, (_, created) in world.dim.items():
        if created and dt.datetime(2014, 1, 1) <= created < dt.datetime(2020, 12, 1):
            start = month(created)
            end = max(start, last.get(marker, start))
            lives[world.child(marker), age(end, start) - 1, end < dt.date(2020, 5, 1)] += 1
    expected = {}
    for flag in (0, 1):
        left, survival = sum(n for (f, *_), n in lives.items() if f == flag), 1.0
        for a in range(max(a for f, a, _ in lives if f == flag) + 1):
            ended, still = lives[flag, a, True], lives[flag, a, False]
            survival *= 1 - ended / left
            expected[flag, a] = (left, ended, still, survival)
            left -= ended + still
    same(reports.affiliate_survival(spark, world.folder), expected, 2)


def test_affiliate_tiers(spark, world):
    revenue = defaultdict(Decimal)
    for a in {a["internal_id"]: a for a in world.bookings() if a["marker"] in world.external}.values():
        m = month(a["booked_at"])
        revenue[a["marker"], later(m, -((m.month - 1) % 3))] += usd(a) or 0
    tiers = {}
    for (marker, quarter), own in revenue.items():
        others = [r for (_, q), r in revenue.items() if q == quarter and r > 0]
        share = float(sum(r for r in others if r > own)) / float(sum(others)) if others else None
        tiers[marker, quarter] = own, share, "C" if share is None or share >= 0.95 else "B" if share >= 0.8 else "A"
    expected = {(m, q): (*t, tiers.get((m, later(q, -3)), (None,))[-1]) for (m, q), t in tiers.items()}
    same(reports.affiliate_tiers(spark, world.folder), expected, 2)


def test_ledger_issues(spark, world):
    markers = {a["marker"]: a["affiliate_id"] for a in world.affiliates}
    accounts = {i: m for m, i in markers.items()}
    parent_of = {u["id"]: u["parent_id"] for u in pq.read_table(f"{world.folder}/users.parquet").to_pylist()}
    expected = {}
    for a in world.actions:
        payout, child = a["type"] == "referral", a["referral_marker"]
        flags = (a["type"] not in ("action", "referral") or a["action_type"] not in ("booking", "lead")
                 or a["action_state"] not in ("paid", "processing", "cancelled"),
                 a["marker"] not in markers, a["campaign_id"] is None, a["rate_usd"] is None or a["rate_usd"] <= 0,
                 payout and child not in markers, payout and child == a["marker"],
                 payout and child in markers and accounts.get(parent_of.get(markers[child])) != a["marker"])
        if any(flags):
            expected[a["internal_id"],] = (*flags, usd(a, "affiliate_commission"))
    same(reports.ledger_issues(spark, world.folder), expected, 1)


def test_order_backlog(spark, world):
    rank = {"processing": 1, "paid": 2, "cancelled": 3}
    versions, pending = defaultdict(list), defaultdict(dict)
    for r in world.log:
        campaign = r["campaign_id"]
        versions[r["id"]].append(((r["updated_at"], rank.get(r["action_state"], 0), r["booked_at"], r["marker"],
                                   -1 if campaign is None else campaign), r))
    for a in world.actions:
        if a["type"] == "action" and a["action_type"] == "booking":
            pending[a["id"]][a["internal_id"]] = usd(a, "affiliate_commission") or 0
    expected = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for order, rows in versions.items():
        rows.sort(key=lambda v: v[0])
        for m in MONTHS:
            until = later(m, 1)
            known = [r for key, r in rows if key[0] < dt.datetime(until.year, until.month, 1)]
            if known and known[-1]["action_state"] == "processing":
                end = until - dt.timedelta(1)
                waited = (end - known[-1]["booked_at"].date()).days
                row = expected[end, known[-1]["campaign_id"]]
                for i, more in enumerate((1, waited > 30, waited > 90, sum(pending[order].values()))):
                    row[i] += more
    same(reports.order_backlog(spark, world.folder), expected, 2)


def test_revenue_completeness(spark, world):
    loaded = {}
    for r in world.loads:
        loaded[r["internal_id"]] = min(r["loaded_at"], loaded.get(r["internal_id"], r["loaded_at"]))
    units = defaultdict(list)
    for a in {a["internal_id"]: a for a in world.bookings()}.values():
        if a["internal_id"] in loaded and a["booked_at"] < dt.datetime(2020, 12, 1):
            m = month(a["booked_at"])
            units[m].append((age(month(loaded[a["internal_id"]]), m) - 1, usd(a) or Decimal(0)))
    as_of = dt.date(2020, 12, 1)
    known = lambda m, j: sum((u for delay, u in units[m] if delay <= j), Decimal(0))
    factor = {}
    for j in range(1, 84):
        months = [m for m in list(units) if later(m, j + 1) <= as_of]
        below = sum(known(m, j) for m in months)
        factor[j] = float(sum(known(m, j + 1) for m in months)) / float(below) if below else 1.0
    expected = {}
    for m in list(units):
        n = age(as_of, m) - 1
        rest = math.prod(factor[j] for j in factor if j >= n)
        expected[m,] = (n, known(m, n), rest, float(known(m, n)) * rest, sum(u for _, u in units[m]))
    same(reports.revenue_completeness(spark, world.folder), expected, 1)
