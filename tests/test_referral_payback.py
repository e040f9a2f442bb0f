"""Referral payback against a plain Python walk over a small made-up programme.

The accounts and ledger are made up for the test.  They include a replayed
booking row, a NULL rate, campaign 0, a payout with no paid booking behind it,
a month with negative margin, a child that never caused a payout and a child
that never earns its payouts back.
"""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from partnerlens.operators import referrals
from partnerlens.sources import SCHEMAS

# id, parent_id, marker, internal, created_at
ACCOUNTS = [
    (1, None, 10, 0, "2019-01-05"),   # parent
    (2, 1, 20, 0, "2019-02-10"),      # child that pays back in its third month
    (3, 1, 30, 0, "2019-02-20"),      # child that never pays back
    (4, 1, 40, 0, "2019-03-01"),      # child with bookings but no payouts
    (5, None, 50, 0, "2019-01-01"),   # not a child
]

CENT = Decimal("0.01")

# id, internal_id, marker, referral_marker, campaign, type, state, booked_at,
# profit, commission, rate
LEDGER = [
    ("a", 1, 20, None, 100, "action", "paid", "2019-02-11", 10000, 8000, "1"),
    ("a", 1, 20, None, 100, "action", "paid", "2019-02-11", 10000, 8000, "1"),  # replay
    ("b", 2, 20, None, 100, "action", "paid", "2019-03-02", 5000, 6000, "1"),   # negative
    ("c", 3, 20, None, 100, "action", "paid", "2019-04-02", 30000, 10000, "0.5"),
    ("d", 4, 20, None, 0, "action", "paid", "2019-04-03", 90000, 0, "1"),       # campaign 0
    ("e", 5, 20, None, 100, "action", "paid", "2019-04-04", 50000, 0, None),    # no rate
    ("a", 6, 10, 20, 100, "referral", "paid", "2019-02-11", None, 4000, "1"),
    ("c", 7, 10, 20, 100, "referral", "paid", "2019-04-02", None, 2000, "0.5"),
    ("y", 8, 10, 20, 100, "referral", "paid", "2019-04-05", None, 9000, "1"),   # unbacked
    ("f", 9, 30, None, 100, "action", "paid", "2019-03-01", 3000, 2000, "1"),
    ("f", 10, 10, 30, 100, "referral", "paid", "2019-03-01", None, 5000, "1"),
    ("g", 11, 40, None, 100, "action", "paid", "2019-03-05", 7000, 1000, "1"),
    ("h", 12, 40, None, 100, "action", "processing", "2019-03-06", 7000, 1000, "1"),
    ("i", 13, 50, None, 100, "action", "paid", "2019-03-07", 7000, 1000, "1"),
]


def ts(text):
    return dt.datetime.fromisoformat(text)


def month_of(text):
    return dt.date.fromisoformat(text[:7] + "-01")


def brute_force():
    children = {a[2]: (a[1], month_of(a[4])) for a in ACCOUNTS if a[1] is not None}
    marker_of = {a[0]: a[2] for a in ACCOUNTS}
    paid_ids = {r[0] for r in LEDGER if r[5] == "action" and r[6] == "paid"}
    margin, payout = defaultdict(Decimal), defaultdict(Decimal)
    for r in LEDGER:
        rid, _, marker, ref, campaign, kind, state, booked, profit, commission, rate = r
        if state != "paid" or rate is None:
            continue
        m = month_of(booked)
        if kind == "action" and campaign != 0 and marker in children:
            margin[marker, m] += (Decimal(profit) - Decimal(commission)) * Decimal(rate) * CENT
        if kind == "referral" and rid in paid_ids and ref in children:
            payout[ref, m] += Decimal(commission) * Decimal(rate) * CENT
    out = {}
    for child, (parent_id, reg) in children.items():
        months = sorted({m for (c, m) in list(margin) + list(payout) if c == child})
        if not months:
            continue
        total_margin = sum(margin[child, m] for m in months)
        total_payouts = sum(payout[child, m] for m in months)
        payback, running = None, Decimal(0)
        for m in months:
            running += margin[child, m]
            if payback is None and total_payouts > 0 and running >= total_payouts:
                payback = m
        to_payback = None if payback is None else (
            (payback.year - reg.year) * 12 + payback.month - reg.month)
        out[child] = (marker_of[parent_id], reg, float(total_margin), float(total_payouts),
                      float(total_margin - total_payouts), total_margin >= total_payouts,
                      payback, to_payback)
    return out


@pytest.fixture(scope="module")
def programme(spark):
    users = spark.createDataFrame([(a[0], a[1]) for a in ACCOUNTS], SCHEMAS["users"])
    affiliates = spark.createDataFrame(
        [(a[0], a[2], a[3], ts(a[4])) for a in ACCOUNTS], SCHEMAS["affiliate_infos"])
    actions = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], "booking", r[6], ts(r[7]), r[8], r[9],
          None if r[10] is None else Decimal(r[10])) for r in LEDGER], SCHEMAS["actions"])
    dim = referrals.affiliate_dimension(users, affiliates)
    return actions, dim


def test_referral_payback_matches_brute_force(programme):
    actions, dim = programme
    got = {r.marker: (r.parent_marker, r.child_reg_month, float(r.margin), float(r.payouts),
                      float(r.net), r.paid_back, r.payback_month, r.months_to_payback)
           for r in referrals.referral_payback(actions, dim).collect()}
    expected = brute_force()
    assert got == expected
    # the planted cases: a payback in the third month, one never reached, no payouts
    assert got[20][6] == dt.date(2019, 4, 1) and got[20][7] == 2
    assert got[30][5] is False and got[30][6] is None
    assert got[40][3] == 0.0 and got[40][6] is None
    assert 50 not in got


def test_payback_cohorts_roll_up_children_with_payouts(programme):
    actions, dim = programme
    got = [tuple(float(v) if isinstance(v, Decimal) else v for v in r)
           for r in referrals.referral_payback_cohorts(actions, dim).collect()]
    costly = [v for v in brute_force().values() if v[3] > 0]
    # both costly children registered in February; one paid back after 2 months
    assert got == [(dt.date(2019, 2, 1), 2, 1, 0.5, sum(v[2] for v in costly),
                    sum(v[3] for v in costly), 2)]
