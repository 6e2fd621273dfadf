"""Reports that search for something, against plain searches over the same rows."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from lakelayers.context import RunContext
from lakelayers.ml import status_paths
from lakelayers.plans import approx, builds, drilldown
from lakelayers.sources.readers import Sources


def test_active_customers_of_any_range(spark, sf001):
    rows = builds.silver_orders_frame(Sources(spark, sf001), RunContext()).where("order_date is not null").select("order_date", "customer_id").distinct().collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.order_date, set()).add(r.customer_id)
    pick, first = random.Random(1), min(by_day)
    asked = [(first + dt.timedelta(days=a), first + dt.timedelta(days=a + pick.choice([0, 3, 40, 700]))) for a in (pick.randrange(-40, 1200) for _ in range(60))]
    asked += [asked[0], (dt.date(1999, 1, 1), dt.date(1999, 2, 1)), (first, first - dt.timedelta(days=1))]
    given = spark.createDataFrame(asked, "range_start date, range_end date")
    for ranges in (given, None):
        got = approx.active_customer_ranges(spark, sf001, ranges).collect()
        assert len(got) == (len(set(asked)) if ranges is not None else 4 * len(by_day))
        errors = []
        for start, end, n in got:
            exact = len(set().union(*(by_day.get(start + dt.timedelta(days=k), ()) for k in range((end - start).days + 1))))
            errors.append(abs(n - exact) / max(exact, 1))
        assert max(errors) <= .1 and sorted(errors)[int(.95 * len(errors))] <= .05


def has(history, pattern):
    left = iter(history)
    return all(code in left for code in pattern)


def test_frequent_paths(spark, sf0001):
    src = Sources(spark, sf0001)
    histories = [r.history for r in status_paths.status_histories(src.raw_orders(), src.order_statuses()).collect()]
    codes = {r.status_code for r in src.order_statuses().collect()}
    assert all(a != b for h in histories for a, b in itertools.pairwise(h)) and {c for h in histories for c in h} <= codes
    want, longer = {}, [()]
    while longer:
        tried = {p + (c,) for p in longer for c in codes}
        longer = [p for p in tried if 100 * sum(has(h, p) for h in histories) >= len(histories)]
        want |= {p: sum(has(h, p) for h in histories) for p in longer}
    got = status_paths.frequent_status_paths(spark, sf0001).collect()
    assert {tuple(r.pattern.split(" > ")): r.order_count for r in got} == want and len(got) == len(want)
    assert all(r.length == r.pattern.count(">") + 1 and abs(float(r.support_pct) - 100 * r.order_count / len(histories)) < .0051 for r in got)
    assert status_paths.frequent_paths(spark.createDataFrame([], "order_id long, history array<string>"), .01).count() == 0


def plain_causes(rows):
    total, left, found = sum(r[3] for r in rows), list(rows), []
    names = drilldown.FIELDS
    while True:
        slices = {}
        for row in left:
            for n in (1, 2, 3):
                for of in itertools.combinations(range(3), n):
                    s = slices.setdefault((of, tuple(row[k] for k in of)), [0, 0, 0])
                    s[0], s[1], s[2] = s[0] + 1, s[1] + row[3], s[2] + row[4]
        last = lambda v: (v is None, v if v is not None else "")
        order = sorted((-g, len(of), ",".join(names[k] for k in of), [last(v) for v in values], of, values, n, g)
                       for (of, values), (n, g, size) in slices.items() if g and 2 * g >= size)
        if not order or order[0][-1] < total / 100:
            return found
        *_, of, values, n, g = order[0]
        fixed = dict(zip(of, values))
        found.append((len(found) + 1, order[0][2], *(fixed.get(k) for k in range(3)), n, g))
        left = [r for r in left if any(r[k] != v for k, v in fixed.items())]


def test_planted_causes_are_found(spark):
    """Made-up gaps: March is missing for France, and one status has doubled amounts everywhere."""
    pick, rows = random.Random(2), []
    for _ in range(600):
        month, status, country = dt.date(2024, pick.randint(1, 5), 1), pick.choice(["A", "B", "C", None]), pick.choice(["FR", "DE", None])
        amount = Decimal(pick.randint(1, 90))
        gap = amount if (month.month == 3 and country == "FR") or status == "C" else Decimal(pick.random() < .05)
        rows.append((month, status, country, gap, amount))
    gaps = spark.createDataFrame(rows, "month_start date, status_code string, country string, gap decimal(38,2), size decimal(38,2)")
    got = [tuple(r) for r in drilldown.causes(gaps).collect()]
    assert got == plain_causes(rows)
    assert {r[1] for r in got[:2]} == {"status_code", "month_start,country"}
    assert drilldown.causes(gaps.limit(0)).count() == 0


def test_drilldown_of_the_given_tables(spark, sf0001):
    src, ctx = Sources(spark, sf0001), RunContext()
    gaps = drilldown.order_gaps(src.legacy_fact_orders(), builds.silver_orders_frame(src, ctx), builds.silver_customers_frame(src, ctx))
    rows = [tuple(r) for r in gaps.collect()]
    ids = src.legacy_fact_orders().select("order_id").union(builds.silver_orders_frame(src, ctx).select("order_id")).distinct().count()
    assert len(rows) == ids
    assert [tuple(r) for r in drilldown.reconciliation_drilldown(spark, sf0001).collect()] == plain_causes(rows)
