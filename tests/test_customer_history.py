"""Customer history built in two runs equals one run; rows are made up for the test."""

import datetime as dt

from lakelayers.plans.analytics import close_intervals, customer_versions, merge_history
from lakelayers.sources import schemas as S

DAY = lambda d: dt.datetime(2024, 1, d)


def test_correction_with_the_same_change_time(spark):
    rows = [(1, "Ann A", "a@example.com", "FR", DAY(1), DAY(2)), (1, "Ann B", "b@example.com", "FR", DAY(1), DAY(8)),
            (1, "Ann C", "c@example.com", "FR", DAY(5), DAY(9)), (2, "Bo", "bo@example.com", "DE", DAY(3), DAY(3))]
    raw = spark.createDataFrame(rows, "customer_id long, name string, email string, country string, updated_at timestamp_ntz, landed_at timestamp_ntz")
    raw = raw.select(*S.columns(S.RAW_CUSTOMERS))
    early, late = (customer_versions(raw.where(f"landed_at {sign} timestamp_ntz'2024-01-05'")) for sign in ("<", ">="))
    two, one = merge_history(close_intervals(early), late), close_intervals(customer_versions(raw))
    assert sorted(map(str, two.collect())) == sorted(map(str, one.collect()))
    assert two.where("customer_id = 1").count() == 2
