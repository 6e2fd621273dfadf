"""Column functions on small rows built here, including malformed values."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from lakelayers.functions import (
    mask_email, mean_half_up, normalize_email, normalize_string, parse_amount, parse_iso_date,
    percentage_half_up,
)


def test_parse_amount(spark):
    # Made-up amount texts covering the dirt seen in landed files.
    rows = [(" 12.30 ", Decimal("12.30")), ("12", Decimal("12.00")), ("12.3", Decimal("12.30")),
            ("10.005", Decimal("10.01")), ("-10.005", Decimal("-10.01")), ("12,30", None),
            ("n/a", None), ("", None), ("EUR 12.30", None), ("1" * 22 + ".00", None),
            ("0.00", Decimal("0.00")), ("\t12.30", None), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    assert got == [r[1] for r in rows]


def test_parse_iso_date(spark):
    rows = [("2024-02-29", dt.date(2024, 2, 29)), ("2023-02-29", None), ("29/11/2024", None),
            ("2024-1-5", None), (" 2024-01-05", None), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "d string")
    assert [r[0] for r in df.select(parse_iso_date("d")).collect()] == [r[1] for r in rows]


def test_normalize_string_keeps_tabs_and_inner_spaces(spark):
    rows = [("  valide ", "VALIDE"), ("EN_COURS\t", "EN_COURS\t"), ("a  b", "A  B"),
            ("straße", "STRASSE"), ("VALIDÉ", "VALIDÉ"), (" LIVRE", " LIVRE"),
            ("", ""), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    assert [r[0] for r in df.select(normalize_string("s")).collect()] == [r[1] for r in rows]


def test_mask_email(spark):
    # Made-up addresses, including malformed ones.
    import hashlib

    def md5(s):
        return hashlib.md5(s.encode()).hexdigest()

    rows = [(" Ann.Lee@Example.com ", f"{md5('ann.lee')}@example.com"),
            ("a@b@c", f"{md5('a')}@b"), ("no-at-sign", None), ("@x", f"{md5('')}@x"),
            ("zoë@mail", f"{md5('zoë')}@mail"), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "e string")
    got = [r[0] for r in df.select(mask_email(normalize_email("e"))).collect()]
    assert got == [r[1] for r in rows]


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame(
        [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("10.00"), 3), (None, 0),
         (Decimal("2.00"), 0)], "s decimal(28,2), n long")
    got = [r[0] for r in df.select(mean_half_up("s", "n")).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("3.33"), None, None]
    pct = spark.createDataFrame([(1, 8), (1, 3), (0, 5), (3, 0)], "c long, n long")
    got = [r[0] for r in pct.select(percentage_half_up("c", "n")).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("0.00"), None]


def test_large_group_mean_rounds_once(spark):
    # 20,001 amounts whose exact mean is 0.004999..., which a two-step rounding sends up.
    n = 20_001
    df = spark.range(n).select(F.when(F.col("id") < 100, F.lit(Decimal("1.00")))
                               .otherwise(F.lit(Decimal("0.00"))).cast("decimal(18,2)").alias("a"))
    agg = df.agg(F.sum("a").alias("s"), F.count("a").alias("n"))
    got = agg.select(mean_half_up("s", "n")).first()[0]
    assert got == Decimal("0.00")


def test_amount_with_a_final_newline_is_unreadable(spark):
    from lakelayers.functions.casts import parse_amount
    df = spark.createDataFrame([("12.5",), ("12.5\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_amount("t")).collect()] == [False, True]


def test_means_of_small_and_large_sums_round_alike(spark):
    """Sums that fit a long are divided as such, which is many times as fast; larger ones as decimals."""
    cents = [10 ** 15 - 1, 10 ** 15, 10 ** 15 + 1, -(10 ** 15) + 1, -(10 ** 15) - 1, 5, -5, 0]
    rows = [(Decimal(c).scaleb(-2), n) for c in cents for n in (1, 2, 3, 10, 7)]
    df = spark.createDataFrame(rows, "s decimal(28,2), n long").select("s", "n", mean_half_up("s", "n").alias("m"))
    assert [r["m"] for r in df.collect()] == [(s / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for s, n in rows]
    assert " div " in df._jdf.queryExecution().optimizedPlan().toString()
