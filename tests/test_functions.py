import datetime as dt


from holdwise.config import DEFAULT_CONFIG
from holdwise.functions import (
    business_date,
    classify_asset,
    commodity_alias,
    format_money,
    format_percent,
    is_excluded,
    pascal_case,
)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


def test_pascal_case_follows_title_rules(spark):
    names = {
        "low-rate card": "Low-RateCard",
        "o'brien  family": "O'BrienFamily",
        "EVERYDAY visa": "EverydayVisa",
        "2nd card": "2NdCard",
    }
    for raw, want in names.items():
        assert one(spark, pascal_case("x"), raw, "x string") == want


def test_money_truncates_toward_zero(spark):
    cases = {153440.98: "$153,440", -1234.9: "$-1,234", -0.5: "$0", 0.0: "$0"}
    for value, want in cases.items():
        assert one(spark, format_money("x"), value, "x double") == want
    assert one(spark, format_money("x"), None, "x double") is None


def test_percent_rounds_half_away_and_never_negative_zero(spark):
    assert one(spark, format_percent("x", 1), -0.115965, "x double") == "-11.6 %"
    assert one(spark, format_percent("x", 1), 0.04, "x double") == "4.0 %"
    assert one(spark, format_percent("x", 1), -0.0004, "x double") == "0.0 %"
    assert one(spark, format_percent("x", 0), 0.64, "x double") == "64 %"
    assert one(spark, format_percent("x", 1), None, "x double") is None


def test_business_date_ignores_session_time_zone(spark):
    before, after = dt.datetime(2024, 3, 1, 13, 59, 59), dt.datetime(2024, 3, 1, 14, 0, 0)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            df = spark.createDataFrame([(before,), (after,)], "ts timestamp")
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.d for r in df.select(business_date("ts", "Australia/Brisbane").alias("d")).collect()]
            assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_exclusion_ignores_ascii_case_only(spark):
    cfg = DEFAULT_CONFIG
    cases = {
        "Liabilities:StateCustodians:StudyLoan": True,
        "liabilities:statecustodians:StudyLoan": True,
        "LIABILITIES:STATECUSTODIANS:X": True,
        "Liabilities:Bankwest:Card": False,
        "Liabilities:StateCustodian": False,
    }
    for account, want in cases.items():
        assert one(spark, is_excluded("a", cfg), account, "a string") is want


def test_classification_and_aliases(spark):
    df = spark.createDataFrame(
        [("Assets:Vanguard:Super", "AUD"), ("Assets:Bank:X", "USD"), ("Assets:Bank:Y", "usd"), ("Assets:B:Z", "BTC")],
        "a string, c string",
    )
    got = [r.k for r in df.select(classify_asset("a", "c", DEFAULT_CONFIG).alias("k")).collect()]
    assert got == ["VDHG", "Cash", "usd", "BTC"]
    codes = spark.createDataFrame([("CASH",), ("US CASH",), ("ACME",)], "c string")
    got = [r.k for r in codes.select(commodity_alias("c", DEFAULT_CONFIG.code_aliases).alias("k")).collect()]
    assert got == ["AUD", "USD", "ACME"]


def test_pascal_case_matches_python_title_on_generated_names(spark):
    import random

    rng = random.Random(7)
    alphabet = "abcxyzABCXYZéÉñÑüÜ0129'-&/ .\t"
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 24))) for _ in range(400)]
    df = spark.createDataFrame([(n,) for n in names], "x string")
    got = [r.r for r in df.select(pascal_case("x").alias("r")).collect()]
    want = ["".join(word.title() for word in n.split()) for n in names]
    assert got == want
