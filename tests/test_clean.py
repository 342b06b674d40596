import datetime as dt

from pyspark.sql import functions as F

from civicpulse.functions.dates import iso_date, week_start_sunday
from civicpulse.functions.text import actor_category, crowd_size, plain_double
from civicpulse.plans import clean
from civicpulse.sources.tables import Tables

EVENT_COLS = ("event_id_cnty string, event_date string, year bigint, disorder_type string, event_type string, "
              "sub_event_type string, actor1 string, inter1 string, admin1 string, location string, latitude string, "
              "longitude string, fatalities bigint, notes string, tags string, timestamp bigint")


def test_crowd_size_rules(spark):
    cases = [(None, 0), ("", 0), ("no report", 0), ("crowd size=no report", 0), ("tens", 10), ("10", 10),
             ("crowd size=dozens", 30), ("Crowd size=Hundreds", 200), ("crowd size=thousands", 2000),
             ("70", 70), ("crowd size=70", 70), (" crowd size= 70 ", 70), ("local groups; crowd size=dozens", 30),
             ("crowd size=around 70", 0), ("crowd size=between 100 and 200", 0), ("99999999999", 0)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "tags string")
    got = [r[0] for r in df.select(crowd_size("tags")).collect()]
    assert got == [v for _, v in cases]


def test_actor_categories(spark):
    cases = [("1", "state_forces"), ("2", "state_forces"), (" 6 ", "protesters"), ("8", "external_other_forces"),
             ("Protesters", "other"), (None, "other"), ("9", "other"), ("06", "protesters")]
    df = spark.createDataFrame(cases, "inter1 string, expected string")
    assert all(r[0] == r[1] for r in df.select(actor_category("inter1"), "expected").collect())


def test_dates_and_numbers(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("05/01/2020",), ("",), (None,), ("2020-1-5",)], "d string")
    assert [r[0] for r in df.select(iso_date("d")).collect()] == [dt.date(2024, 2, 29), None, None, None, None, None]
    # a Sunday and the Monday after it fall in the same Sunday-start week; 1 Jan 2022 (Saturday) goes back to 2021
    days = spark.createDataFrame([(dt.date(2024, 3, 3),), (dt.date(2024, 3, 4),), (dt.date(2022, 1, 1),)], "d date")
    assert [r[0] for r in days.select(week_start_sunday("d")).collect()] == [
        dt.date(2024, 3, 3), dt.date(2024, 3, 3), dt.date(2021, 12, 26)]
    nums = spark.createDataFrame([("31.5",), ("29,8968",), ("0",), ("-1.25",), ("abc",), ("1e3",)], "v string")
    assert [r[0] for r in nums.select(plain_double("v")).collect()] == [31.5, None, 0.0, -1.25, None, None]


def test_clean_events_newest_valid_version(spark):
    # made-up event records for the test
    rows = [
        ("E1", "2024-01-07", 2024, "Demonstrations", "Protests", None, "A", "6", "Gov", "L", "31.1", "36.1", None, "n1", "tens", 100),
        ("E1", "2024-01-08", 2024, "Demonstrations", "Protests", None, "A", "6", "Gov", "L", "31.1", "36.1", 2, "n2", "tens", 200),
        ("E1", "bad-date", 2024, "Demonstrations", "Protests", None, "A", "6", "Gov", "L", "31.1", "36.1", 5, "n3", "tens", 300),
        ("E2", "2024-01-09", 2024, "Demonstrations", "Riots", None, "B", "5", None, "L", "31,1", "36.1", 1, None, None, 50),
        ("E2", "2024-01-09", 2024, "Demonstrations", "Riots", None, "B", "5", None, "L", "31,1", "36.1", 1, "z", None, 50),
        ("E3", "2024-01-09", 2024, None, "Riots", None, "B", "5", None, "L", "31", "36", 1, None, None, 50),
        (None, "2024-01-09", 2024, "Demonstrations", "Riots", None, "B", "5", None, "L", "31", "36", 1, None, None, 50),
    ]
    raw = spark.createDataFrame(rows, EVENT_COLS)
    out = {r.event_id_cnty: r for r in clean.clean_events(raw).collect()}
    assert set(out) == {"E1", "E2"}
    assert out["E1"].event_date == dt.date(2024, 1, 8) and out["E1"].fatalities == 2 and out["E1"].notes == "n2"
    assert out["E2"].notes == "z" and out["E2"].latitude is None and out["E2"].is_violent
    assert out["E1"].crowd_size_int == 10 and out["E1"].is_peaceful_protest is False and out["E1"].has_fatalities
    q = clean.quarantine_bad_events(raw).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in q} == {"bad_date": 1, "null_disorder_type": 1, "null_id": 1}


def test_econ_monthly_fill_and_numeric_max(spark):
    rows = [("2020", "Q1", "inflation_avg_qtr", "9.5"), ("2020", "Q1", "inflation_avg_qtr", "10.1"),
            ("2020", "Q1", "unemployment", " 12"), ("2020", "Q2", "unemployment", "13"),
            ("2020", "Q3", "unemployment", None), ("2020", "Q3", "gdp_growth", None)]
    raw = spark.createDataFrame(rows, "year string, quarter string, metric string, value string")
    out = clean.econ_monthly(raw).orderBy("event_month").collect()
    assert [r.event_month for r in out] == [dt.date(2020, m, 1) for m in range(1, 7)]
    assert out[0].inflation_rate == 10.1 and out[0].gdp_growth_rate is None and out[0].has_forward_filled_values
    assert out[3].inflation_rate == 10.1 and out[3].unemployment_rate == 13.0
    assert [r.month_of_quarter for r in out] == [1, 2, 3, 1, 2, 3] and out[3].source_quarter == "2020 Q2"


def test_clean_search_trends_key_and_order(spark):
    rows = [(dt.date(2024, 1, 7), "l", 100, "economy", "Prices ", "en", 10, "10", "VL"),
            (dt.date(2024, 1, 7), "l", 200, "economy", "prices", "en", 20, "20", "VL"),
            (dt.date(2024, 1, 7), "l", 200, "economy", "prices", "en", 30, "30", "VL"),
            (dt.date(2024, 1, 7), "l", 300, "economy", "prices", "en", None, None, "VL")]
    raw = spark.createDataFrame(rows, "event_date date, date_label string, timestamp bigint, search_theme string, "
                                      "search_term string, search_language string, trend_score bigint, "
                                      "trend_value_display string, geography string")
    out = clean.clean_search_trends(raw).collect()
    assert len(out) == 1 and out[0].trend_score == 30 and out[0].search_term == "prices"


def test_epoch_to_date_ignores_session_zone(spark):
    from civicpulse.functions.dates import epoch_to_date

    # 2024-03-03 00:30 UTC is still 2 March in Los Angeles; -1 is 1969-12-31 23:59:59 UTC
    df = spark.createDataFrame([(1709425800,), (0,), (-1,), (None,)], "s long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Amman", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(epoch_to_date("s")).collect()] == [
                dt.date(2024, 3, 3), dt.date(1970, 1, 1), dt.date(1969, 12, 31), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_events_of_the_store_are_not_compared_again(spark, data_dir):
    raw = clean.newest_events(clean.valid_events(Tables(spark, f"{data_dir}/sf0.001").conflict_events)).localCheckpoint()
    once = clean.clean_events(raw, unique=True)
    assert "Aggregate" not in once._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(repr, once.collect())) == sorted(map(repr, clean.clean_events(raw).collect()))
