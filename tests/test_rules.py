"""Hand-made cases for the column rules: attribution, titles, hosts, labels."""


from pyspark.sql import functions as F

from sitepulse.functions.attribution import correct_attribution
from sitepulse.functions.text import duration_label, normalize_title, referrer_host


def _correct(spark, rows):
    df = spark.createDataFrame(rows, "source string, medium string, channel string, page_referrer string")
    return [tuple(r) for r in correct_attribution(df).select("source", "medium", "channel").collect()]


def test_attribution_rules_in_order(spark):
    got = _correct(spark, [
        ("x", "transfer", "Referral", ""),                     # 'sf' matches inside 'transfer'
        ("facebook", "web-email", "Referral", ""),             # social wins over email
        ("linkedin", "referral", "Referral", "https://t.co/x"),  # a /t.co/ referrer wins over the source
        ("Facebook", "cpc", "Paid Social", ""),                # case matters: unchanged
        ("google", None, "Direct", ""),                        # NULL medium blanks the channel
        (None, None, None, None),
        ("mail.google.com", "referral", "Referral", ""),
        ("lnkd.in", "referral", "Referral", ""),
        ("t.co", "referral", "Referral", ""),
        ("l.instagram.com", "referral", "Referral", ""),
        ("partner", "fbdvby", "Unassigned", ""),
        ("newsletter", "web-email", "Unassigned", ""),
        ("dlvr.it", "x", "Referral", None),
        ("mailxgooglexcom", "organic", "Organic Search", ""),  # dots match any character
    ])
    assert got == [
        ("x", "email", "Email"),
        ("facebook", "social", "Organic Social"),
        ("twitter", "social", "Organic Social"),
        ("Facebook", "cpc", "Paid Social"),
        ("google", None, None),
        (None, None, None),
        ("mail.google.com", "email", "Email"),
        ("linkedin", "social", "Organic Social"),
        ("twitter", "social", "Organic Social"),
        ("instagram", "social", "Organic Social"),
        ("partner", "social", "Organic Social"),
        ("newsletter", "email", "Email"),
        ("twitter", "social", "Organic Social"),
        ("mailxgooglexcom", "email", "Email"),
    ]


def test_a_filter_after_the_correction_does_not_repeat_its_rules(spark):
    rows = [("t.co", "x", "Referral", ""), ("y", "x", None, "")]
    df = correct_attribution(spark.createDataFrame(rows, "source string, medium string, channel string, page_referrer string"))
    kept = df.where("channel is not null and channel <> 'Unassigned'")
    rules = lambda d: d._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")
    assert [r.source for r in kept.collect()] == ["twitter"]
    assert rules(kept) == rules(df) > 0


def test_title_suffix_removed_everywhere(spark):
    df = spark.createDataFrame([("A - Acme - Acme",), ("A - Acme",), ("A",), (None,), ("B - Acme x",)], "t string")
    got = [r[0] for r in df.select(normalize_title("t", " - Acme")).collect()]
    assert got == ["A", "A", "A", None, "B x"]


def test_referrer_host_as_the_filter_sees_it(spark):
    df = spark.createDataFrame([
        ("https://acme.example/a",), ("http://acme.example/a",),
        ("https://r.example/?u=https://acme.example/x",), ("",), (None,), ("https://www.acme.example",),
    ], "r string")
    assert [r[0] for r in df.select(referrer_host("r")).collect()] == [
        "acme.example", "http:", "acme.example", "", None, "www.acme.example"]


def test_duration_labels(spark):
    df = spark.createDataFrame([(5.0,), (65.0,), (119.6,), (3725.0,), (None,), (0.5,), (1.5,), (59.5,)], "s double")
    got = [r[0] for r in df.select(duration_label("s")).collect()]
    assert got == ["0:05", "1:05", "2:00", "62:05", None, "0:00", "0:02", "1:00"]


def test_bround_halves_to_even(spark):
    row = spark.range(1).select(F.bround(F.lit(1) / F.lit(8), 2).alias("a"),
                                F.bround(F.lit(10) / F.lit(3), 2).alias("b")).first()
    assert (row.a, row.b) == (0.12, 3.33)
