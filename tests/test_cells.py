"""Cell rules: trimming, lenient numbers, percent text, rounding."""

from pyspark.sql import functions as F

from outletlens.functions import clean, code_key, is_blank, normalize_percent, num, parse_string_list, percent_text, ratio_percent


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_strips_every_white_space(spark):
    # Made-up cells padded with tabs, no-break and ideographic spaces.
    got = _one(spark, [" a ", "\tb ", "　c　", None, "d e"], clean)
    assert got == ["a", "b", "c", None, "d e"]


def test_code_key_and_blank(spark):
    assert _one(spark, [" a1 ", " A1\t"], code_key) == ["A1", "A1"]
    assert _one(spark, ["", " \t", None, "x"], is_blank) == [True, True, True, False]


def test_num_accepts_only_plain_decimals(spark):
    got = _one(spark, ["12", " 3.5 ", "", "1,234", "85%", "12d", "NaN", "-2", "+4.25", "3.", "　7 "], num)
    assert got == [12.0, 3.5, None, None, None, None, None, -2.0, 4.25, None, 7.0]


def test_normalize_percent(spark):
    got = _one(spark, [None, "0.853", " 112.5% ", "85", "", "pending"], normalize_percent)
    assert got == ["--", "85.3%", "112.5%", "8500.0%", "", "pending"]


def test_ratio_rounds_half_even(spark):
    df = spark.createDataFrame([(1.0, 16.0), (1.0, 0.0), (3.0, -1.0)], "n double, d double")
    got = [r[0] for r in df.select(ratio_percent(F.col("n"), F.col("d"))).collect()]
    assert got == [6.2, None, None]


def test_percent_text_keeps_null(spark):
    df = spark.createDataFrame([(85.25,), (None,)], "v double")
    assert [r[0] for r in df.select(percent_text(F.col("v"))).collect()] == ["85.2%", None]


def test_parse_string_list(spark):
    got = _one(spark, ['["a.jpg", "b.png"]', "[]", "", None], parse_string_list)
    assert got == [["a.jpg", "b.png"], [], [], []]
