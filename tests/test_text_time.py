"""Text and time helpers on hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from mentionflow.functions import clock, text


def _one(spark, col_expr, values, dtype="STRING"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i INT, v {dtype}")
    return [r.out for r in df.select("i", col_expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_blank(spark):
    values = [None, "", " ", "\t\n", " ", "　", "\x1c", "​", "a", " a "]
    assert _one(spark, text.is_blank, values) == [True] * 7 + [False, False, False]


def test_clean_text(spark):
    values = ["\ta\nb ", "x\r\ny", None, "", "  \n  "]
    assert _one(spark, text.clean_text, values) == ["a b", "x\r y", None, "", ""]


def test_prefixes_count_code_points(spark):
    flag = "\U0001F1FA\U0001F1F8"
    values = ["🤔" * 12, "short", None, "ab" + flag + "cdefghijk"]
    assert _one(spark, lambda c: text.text_prefix(c, 10), values) == ["🤔" * 10, "short", None, "ab" + flag + "cdefgh"]


def test_null_placeholder(spark):
    assert _one(spark, lambda c: text.null_placeholder(c, 3), [None, "", "  ", "abcdef"]) == ["NULL", "NULL", "  ", "abc"]


def test_author_and_combined(spark):
    assert _one(spark, text.author_string, [None, "u1"]) == ["None", "u1"]
    assert _one(spark, text.combined_text, [None, "t"]) == ["", "t"]


def test_parse_time(spark):
    values = ["2024-01-05 01:02:03", "junk", "", "2024-02-30 00:00:00", "2024-1-5 1:02:03", None, "2024-01-05 24:00:00"]
    got = _one(spark, clock.parse_time, values)
    assert got == [dt.datetime(2024, 1, 5, 1, 2, 3), None, None, None, None, None, None]


def test_epoch_helpers(spark):
    values = [1730000000.75, 1704067200.0, None, 1e20]
    assert _one(spark, clock.format_time, values, "DOUBLE") == ["2024-10-27 03:33:20", "2024-01-01 00:00:00", None, None]
    assert _one(spark, clock.month_key, values, "DOUBLE") == ["2024-10", "2024-01", None, None]
    times = _one(spark, clock.epoch_to_time, values, "DOUBLE")
    assert times[0] == dt.datetime(2024, 10, 27, 3, 33, 20, 750000) and times[2] is None and times[3] is None
