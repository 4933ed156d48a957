from pyspark.sql import functions as F

from segmenta.functions import expr as E
from segmenta.operators.bands import value_band, due_day_band, speed_band


def test_value_band_is_right_closed(spark):
    df = spark.createDataFrame([(105.0,), (105.01,), (155.0,), (155.01,), (None,), (0.0,), (-1.0,)], "v double")
    got = [r[0] for r in df.select(value_band(F.col("v"), "nan")).collect()]
    assert got == ["muito_baixo", "baixo", "alto", "muito_alto", "nan", "nan", "nan"]


def test_due_day_band_defaults_and_edges(spark):
    df = spark.createDataFrame([(None,), (31,), (32,), (0,)], "d int")
    got = [r[0] for r in df.select(due_day_band(F.col("d"), "desconhecido")).collect()]
    assert got == ["meio_mes", "fim_mes", "desconhecido", "desconhecido"]


def test_speed_from_first_digits(spark):
    df = spark.createDataFrame([("1 Giga",), ("fibra",), ("  700 mega",), (None,)], "s string")
    got = [r[0] for r in df.select(E.first_digits("s")).collect()]
    assert got == [1.0, None, 700.0, None]
    bands = [r[0] for r in df.select(speed_band(F.coalesce(E.first_digits("s"), F.lit(0.0)), "nan")).collect()]
    assert bands == ["baixa", "nan", "muito_alta", "nan"]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (3.5,)], "x double")
    two = [r[0] for r in df.select(E.round_half_even("x", 2)).collect()]
    zero = [r[0] for r in df.select(E.round_half_even("x", 0)).collect()]
    assert two[0] == 0.12 and zero[2:] == [2.0, 4.0]


def test_floor_days(spark):
    df = spark.createDataFrame(
        [("2024-01-01 23:00:00", "2024-01-02 01:00:00"), ("2024-01-02 12:00:00", "2024-01-02 00:00:00"),
         ("2024-01-01 00:00:00", "2024-01-03 00:00:00")], "a string, b string")
    got = [r[0] for r in df.select(E.floor_days(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))).collect()]
    assert got == [0, -1, 2]


def test_parse_text_timestamp_rejects_junk(spark):
    texts = ["2024-02-28 10:11:12", "2021-08-07", "", "N/A", "0000-00-00 00:00:00", "2024-02-30", "31/12/2023", "sem data", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(E.parse_text_timestamp("t")).collect()]
    assert [g is not None for g in got] == [True, True] + [False] * 7


def test_strip_ws_handles_tabs(spark):
    df = spark.createDataFrame([(" Curitiba ",), ("Curitiba\t",), ("CuRiTiBa",)], "c string")
    assert [r[0] for r in df.select(E.strip_ws("c")).collect()] == ["Curitiba", "Curitiba", "CuRiTiBa"]


def test_numeric_text(spark):
    texts = ["42", " 42 ", "1e3", "-0.5", "NaN", "inf", "1.234,56", "R$ 99,90", "", "abc", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(E.numeric_text("t")).collect()]
    assert got == [42.0, 42.0, 1000.0, -0.5, None, None, None, None, None, None, None]
