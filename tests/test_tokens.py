"""The single-separator split rule, checked against Python's own split."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import join_chars, nth_token, split_single, token_count
from tessera.operators.custom import single_space_tokens


def jvm_rule(text: str, sep: str) -> list[str]:
    """The JVM split on one character, written with Python's str methods."""
    if text == "":
        return [""]
    trimmed = text.rstrip(sep)
    return trimmed.split(sep) if trimmed else []


EDGES = {
    "a b": ["a", "b"],
    "a  b": ["a", "", "b"],
    " a": ["", "a"],
    "a b  ": ["a", "b"],
    "": [""],
    "   ": [],
    "a\tb": ["a\tb"],
    "a \n": ["a", "\n"],
    "x\r": ["x\r"],
}


def test_edges(spark):
    df = spark.createDataFrame([(k,) for k in EDGES], "value string")
    got = {r.value: r.t for r in df.select("value", split_single("value").alias("t")).collect()}
    assert got == EDGES


def test_null_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "value string")
    assert df.select(F.explode(split_single("value"))).count() == 0


def test_underscore_and_regex_separators(spark):
    df = spark.createDataFrame([("a_b",), ("__",), ("_x__y_",), ("a.b.",)], "value string")
    rows = df.select(split_single("value", "_").alias("u"), split_single("value", ".").alias("d")).collect()
    assert [r.u for r in rows] == [["a", "b"], [], ["", "x", "", "y"], ["a.b."]]
    assert [r.d for r in rows] == [["a_b"], ["__"], ["_x__y_"], ["a", "b"]]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\r_é😀", max_size=8), min_size=1, max_size=20))
def test_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    rows = df.select(split_single("value").alias("s"), split_single("value", "_").alias("u")).collect()
    assert [r.s for r in rows] == [jvm_rule(t, " ") for t in texts]
    assert [r.u for r in rows] == [jvm_rule(t, "_") for t in texts]
    assert [list(tok for _, tok in single_space_tokens(t)) for t in texts] == [jvm_rule(t, " ") for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t_é", max_size=9), min_size=1, max_size=20))
def test_count_and_nth_agree_with_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    cols = [token_count("value").alias("n")] + [nth_token("value", i).alias(f"t{i}") for i in range(5)]
    for row, t in zip(df.select(*cols).collect(), texts):
        tokens = jvm_rule(t, " ")
        assert row.n == len(tokens)
        assert [row[f"t{i}"] for i in range(5)] == [tokens[i] if i < len(tokens) else None for i in range(5)]


def test_join_chars_uses_code_points(spark):
    df = spark.createDataFrame([("ab",), ("",), ("a😀é",)], "value string")
    assert [r.j for r in df.select(join_chars("value").alias("j")).collect()] == ["a,b", "", "a,😀,é"]
