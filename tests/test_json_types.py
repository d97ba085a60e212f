"""Schemas inferred from columns of JSON texts. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from tessera.operators.json_types import infer_schema, parse_objects


def table(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "value string").repartition(3)


def kinds(spark, *texts):
    return {f.name: f.dataType.simpleString() for f in infer_schema(table(spark, texts))}


@pytest.mark.parametrize(
    "texts,expected",
    [
        (['{"Name": 1}', '{"name": "x"}'], {"Name": "bigint", "name": "string"}),
        (['[{"b": 1}]'], {"_corrupt_record": "string"}),
        (['{"a": 1} x'], {"_corrupt_record": "string"}),
        (['{"a":\n1}'], {"a": "bigint"}),
        (['{"a": 99999999999999999999}'], {"a": "bigint"}),
        (['{"a": {}}'], {"a": "struct<>"}),
        (['{"a": 2.0}', '{"a": 1}'], {"a": "double"}),
        (['{"a": [1, null, 2e3]}', '{"a": []}', '{"b": [null]}'], {"a": "array<double>", "b": "array<string>"}),
        (['{"a": {"x": 1}}', '{"a": {"y": true}}', '{"a": null}'], {"a": "struct<x:bigint,y:boolean>"}),
        (['{"a": true}', '{"a": 1}'], {"a": "string"}),
        (['{"a": [1]}', '{"a": {"x": 1}}'], {"a": "string"}),
        (['{"a": NaN}', "", " \t", None], {"_corrupt_record": "string"}),
        (["[" * 100_000], {"_corrupt_record": "string"}),
        ([], {}),
    ],
)
def test_types_of_fields(spark, texts, expected):
    assert kinds(spark, *texts) == expected


def test_rows_keep_fields_and_texts_that_are_no_objects(spark):
    texts = ['{"a":\n1, "b": [1.5]}', ' {"b": []} ', "[1]", '{"a": 1} x', " ", '{"a": 2},{"a": 3}', "nonsense"]
    lines = table(spark, texts)
    rows = {(r._corrupt_record, r.a, None if r.b is None else tuple(r.b)) for r in parse_objects(lines, infer_schema(lines)).collect()}
    assert rows == {(None, 1, (1.5,)), (None, None, ())} | {(t, None, None) for t in (texts[2], texts[3], texts[5], texts[6])}


def test_names_that_differ_in_case(spark):
    lines = table(spark, ['{"Name": 1, "name": "x"}'])
    with pytest.raises(ValueError, match="Name, name"):
        parse_objects(lines, infer_schema(lines))
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        assert [tuple(r) for r in parse_objects(lines, infer_schema(lines)).collect()] == [(1, "x")]
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
