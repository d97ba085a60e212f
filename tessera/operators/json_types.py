"""The schema of a column of JSON texts, inferred where the texts lie.

Each batch of rows is reduced to one type for every field, so only distinct types leave
the tasks. Types are Spark's, with two additions while they are merged: None stands for
a null, which fits any type, and a struct's fields are kept in a dictionary.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_no_constant, parse_int=lambda digits: 0, parse_float=lambda digits: 0.5)


def parse_object(text: str) -> dict | None:
    """The object that ``text`` holds, or None if it is anything else."""
    try:
        found = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def type_of(value: Any) -> Any:
    """The type of a parsed value: None, a name, a list with the type of its elements, or a dict of fields."""
    if value is None:
        return None
    if isinstance(value, dict):
        return {name: type_of(field) for name, field in value.items()}
    if isinstance(value, list):
        return [merged(map(type_of, value))]
    return {bool: "boolean", int: "bigint", float: "double", str: "string"}[type(value)]


def merge_types(a: Any, b: Any) -> Any:
    """The type that holds values of both types; string if they have nothing in common."""
    if a is None or a == b:
        return b
    if b is None:
        return a
    if isinstance(a, dict) and isinstance(b, dict):
        return a | {name: merge_types(a.get(name), field) for name, field in b.items()}
    if isinstance(a, list) and isinstance(b, list):
        return [merge_types(a[0], b[0])]
    return "double" if {str(a), str(b)} == {"bigint", "double"} else "string"


def merged(types: Iterable[Any]) -> Any:
    """All types merged, None if there are none."""
    found = None
    for one in types:
        found = merge_types(found, one)
    return found


def spark_type(found: Any) -> T.DataType:
    """The Spark type; what was only ever null is a string, and fields are ordered by the bytes of their names."""
    if isinstance(found, dict):
        fields = sorted(found.items(), key=lambda field: field[0].encode("utf-8", "surrogatepass"))
        return T.StructType([T.StructField(name, spark_type(field)) for name, field in fields])
    if isinstance(found, list):
        return T.ArrayType(spark_type(found[0]))
    return {"boolean": T.BooleanType(), "bigint": T.LongType(), "double": T.DoubleType()}.get(found, T.StringType())


def infer_schema(texts: DataFrame, column: str = "value") -> T.StructType:
    """The fields of all JSON objects in ``column``, with types that hold all their values.

    Nulls and blank texts are ignored. If any other text is not exactly one JSON object,
    the schema has the field ``_corrupt_record`` for it. Field names keep their case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Any] = {}
            for text in batch.column(0).to_pylist():
                if text is None or not text.strip():
                    continue
                parsed = parse_object(text)
                found = merge_types(found, {CORRUPT: "string"} if parsed is None else type_of(parsed))
            fields = [json.dumps({name: kind}) for name, kind in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array(fields, pa.string())], ["field"])

    fields = texts.select(column).mapInArrow(run, "field string").distinct().collect()
    return spark_type(merged(json.loads(row.field) for row in fields) or {})


def holds_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object, with nothing but white space around it."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(F.ltrim(F.translate(text, "\t\r\n", "   ")).startswith("{") & alone, F.lit(False))


def parse_objects(texts: DataFrame, schema: T.StructType, column: str = "value") -> DataFrame:
    """One row for each text that is not blank, with the fields of ``schema``.

    A text that is not a JSON object gives a row with the text in ``_corrupt_record``.
    """
    text = F.col(column)
    clashes = _clashes(schema.names)
    if clashes and texts.sparkSession.conf.get("spark.sql.caseSensitive") != "true":
        raise ValueError(f"fields that differ only in case need spark.sql.caseSensitive: {', '.join(clashes)}")
    known = T.StructType([field for field in schema if field.name != CORRUPT])
    is_object = holds_object(text)
    parsed = texts.where(text.rlike(r"\S")).select(
        F.from_json(F.when(is_object, text), known).alias("_object"), F.when(~is_object, text).alias("_text")
    )
    columns = [
        F.col("_text").alias(CORRUPT) if field.name == CORRUPT else F.col("_object").getField(field.name).alias(field.name)
        for field in schema
    ]
    return parsed.select(*columns)


def _clashes(names: list[str]) -> list[str]:
    lower = [name.lower() for name in names]
    return [name for name in names if lower.count(name.lower()) > 1]
