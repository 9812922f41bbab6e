"""Reading JSON lines against a schema without losing what doesn't fit.

Spark's own JSON reader turns a value of the wrong type into NULL and drops unknown
fields.  Here every line is first split into the part that fits, which Spark then
parses, and a list of everything else with its path.  A line that fits as a whole,
as most do, is passed on as it is.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, LongType, StringType,
                               StructField, StructType)

# The parser travels to the executors with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESCUED = ArrayType(StructType([StructField("path", StringType()), StructField("value", StringType())]))
SPLIT = StructType([StructField("fitting", StringType()), StructField("rescued", RESCUED),
                    StructField("rescued_json", StringType())])


class Number(str):
    """A JSON number as it was written."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not valid JSON")


def compact(value: object) -> str:
    """JSON text without spaces; fields stay in order and numbers as written."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    text = json.encoder.encode_basestring(value) if isinstance(value, str) else json.dumps(value)
    return text.encode("utf-8", "backslashreplace").decode()  # half a surrogate pair stays an escape


def _fits(value: object, kind: DataType) -> bool:
    if value is None:
        return True
    if isinstance(kind, LongType):
        return isinstance(value, Number) and bool(re.fullmatch("-?[0-9]{1,19}", value)) and -2**63 <= int(value) < 2**63
    expected = {StringType: str, DoubleType: Number, BooleanType: bool, StructType: dict, ArrayType: list}
    return isinstance(value, expected[type(kind)]) and (
        isinstance(value, Number) == isinstance(kind, DoubleType))


def _split(value: object, kind: DataType, path: str, rescued: list[tuple[str, object]]) -> object:
    """The part of a value that fits; the rest is added to ``rescued``."""
    if not _fits(value, kind):
        rescued.append((path, value))
        return None
    if isinstance(value, dict):
        fields = {f.name: f.dataType for f in kind.fields}
        inside = path and f"{path}."
        for name in value.keys() - fields.keys():
            rescued.append((inside + name, value[name]))
        return {name: _split(v, fields[name], inside + name, rescued) for name, v in value.items() if name in fields}
    if isinstance(value, list):
        return [_split(v, kind.elementType, f"{path}[{i}]", rescued) for i, v in enumerate(value)]
    return value


def whole_check(kind: DataType) -> Callable[[object], bool]:
    """A quick test whether a value, parsed with Python's own numbers, fits ``kind`` with
    all that it holds."""
    if isinstance(kind, StructType):
        fields = {f.name: whole_check(f.dataType) for f in kind.fields}

        def fits(value: object) -> bool:
            if value is None:
                return True
            if type(value) is not dict:
                return False
            for name, inner in value.items():
                if name not in fields or not fields[name](inner):
                    return False
            return True
    elif isinstance(kind, ArrayType):
        element = whole_check(kind.elementType)

        def fits(value: object) -> bool:
            return value is None or type(value) is list and all(map(element, value))
    elif isinstance(kind, LongType):
        def fits(value: object) -> bool:
            return value is None or type(value) is int and -2**63 <= value < 2**63
    else:
        kinds = {StringType: (str,), DoubleType: (float, int), BooleanType: (bool,)}[type(kind)] + (type(None),)

        def fits(value: object) -> bool:
            return type(value) in kinds
    return fits


def split_line(line: str | None, schema: StructType) -> tuple[str | None, list, str | None]:
    """What fits the schema as JSON text (None if the line isn't one JSON object), everything
    else with its path, and these pairs as one JSON object (None if there are none)."""
    try:
        value = json.loads(line or "", parse_int=Number, parse_float=Number, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None, [], None
    if not isinstance(value, dict):
        return None, [], None
    rescued: list[tuple[str, object]] = []
    fitting = compact(_split(value, schema, "", rescued))
    rescued.sort(key=lambda pair: pair[0])

    def characters(v: object) -> str:
        plain = isinstance(v, str) and not isinstance(v, Number)
        return v.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if plain else compact(v)

    pairs = [{"path": characters(path), "value": characters(v)} for path, v in rescued]
    return fitting, pairs, compact(dict(rescued)) if rescued else None


def splitter(schema: StructType):
    """``split_line`` as a column function for ``schema``."""
    def split(lines: pd.Series) -> pd.DataFrame:
        read, fits = json.JSONDecoder(parse_constant=_no_constant).decode, whole_check(schema)

        def parts(line: str | None) -> tuple[str | None, list, str | None]:
            try:
                value = read(line or "")
                if value is not None and fits(value):
                    return line, [], None
            except (ValueError, RecursionError):
                pass
            return split_line(line, schema)

        return pd.DataFrame([parts(line) for line in lines], columns=SPLIT.names)

    return F.pandas_udf(split, SPLIT)


def typed_fields(fitting: Column, schema: StructType) -> list[Column]:
    """The columns of ``schema`` from the fitting part of a line.

    Without an option, Spark would parse the text anew for every column.
    """
    typed = F.from_json(fitting, schema, {"mode": "PERMISSIVE"})
    return [typed.getField(f.name).alias(f.name) for f in schema.fields]
