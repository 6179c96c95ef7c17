"""The fields of JSON documents of any shape."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def fields(text: str, free_keys: frozenset[str] = frozenset()) -> set[tuple[str, str]]:
    """Every distinct (field, type) of one document; none for text that is not exactly one JSON value.

    A field is named by the keys that lead to it, joined with dots, and ``[]``
    follows each key that holds a list. Keys directly inside a field of ``free_keys``
    are data rather than names and read ``*``.
    """
    try:
        document = json.loads(text, parse_int=float, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return set()
    found, left = set(), [("", document)]
    while left:
        at, value = left.pop()
        if isinstance(value, list):
            left += [(at + "[]", x) for x in value if isinstance(x, (dict, list))]
        elif isinstance(value, dict):
            for key, x in value.items():
                key = "*" if at in free_keys else key
                name = f"{at}.{key}" if at else key
                found.add((name, TYPES[type(x)]))
                if isinstance(x, (dict, list)):
                    left.append((name, x))
    return found


def fields_of_batches(free_keys: frozenset[str]):
    """A ``mapInArrow`` function: one row for each distinct field of each document, beside the document's other columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *f) for i, text in enumerate(batch["content"].to_pylist()) for f in fields(text or "", free_keys)]
            which, names, types = zip(*rows) if rows else ((), (), ())
            kept = batch.drop_columns(["content"]).take(pa.array(which, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names, pa.string()), pa.array(types, pa.string())], names=[*kept.schema.names, "field", "json_type"])

    return run
