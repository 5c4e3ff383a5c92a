"""Flatten the nested collections in a page."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from viewledger.functions.json_bodies import STRING_PATTERN
from viewledger.schemas import INT, TEXT, columns

_NODES_SCHEMA = ArrayType(
    columns(
        **dict.fromkeys(["id", "title", "parent_id"], TEXT),
        **dict.fromkeys(["depth", "children", "height", "opens", "closes"], INT),
    )
)
_TOKEN_PATTERN = re.compile(rf"{STRING_PATTERN}|[{{}}\[\]]|[\w.+-]+")


def collection_nodes(payload: Column | str) -> Column:
    """Flatten all collections in a valid page's payload, at any depth, into an array of nodes.

    Each node has `id`, `title`, `parent_id`, `depth`, `children` (child count) and `height`
    (subtree height). `opens` and `closes` are its entry and exit steps in a depth-first traversal,
    so all its descendants fall between them (nested set model).

    Spark's JSON functions would reparse each subtree at every level and are limited to a few
    hundred levels, so this runs in Python in a single pass without recursion.
    """
    arrow_type = to_arrow_type(_NODES_SCHEMA)

    def flatten(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [_walk(_parse(text or "{}")) for text in payloads.to_pylist()], arrow_type
        )

    return arrow_udf(flatten, _NODES_SCHEMA)(payload)


def _parse(document: str) -> dict:
    """Parse a well-formed JSON object, keeping numbers and booleans as strings."""
    stack = [[]]
    for token in _TOKEN_PATTERN.findall(document):
        if token in "{[":
            stack.append([])
        elif token in "}]":
            items = stack.pop()
            stack[-1].append(
                dict(zip(items[::2], items[1::2])) if token == "}" else items
            )
        else:
            stack[-1].append(json.loads(token) if token[0] in '"n' else token)
    return stack[0][0]


def _walk(payload: dict) -> list[dict]:
    nodes, step = [], 0
    stack = [({"id": None, "height": 0}, _child_collections(payload))]
    while stack:
        (parent, unvisited), step = stack[-1], step + 1
        if unvisited:
            collection = unvisited.pop()
            children = _child_collections(collection)
            node = {name: _text(collection.get(name)) for name in ("id", "title")}
            node |= {
                "parent_id": parent["id"],
                "depth": len(stack),
                "children": len(children),
            }
            nodes.append(node | {"height": 0, "opens": step})
            stack.append((nodes[-1], children))
        else:
            parent["closes"] = step
            stack.pop()
            for ancestor, _ in stack[-1:]:
                ancestor["height"] = max(ancestor["height"], parent["height"] + 1)
    return nodes


def _child_collections(collection: dict) -> list[dict]:
    """Return the direct children in reverse order. Non-object entries become empty dicts."""
    children = collection.get("collection")
    entries = reversed(children) if isinstance(children, list) else []
    return [entry if isinstance(entry, dict) else {} for entry in entries]


def _text(value: object) -> str | None:
    # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
    return value.encode(errors="replace").decode() if isinstance(value, str) else None
