"""Fields of repeated records on web pages, by a list of extraction rules.

A new page layout needs new rules, not new code.  Each page is parsed once, and every record is
walked once for all rules together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

from cinedex.operators.html import Node, iter_elements, matches, parse, text
from cinedex.session import ship_package


@dataclass(frozen=True)
class Selector:
    """An element by name and classes, optionally within another one.

    One class must be among the element's classes; several must equal them in order.
    """

    tag: str
    classes: tuple[str, ...] = ()
    inside: Selector | None = None

    def matches(self, node: Node) -> bool:
        return matches(node, self.tag, self.classes)


@dataclass(frozen=True)
class Rule:
    """What to read into ``field``: the ``match``-th element of the selector, or all joined by a comma if None."""

    field: str
    selector: Selector
    match: int | None = 0
    default: str | None = None

    def value(self, found: list[Node]) -> str | None:
        if self.match is not None:
            found = found[self.match:self.match + 1]
        return ", ".join(text(node).strip() for node in found) if found else self.default


def _chain(selector: Selector) -> list[Selector]:
    """The selector's elements from the outermost to the innermost."""
    return ([] if selector.inside is None else _chain(selector.inside)) + [selector]


def read_record(record: Node, rules: Sequence[Rule]) -> list[str | None]:
    """The value of every rule in one record, from one walk in document order."""
    chains = [_chain(rule.selector) for rule in rules]
    found: list[list[Node]] = [[] for _ in rules]
    todo = [(child, (0,) * len(rules)) for child in reversed(record.children)]
    while todo:
        node, depth = todo.pop()
        if isinstance(node, str):
            continue
        below = list(depth)
        for i, chain in enumerate(chains):
            if chain[-1].matches(node) and depth[i] == len(chain) - 1:
                found[i].append(node)
            elif depth[i] < len(chain) - 1 and chain[depth[i]].matches(node):
                below[i] += 1
        todo.extend((child, tuple(below)) for child in reversed(node.children))
    return [rule.value(nodes) for rule, nodes in zip(rules, found)]


def harvest_by_rules(pages: DataFrame, record: Selector, rules: Sequence[Rule]) -> DataFrame:
    """One row per page, record and rule: ``page_id``, ``record_pos`` from 0, ``field`` and ``value``.

    ``pages`` needs ``page_id`` and ``html``.  Comments and scripts hold no elements, and unclosed tags are
    tolerated.  Null pages and pages without records give no rows.
    """
    ship_package(pages.sparkSession)
    fields = [rule.field for rule in rules]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for page_id, html in zip(pdf["page_id"], pdf["html"]):
                if html is None:
                    continue
                root = parse(html)
                records = [n for n in iter_elements(root) if record.matches(n)]
                for pos, node in enumerate(records):
                    rows += [(page_id, pos, field, value) for field, value in zip(fields, read_record(node, rules))]
            if rows:
                yield pd.DataFrame(rows, columns=["page_id", "record_pos", "field", "value"])

    return pages.select("page_id", "html").mapInPandas(run, "page_id bigint, record_pos int, field string, value string")
