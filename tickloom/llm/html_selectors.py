"""CSS selector parsing and top-down matching, which avoids revisiting each element's ancestors.

Supports tags, ``*``, classes, ids, ``[name]``, ``[name=value]`` and ``:not`` of any one of these,
with descendant and child (``>``) combinators. Unsupported selectors match nothing, so they can't
hide text by mistake.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tickloom.llm.html_tree import Element

_TAG = r"(?:[a-zA-Z][\w-]*+|\*)"
_ATTRIBUTE_SELECTOR = (
    r"""(?:[.#][\w-]++|\[[\w-]++(?:=(?:"[^"]*+"|'[^']*+'|[\w-]++))?\])"""
)
_SIMPLE_SELECTOR = re.compile(rf"(:not\()?({_TAG}|{_ATTRIBUTE_SELECTOR})")
_QUALIFIER = rf"(?:{_ATTRIBUTE_SELECTOR}|:not\((?:{_TAG}|{_ATTRIBUTE_SELECTOR})\))"
_COMPOUND = re.compile(rf"(^|(?!^)\s*+>\s*+|\s++)({_TAG}{_QUALIFIER}*+|{_QUALIFIER}++)")


class Ancestry(NamedTuple):
    """The selector steps matched by an element's parent, and those matched by any ancestor."""

    parent: frozenset[SelectorStep] = frozenset()
    ancestors: frozenset[SelectorStep] = frozenset()


@dataclass(frozen=True, eq=False)
class SelectorStep:
    """A compound selector, linked to the step (``before``) that a parent or ancestor must match."""

    wanted: frozenset[str]
    unwanted: frozenset[str]
    before: SelectorStep | None
    is_child: bool

    def key(self) -> str:
        """Return a required key to index on, preferring ids and classes as the most selective."""
        return min(self.wanted, default="*", key=lambda name: (name == "*", name))

    def fits(self, keys: set[str], ancestry: Ancestry) -> bool:
        """Check whether an element's keys and ancestry match the selector up to this step."""
        matched_steps = ancestry.parent if self.is_child else ancestry.ancestors
        ancestry_matches = self.before is None or self.before in matched_steps
        return (
            ancestry_matches and self.wanted <= keys and self.unwanted.isdisjoint(keys)
        )


def get_selector_keys(element: Element) -> set[str]:
    """Return the keys of all simple selectors that match the element."""
    attributes = element.attributes
    return {
        "*",
        element.tag,
        f"#{attributes.get('id', '')}",
        *(f".{name}" for name in attributes.get("class", "").split()),
        *(f"[{name}]" for name in attributes),
        *(f"[{name}={value}]" for name, value in attributes.items()),
    }


def _to_selector_key(selector: str) -> str:
    """Normalize a simple selector to the format used by ``get_selector_keys``."""
    if selector[0] in ".#":
        return selector
    name, equals, value = selector.partition("=")
    if value.startswith(("'", '"')):
        value = f"{value[1:-2]}]"
    return name.lower() + equals + value


def _split_selector_list(selectors: str) -> Iterator[str]:
    """Split a selector list on commas, ignoring those inside brackets or parentheses."""
    depth, start = 0, 0
    for delimiter in re.finditer(r"[,()\[\]]", selectors):
        depth += (delimiter[0] in "([") - (delimiter[0] in ")]")
        if delimiter[0] == "," and not depth:
            yield selectors[start : delimiter.start()].strip()
            start = delimiter.end()
    yield selectors[start:].strip()


def parse_selectors(
    selectors: str,
) -> Iterator[tuple[list[SelectorStep], tuple[int, ...]]]:
    """Yield the steps and specificity of each supported selector in a selector list."""
    for selector in _split_selector_list(selectors):
        steps, prefixes, offset = [], [], 0
        while compound := _COMPOUND.match(selector, offset):
            simple_selectors, offset = (
                _SIMPLE_SELECTOR.findall(compound[2]),
                compound.end(),
            )
            required = frozenset(
                _to_selector_key(sel)
                for negated, sel in simple_selectors
                if not negated
            )
            excluded = frozenset(
                _to_selector_key(sel) for negated, sel in simple_selectors if negated
            )
            steps.append(
                SelectorStep(
                    required, excluded, steps[-1] if steps else None, ">" in compound[1]
                )
            )
            prefixes += [sel[0] for _, sel in simple_selectors if sel != "*"]
        if steps and offset == len(selector):
            yield steps, (
                prefixes.count("#"),
                prefixes.count(".") + prefixes.count("["),
                len(prefixes),
            )
