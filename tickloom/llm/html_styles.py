"""Resolve element visibility and layout from browser defaults, style sheets and inline styles."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

from tickloom.llm.html_selectors import (
    Ancestry,
    SelectorStep,
    get_selector_keys,
    parse_selectors,
)
from tickloom.llm.html_tree import BLOCKS, CELLS, ROW_GROUPS, Element

# Default styles of a browser with scripting enabled.
_NOT_RENDERED = (
    """audio canvas datalist desc iframe metadata noembed noframes noscript rp
    script style template title video""".split()
)
_DEFAULTS = {
    **dict.fromkeys(
        [*BLOCKS, *ROW_GROUPS, *CELLS, "tr", "caption", "option"], {"display": "block"}
    ),
    **dict.fromkeys(_NOT_RENDERED, {"display": "none"}),
    **dict.fromkeys(
        ["listing", "plaintext", "pre", "textarea", "xmp"],
        {"display": "block", "white-space": "pre"},
    ),
}
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align|list-style(?:-type)?)"
    r"\s*+:\s*+([a-z-]++)[^;!]*+(!\s*important)?"
)
_SCREEN_MEDIA_QUERIES = frozenset(("", "all", "screen", "only screen", "not print"))


def _parse_declarations(block: str) -> list[tuple[str, str, bool]]:
    matches = _DECLARATION.findall(block.lower())
    return [
        (name.removesuffix("-type"), value, bool(important))
        for name, value, important in matches
    ]


def _matches_all_screens(media: str) -> bool:
    return any(
        " ".join(query.split()) in _SCREEN_MEDIA_QUERIES
        for query in media.lower().split(",")
    )


def _iter_screen_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declarations of each rule that applies to all screen sizes."""
    prelude_stack: list[str] = []
    parts = re.split(r"([{}])", re.sub(r"/\*.*?(?:\*/|\Z)", "", sheet, flags=re.DOTALL))
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            if (
                prelude_stack
                or prelude[:6].lower() != "@media"
                or not _matches_all_screens(prelude[6:])
            ):
                prelude_stack.append(prelude)
        elif prelude_stack:
            prelude = prelude_stack.pop()
            if not prelude_stack and not prelude.startswith("@"):
                yield prelude, text


class Styles:
    """An index of a page's CSS rules, built from (media query, style sheet) pairs."""

    def __init__(self, sheets: Iterable[tuple[str, str]]) -> None:
        self._steps: dict[str, list[SelectorStep]] = defaultdict(list)
        self._effects: dict[SelectorStep, tuple] = {}
        screen_sheets = (
            sheet for media, sheet in sheets if _matches_all_screens(media)
        )
        rules = (rule for sheet in screen_sheets for rule in _iter_screen_rules(sheet))
        for order, (selectors, block) in enumerate(rules):
            declarations = _parse_declarations(block)
            for steps, specificity in (
                parse_selectors(selectors) if declarations else ()
            ):
                self._effects[steps[-1]] = specificity, order, declarations
                for step in steps:
                    self._steps[step.key()].append(step)

    def _match(self, element: Element, ancestry: Ancestry) -> Ancestry:
        if not self._steps:
            return ancestry
        keys = get_selector_keys(element)
        candidates = (step for key in keys for step in self._steps.get(key, ()))
        matched = frozenset(step for step in candidates if step.fits(keys, ancestry))
        return Ancestry(
            matched, ancestry.ancestors | matched if matched else ancestry.ancestors
        )

    def of(
        self, element: Element, ancestry: Ancestry
    ) -> tuple[dict[str, str], Ancestry]:
        """Return the element's cascaded style, without inheritance, and its children's ancestry."""
        attributes = element.attributes
        style = _DEFAULTS.get(element.tag, {})
        if style.get("display") == "none":
            return style, ancestry
        if (
            "hidden" in attributes
            or element.tag == "dialog"
            and "open" not in attributes
        ):
            style = style | {"display": "none"}
        child_ancestry = self._match(element, ancestry)
        matched_rules = sorted(
            self._effects[step]
            for step in child_ancestry.parent
            if step in self._effects
        )
        declarations = [
            declaration for *_, block in matched_rules for declaration in block
        ]
        if "style" in attributes:
            declarations += _parse_declarations(attributes["style"])
        by_importance = sorted(declarations, key=lambda declaration: declaration[2])
        return style | {name: value for name, value, _ in by_importance}, child_ancestry
