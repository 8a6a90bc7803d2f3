"""Minimal CSS support for the properties that control text visibility and layout."""

import re
from collections import defaultdict

from tiffin.llm.html_tree import BLOCK_TAGS, Element

# Elements whose content is not rendered by a browser with scripting enabled.
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_PREFORMATTED_TAGS = frozenset(("pre", "textarea", "xmp"))
_BLOCK_DISPLAY_TAGS = BLOCK_TAGS | {
    "caption",
    "legend",
    "optgroup",
    "option",
    "textarea",
}

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)([^;]*+)"
)
_SIMPLE_SELECTOR = re.compile(r"([a-zA-Z][\w-]*+)?([.#][\w-]++)?")
_INLINE_SPECIFICITY = 1000


class Styles:
    """A page's CSS rules with simple selectors, such as ``p``, ``.ad`` or ``div#top``.

    Other selectors and conditional rules are ignored, which errs on the side of keeping text visible.
    """

    def __init__(self, stylesheets: list[str]):
        self._rules = defaultdict(dict)
        for order, (selectors, block) in enumerate(
            rule for sheet in stylesheets for rule in _parse_top_level_rules(sheet)
        ):
            declarations = _parse_declarations(block)
            for selector in selectors.split(",") if declarations else ():
                if match := _SIMPLE_SELECTOR.fullmatch(selector.strip()):
                    tag = (match[1] or "").lower()
                    qualifier = match[2] or ""
                    specificity = bool(tag) + {"": 0, ".": 10, "#": 100}[qualifier[:1]]
                    for key, value in declarations.items():
                        self._rules[tag + qualifier][key] = (specificity, order, value)

    def of(self, element: Element) -> dict[str, str]:
        """Resolve the element's ``display``, plus its ``visibility`` and ``white-space`` unless they are inherited."""
        tag, attributes = element.tag, element.attributes
        if (
            tag in NON_RENDERED_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        ):
            return {"display": "none"}
        style = {"display": "block" if tag in _BLOCK_DISPLAY_TAGS else "inline"}
        if tag in _PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        if self._rules or "style" in attributes:
            style.update(
                (name, value) for _, (*_, value), name in sorted(self._cascade(element))
            )
        return style

    def _cascade(self, element: Element) -> list[tuple]:
        """Return the matching declarations as tuples that sort by importance, specificity and source order."""
        attributes = element.attributes
        qualifiers = [
            "",
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        ]
        rules = [
            self._rules.get(tag + qualifier, {})
            for qualifier in qualifiers
            for tag in ("", element.tag)
            if tag + qualifier
        ]
        inline_declarations = _parse_declarations(attributes.get("style", ""))
        rules.append(
            {
                key: (_INLINE_SPECIFICITY, 0, value)
                for key, value in inline_declarations.items()
            }
        )
        return [
            (is_important, ranked_value, name)
            for rule in rules
            for (name, is_important), ranked_value in rule.items()
        ]


def _parse_declarations(block: str) -> dict[tuple[str, bool], str]:
    """Parse a declaration block into values keyed by (property, is_important)."""
    return {
        (name, "important" in rest): value
        for name, value, rest in _DECLARATION.findall(block.lower())
    }


def _parse_top_level_rules(stylesheet: str) -> list[tuple[str, str]]:
    tokens = re.split(r"([{}])", _COMMENT.sub("", stylesheet))
    rules, depth = [], 0
    for i in range(1, len(tokens), 2):
        if tokens[i] == "{" and depth == 0:
            rules.append((tokens[i - 1].rpartition(";")[2], tokens[i + 1]))
        depth = depth + 1 if tokens[i] == "{" else max(0, depth - 1)
    return [rule for rule in rules if "@" not in rule[0]]
