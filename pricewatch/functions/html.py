"""Field extraction from landed product pages.

A page is read once with the standard library's ``html.parser``; each field is
described by a :class:`FieldRule` (tag, id or class tokens, an optional ancestor
rule, and a text mode). The first element in document order that satisfies a
rule wins. Entities are decoded, tag names are case-insensitive, ids and class
tokens compare exactly, and text inside ``script``, ``style`` and comments is
neither markup nor text.

This is the only per-row Python of the price jobs. It runs inside
``mapInPandas`` (see :mod:`pricewatch.operators.collection`), one pass per page.
"""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that never have content, so they never open a nesting level.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass(frozen=True)
class FieldRule:
    """How to find one field on a page.

    ``tag``: element name. ``elem_id``: exact id, or None. ``classes``: class
    tokens that must all be present. ``inside``: an outer rule the element must
    lie within. ``join``: ``"pieces"`` strips every text piece and joins them
    with nothing; ``"whole"`` joins the text as it is and strips the ends.
    ``default``: value when no element matches.
    """

    tag: str
    elem_id: str | None = None
    classes: tuple[str, ...] = ()
    inside: "FieldRule | None" = None
    join: str = "pieces"
    default: str = "N/A"

    def matches(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag != self.tag:
            return False
        if self.elem_id is not None and attrs.get("id") != self.elem_id:
            return False
        if self.classes:
            tokens = set((attrs.get("class") or "").split())
            if not all(c in tokens for c in self.classes):
                return False
        return True


class _Capture:
    """Text collection for one matched element."""

    __slots__ = ("at", "pieces")

    def __init__(self, at: int):
        self.at = at  # place among the open elements
        self.pieces: list[str] = []


class _PageReader(HTMLParser):
    """One pass over a page, filling every rule's value."""

    def __init__(self, rules: list[FieldRule]):
        super().__init__(convert_charrefs=True)
        self.rules = rules
        self.values: list[str | None] = [None] * len(rules)
        self.captures: list[_Capture | None] = [None] * len(rules)
        # An end tag closes the most recent open element of its name and all opened since.
        self.open: list[str] = []
        # Per rule with an ancestor condition: places of the open elements that satisfy it.
        self.open_scopes: list[list[int]] = [[] for _ in rules]
        self.in_text = False

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        self._start(tag, dict(attrs), opens=False)

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        self._start(tag, dict(attrs), opens=tag not in VOID_TAGS)

    def handle_comment(self, data):
        self.in_text = False

    def handle_decl(self, decl):
        self.in_text = False

    def handle_pi(self, data):
        self.in_text = False

    def _start(self, tag, attrs, opens):
        for i, rule in enumerate(self.rules):
            if self.captures[i] is not None or self.values[i] is not None:
                continue
            if (rule.inside is None or self.open_scopes[i]) and rule.matches(tag, attrs):
                if opens:
                    self.captures[i] = _Capture(len(self.open))
                else:
                    self._finish(i, [])
            elif rule.inside is not None and opens and rule.inside.matches(tag, attrs):
                self.open_scopes[i].append(len(self.open))
        if opens:
            self.open.append(tag)

    def handle_endtag(self, tag):
        self.in_text = False
        if tag not in self.open:
            return
        at = len(self.open) - 1 - self.open[::-1].index(tag)
        del self.open[at:]
        for i, cap in enumerate(self.captures):
            if cap is not None and cap.at >= at:
                self.captures[i] = None
                self._finish(i, cap.pieces)
            while self.open_scopes[i] and self.open_scopes[i][-1] >= at:
                self.open_scopes[i].pop()

    def handle_data(self, data):
        if self.cdata_elem is not None:
            return
        # The parser may deliver one run of text in several calls (around a bare
        # "<", for example); a text piece ends only at a tag or a comment.
        for cap in self.captures:
            if cap is not None:
                if self.in_text and cap.pieces:
                    cap.pieces[-1] += data
                else:
                    cap.pieces.append(data)
        self.in_text = True

    def _finish(self, i: int, pieces: list[str]):
        if self.rules[i].join == "pieces":
            self.values[i] = "".join(p.strip() for p in pieces)
        else:
            self.values[i] = "".join(pieces).strip()

    def read(self, html: str) -> list[str]:
        self.feed(html)
        self.close()
        # An element still open at the end of the page ends with the page.
        for i, cap in enumerate(self.captures):
            if cap is not None:
                self._finish(i, cap.pieces)
        return [v if v is not None else r.default for v, r in zip(self.values, self.rules)]


def extract_fields(html: str | None, rules: list[FieldRule]) -> list[str]:
    """Values of ``rules`` on one page; defaults where nothing matches."""
    if html is None:
        return [r.default for r in rules]
    return _PageReader(rules).read(html)
