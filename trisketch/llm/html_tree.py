"""Parse a web page into an element tree, inferring omitted optional tags."""

import html
import re
from collections import defaultdict
from collections.abc import Set
from itertools import islice


def tag_set(names: str) -> frozenset[str]:
    """Split whitespace-separated tag names into a set."""
    return frozenset(names.split())


# The element categories below follow the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main menu nav ol p plaintext pre search section
    summary table ul xmp"""
)
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set("iframe noembed noframes noscript script style xmp")
_ESCAPABLE_TEXT_TAGS = tag_set("textarea title")
_FORMATTING_TAGS = tag_set("a b big code em font i nobr s small strike strong tt u")
_FOREIGN_TAGS = tag_set("math svg")
_INTEGRATION_POINT_TAGS = tag_set("desc foreignobject mi mn mo ms mtext title")
_FOREIGN_BREAKOUT_TAGS = HEADING_TAGS | tag_set(
    """b big blockquote br center code dd div dl dt em embed hr i img li listing menu meta nobr ol p
    pre ruby s small span strike strong sub sup table tt u ul var"""
)
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
_DEFAULT_SCOPE = CELL_TAGS | tag_set(
    "applet button caption marquee object table template"
)
_TABLE_SCOPE = tag_set("table template")
_LIST_SCOPE = _DEFAULT_SCOPE | tag_set("ol ul")
_STRUCTURAL_TAGS = BLOCK_TAGS | _DEFAULT_SCOPE | _TABLE_PART_TAGS
_ITEM_SCOPE = _STRUCTURAL_TAGS - tag_set("address div p")
# These tags only wrap or describe other elements, so they create no tree nodes.
_IMPLIED_TAGS = tag_set("colgroup head html body")
# Maximum open blocks that browsers move out of a misnested formatting element (adoption agency algorithm).
_MAX_ADOPTED_BLOCKS = 8

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_AUTO_CLOSE_RULES = {
    "a": (tag_set("a"), _STRUCTURAL_TAGS),
    "button": (tag_set("button"), _DEFAULT_SCOPE),
    "dd": (tag_set("dd dt"), _ITEM_SCOPE),
    "dt": (tag_set("dd dt"), _ITEM_SCOPE),
    "li": (tag_set("li"), _ITEM_SCOPE),
    "optgroup": (tag_set("optgroup"), _STRUCTURAL_TAGS),
    "option": (tag_set("option"), _STRUCTURAL_TAGS),
    "rp": (tag_set("rp rt"), _STRUCTURAL_TAGS),
    "rt": (tag_set("rp rt"), _STRUCTURAL_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I)
    for tag in _RAW_TEXT_TAGS | _ESCAPABLE_TEXT_TAGS
}
_TEXT_END_PATTERNS["plaintext"] = re.compile(r"\Z")


class Element:
    """An HTML element with a tag, attributes and children (elements or text nodes)."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


def parse_html(page: str) -> Element:
    """Parse any string into a ``body`` element, skipping comments, declarations and unmatched end tags."""
    builder, offset = _TreeBuilder(), 0
    page = page.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
    page = page.replace("\r\n", "\n").replace("\r", "\n")
    while markup := _MARKUP_PATTERN.search(page, offset):
        if markup.start() > offset:
            builder.text(_unescape(page[offset : markup.start()]))
        is_end_tag, name, attributes = markup.groups()
        offset = markup.end()
        if is_end_tag:
            builder.end(name.lower())
        elif name:
            tag = name.lower()
            is_self_closing = attributes.endswith("/")
            if (
                builder.start(tag, _parse_attributes(attributes), is_self_closing)
                and tag in _TEXT_END_PATTERNS
            ):
                content = page[
                    offset : _TEXT_END_PATTERNS[tag].search(page, offset).start()
                ]
                builder.text(
                    _unescape(content) if tag in _ESCAPABLE_TEXT_TAGS else content
                )
                offset += len(content)
    if offset < len(page):
        builder.text(_unescape(page[offset:]))
    return builder.body


def _parse_attributes(source: str) -> dict[str, str]:
    matches = _ATTRIBUTE_PATTERN.findall(source) if source else ()
    return {name.lower(): _unescape(a or b or c) for name, a, b, c in reversed(matches)}


def _unescape(text: str) -> str:
    if "&#" in text:
        # Truncate to avoid Python's int conversion limit; eight digits already exceed the Unicode range.
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return html.unescape(text)


class _TreeBuilder:
    """Maintains the stack of open elements and applies the rules for opening and closing them."""

    def __init__(self) -> None:
        self.body = Element("body", {})
        # Removed formatting elements leave a None placeholder, never at the top, to keep depths stable.
        self._stack: list[Element | None] = [self.body]
        # Stack depths of open elements by tag, to avoid scanning a deep stack.
        self._open: defaultdict[str, list[int]] = defaultdict(list)
        self._interrupted: dict[str, dict[str, str]] = {}

    def text(self, text: str) -> None:
        if text.isspace() and self._stack[-1].tag in _TABLE_CONTAINER_TAGS:
            return
        if self._stack[-1].tag not in _TEXT_END_PATTERNS:
            self._resume_formatting()
        self._append(text)

    def start(
        self, tag: str, attributes: dict[str, str], is_self_closing: bool
    ) -> bool:
        """Handle a start tag and return whether its element remains open."""
        if tag in _IMPLIED_TAGS:
            if tag in ("html", "body"):
                self.body.attributes = attributes | self.body.attributes
            return False
        if tag in _TABLE_PART_TAGS:
            if not self._open["table"]:
                self.text(" ")
                return False
            self._prepare_table_for(tag)
        else:
            self._end_what_precedes(tag)
        if (
            tag in _VOID_TAGS
            or is_self_closing
            and (tag in _FOREIGN_TAGS or self._in_foreign())
        ):
            self._append(Element(tag, attributes))
            return False
        self._push(tag, attributes)
        return True

    def end(self, tag: str) -> None:
        if tag in _FORMATTING_TAGS and self._interrupted.pop(tag, None) is not None:
            return
        if tag == "br":
            self._append(Element(tag, {}))
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _DEFAULT_SCOPE)
        elif tag == "p":
            if not self._close({tag}, _DEFAULT_SCOPE):
                self._append(Element(tag, {}))
        elif not self._open[tag]:
            return
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag == "template":
            self._close({tag}, frozenset())
        elif tag in _STRUCTURAL_TAGS:
            self._close({tag}, _LIST_SCOPE if tag == "li" else _DEFAULT_SCOPE)
        elif not self._close({tag}, _STRUCTURAL_TAGS) and tag in _FORMATTING_TAGS:
            self._release(tag)

    def _in_foreign(self) -> bool:
        return bool(self._open["svg"] or self._open["math"])

    def _end_what_precedes(self, tag: str) -> None:
        while (
            tag in _FOREIGN_BREAKOUT_TAGS
            and self._in_foreign()
            and self._close(_FOREIGN_TAGS, _INTEGRATION_POINT_TAGS)
        ):
            pass
        if tag in _AUTO_CLOSE_RULES:
            self._interrupted.pop(tag, None)
            self._close(*_AUTO_CLOSE_RULES[tag])
        if tag not in BLOCK_TAGS:
            self._resume_formatting()
            return
        if self._open["p"]:
            self._close({"p"}, _DEFAULT_SCOPE)
        if tag in HEADING_TAGS and self._stack[-1].tag in HEADING_TAGS:
            self._pop()
        elif tag == "table" and self._stack[-1].tag in _TABLE_CONTAINER_TAGS:
            self._close({"table"}, _TABLE_SCOPE)

    def _prepare_table_for(self, tag: str) -> None:
        """Close any cell, row or row group that ``tag`` implicitly ends, and insert missing parents."""
        parent_tags = (
            _TABLE_CONTAINER_TAGS - {tag}
            if tag == "tr" or tag in CELL_TAGS
            else {"table"}
        )
        while self._stack[-1].tag not in parent_tags:
            self._pop()
        self._interrupted.clear()
        if self._stack[-1].tag == "table" and (tag == "tr" or tag in CELL_TAGS):
            self._push("tbody", {})
        if self._stack[-1].tag != "tr" and tag in CELL_TAGS:
            self._push("tr", {})

    def _depth_of(self, target_tags: Set[str], boundary_tags: Set[str]) -> int:
        """Return the depth of the innermost target element, or 0 if none is in scope."""
        if self._stack[-1].tag in target_tags:
            return len(self._stack) - 1
        depth = self._innermost(target_tags)
        return depth if depth and depth >= self._innermost(boundary_tags) else 0

    def _innermost(self, tags: Set[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._open.get(tag))), default=0
        )

    def _close(self, target_tags: Set[str], boundary_tags: Set[str]) -> bool:
        """Close an element and its descendants. Implicitly closed formatting elements reopen after it."""
        if not (depth := self._depth_of(target_tags, boundary_tags)):
            return False
        while len(self._stack) > depth:
            element = self._pop()
            if element.tag in _DEFAULT_SCOPE:
                self._interrupted.clear()
            elif element.tag in _FORMATTING_TAGS and len(self._stack) > depth:
                self._interrupted[element.tag] = element.attributes
        return True

    def _release(self, tag: str) -> None:
        """Close a formatting element opened outside the current block, leaving the block open.

        Its attributes move to clones that wrap the existing content, so later content is unaffected.
        """
        if not (depth := self._depth_of({tag}, _DEFAULT_SCOPE)):
            return
        attributes, self._stack[depth].attributes = self._stack[depth].attributes, {}
        open_elements = (
            filter(None, islice(self._stack, depth, None)) if attributes else ()
        )
        for i, element in enumerate(islice(open_elements, _MAX_ADOPTED_BLOCKS + 1)):
            skip_last_child = element is not self._stack[-1] and i < _MAX_ADOPTED_BLOCKS
            wrap_slice = slice(-1 if skip_last_child else None)
            clone = Element(tag, attributes)
            clone.children, element.children[wrap_slice] = element.children[
                wrap_slice
            ], [clone]
        self._stack[depth] = None
        self._open[tag].pop()

    def _resume_formatting(self) -> None:
        while self._interrupted:
            self._push(*self._interrupted.popitem())

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes)
        self._append(element)
        self._open[tag].append(len(self._stack))
        self._stack.append(element)

    def _pop(self) -> Element:
        element = self._stack.pop()
        self._open[element.tag].pop()
        while self._stack[-1] is None:
            self._stack.pop()
        return element

    def _append(self, node: Element | str) -> None:
        """Append to the current element. Invalid table content goes before the table (foster parenting)."""
        parent = self._stack[-1]
        if parent.tag in _TABLE_CONTAINER_TAGS and (
            isinstance(node, str) or node.tag not in _TABLE_PART_TAGS
        ):
            self._stack[self._open["table"][-1] - 1].children.insert(-1, node)
        else:
            parent.children.append(node)
