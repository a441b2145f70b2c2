"""Reading stored HTML pages the way a browser would, one page at a time.

The standard library's ``html.parser`` tokenises (it already treats script and
style content as text, not markup, and decodes entities); a small tree builder
adds the implied end tags that matter for infoboxes and lists: a cell ends at
the next cell, row or table end, a row at the next row, a list item at the
next list item.  These are per-row helpers; the jobs in
:mod:`cadenza.operators.pages` run them over partitions with ``mapInPandas``.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr"}
CELL = {"td", "th"}
ROW_GROUP = {"tbody", "thead", "tfoot"}
RAW_TEXT = {"script", "style"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def text(self) -> str:
        """All text inside, concatenated; script and style content excluded."""
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT:
                stack.extend(reversed(node.children))
        return "".join(out)

    def elements(self):
        """Descendant elements in document (start-tag) order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _close_to(self, targets: set, boundary: set) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in targets:
                del self.stack[i:]
                return
            if tag in boundary:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CELL:
            self._close_to(CELL, {"tr", "table"} | ROW_GROUP)
        elif tag == "tr":
            self._close_to({"tr"}, {"table"} | ROW_GROUP)
        elif tag in ROW_GROUP:
            self._close_to(ROW_GROUP, {"table"})
        elif tag == "li":
            self._close_to({"li"}, {"ul", "ol", "table", "td", "th"})
        elif tag == "p":
            self._close_to({"p"}, {"div", "table", "td", "th", "li", "ul", "ol", "body"})
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        # A stray end tag never closes the cell or table around it.
        boundary = set() if tag == "table" else {"table"} if tag in CELL | {"tr"} | ROW_GROUP else CELL | {"table"}
        self._close_to({tag}, boundary)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def first_table_with_class(doc: Node, token: str) -> Node | None:
    for el in doc.elements():
        if el.tag == "table" and token in el.classes():
            return el
    return None


def next_sibling(node: Node, tag: str) -> Node | None:
    siblings = node.parent.children if node.parent else []
    after = False
    for s in siblings:
        if s is node:
            after = True
        elif after and isinstance(s, Node) and s.tag == tag:
            return s
    return None


def next_in_document(doc: Node, node: Node, tag: str) -> Node | None:
    seen = False
    for el in doc.elements():
        if el is node:
            seen = True
        elif seen and el.tag == tag:
            return el
    return None


def infobox_items(html: str | None, table_class: str = "infobox", label: str = "genre") -> list[str]:
    """Texts of every ``a`` and ``span`` in the cell beside the first header
    whose text contains ``label`` (any case), in the first infobox table."""
    doc = parse(html)
    table = first_table_with_class(doc, table_class)
    if table is None:
        return []
    header = next((el for el in table.elements()
                   if el.tag == "th" and label.lower() in el.text().lower()), None)
    if header is None:
        return []
    cell = next_sibling(header, "td")
    if cell is None:
        return []
    return [el.text().strip() for el in cell.elements() if el.tag in ("a", "span")]


def infobox_text(html: str | None, table_class: str = "infobox", label: str = "Genres") -> str | None:
    """All text of the first ``td`` after the header whose text is exactly
    ``label``, in the first infobox table, stripped.  A miss gives None."""
    doc = parse(html)
    table = first_table_with_class(doc, table_class)
    if table is None:
        return None
    header = next((el for el in table.elements() if el.tag == "th" and el.text() == label), None)
    if header is None:
        return None
    cell = next_in_document(doc, header, "td")
    return None if cell is None else cell.text().strip()


def element_texts(html: str | None, tags: tuple = ("li", "td")) -> list[str]:
    """Stripped, lower-cased text of each listed element in document order."""
    return [el.text().strip().lower() for el in parse(html).elements() if el.tag in tags]
