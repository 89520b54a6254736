"""HTML page tokenizer run inside executor tasks.

A page becomes a handful of positioned blocks; the advisory rules themselves
(which heading opens a location, which label is pending, which list item is an
entry) are applied afterwards by Spark window functions over these blocks.

The tree follows the forgiving rules of the standard library's ``html.parser``:
an end tag closes the most recent open element of that name (and everything
opened inside it), an end tag with no open element is ignored, void elements
never take children, and nothing is closed implicitly. Text inside ``script``,
``style`` and ``template`` is raw text, so markup written there is no element.

Block kinds (one output row each):
    h2   every h2 in document order: pos, attr_id (NULL when absent), text
    p    every p at any depth in document order: pos, text
    li   every li at any depth in document order: pos, text
    sec  per h2 carrying an id (section ``pos``): the heading itself (sub = 0),
         then each following sibling h3, h4, strong and p up to the next h2 with a
         non-empty id (sub = 1, 2, ...), and for a sibling ul/ol one row per li
         inside it (same sub, sub2 = 1, 2, ...)
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd

BLOCK_SCHEMA = (
    "page_id bigint, kind string, pos int, sub int, sub2 int, tag string, attr_id string, text string"
)

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr", "basefont", "bgsound",
    "command", "frame", "image", "isindex", "nextid", "spacer",
})
# Elements whose text is not page text.
HIDDEN_TEXT = frozenset({"script", "style", "template", "rt", "rp"})
SECTION_SIBLINGS = frozenset({"h3", "h4", "strong", "p"})
LISTS = frozenset({"ul", "ol"})


class _Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent


def _attrs(pairs):
    """Attribute map; a name given without a value has the empty value."""
    return {k: ("" if v is None else v) for k, v in pairs}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("#document", {}, None)
        self.stack = [self.root]
        self.text = []

    def _flush(self):
        if self.text:
            self.stack[-1].children.append("".join(self.text))
            self.text = []

    def handle_starttag(self, tag, attrs):
        self._flush()
        el = _Element(tag, _attrs(attrs), self.stack[-1])
        self.stack[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._flush()
        self.stack[-1].children.append(_Element(tag, _attrs(attrs), self.stack[-1]))

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        self.text.append(data)

    def handle_comment(self, data):
        self._flush()

    def close(self):
        super().close()
        self._flush()


def parse(html: str) -> _Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def element_text(el: _Element) -> str:
    """Text nodes of an element, each stripped, empty ones skipped, joined by one space."""
    parts = []
    todo = [el]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            s = node.strip()
            if s:
                parts.append(s)
        elif node is el or node.tag not in HIDDEN_TEXT:
            todo.extend(reversed(node.children))
    return " ".join(parts)


def _walk(root: _Element):
    todo = list(reversed(root.children))
    while todo:
        node = todo.pop()
        if isinstance(node, _Element):
            yield node
            todo.extend(reversed(node.children))


def _descendants(el: _Element, tag: str):
    for node in _walk(el):
        if node.tag == tag:
            yield node


def page_blocks(page_id: int, html: str) -> list[tuple]:
    """All blocks of one page, as tuples in ``BLOCK_SCHEMA`` order."""
    root = parse(html)
    rows = []
    counts = {"h2": 0, "p": 0, "li": 0}
    sections = []
    for el in _walk(root):
        if el.tag in counts:
            counts[el.tag] += 1
            pos = counts[el.tag]
            attr_id = el.attrs.get("id") if el.tag == "h2" else None
            rows.append((page_id, el.tag, pos, None, None, el.tag, attr_id, element_text(el)))
            if el.tag == "h2" and "id" in el.attrs:
                sections.append(el)
    for s_pos, h2 in enumerate(sections, start=1):
        attr_id = h2.attrs.get("id")
        rows.append((page_id, "sec", s_pos, 0, 0, "h2", attr_id, element_text(h2)))
        siblings = h2.parent.children
        start = next(i for i, c in enumerate(siblings) if c is h2) + 1
        sub = 0
        for sib in siblings[start:]:
            if isinstance(sib, str):
                continue
            if sib.tag == "h2" and sib.attrs.get("id"):
                break
            sub += 1
            if sib.tag in SECTION_SIBLINGS:
                rows.append((page_id, "sec", s_pos, sub, 0, sib.tag, None, element_text(sib)))
            elif sib.tag in LISTS:
                for j, li in enumerate(_descendants(sib, "li"), start=1):
                    rows.append((page_id, "sec", s_pos, sub, j, "li", None, element_text(li)))
    return rows


_COLUMNS = ["page_id", "kind", "pos", "sub", "sub2", "tag", "attr_id", "text"]


def tokenize_batches(batches):
    """``mapInPandas`` body: (page_id, html) batches in, block batches out."""
    for pdf in batches:
        rows = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            rows.extend(page_blocks(int(page_id), html))
        out = pd.DataFrame.from_records(rows, columns=_COLUMNS)
        for c in ("pos", "sub", "sub2"):
            out[c] = out[c].astype("Int32")
        out["page_id"] = out["page_id"].astype("int64")
        yield out
