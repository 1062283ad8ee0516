"""A small HTML tree builder and serializer for captured listing pages.

It sits on the standard library's tokenizer (``html.parser``) and adds the
parts of the HTML5 tree-construction rules that decide where elements end on
real listing pages: void elements, implied ends of ``li``, ``p``, table rows
and cells, end tags that close what is still open inside them, comments, and
closing everything left open at the end of a truncated page. Inner HTML is
written back with the HTML5 fragment serialization rules.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr param keygen basefont bgsound frame".split()
)
RAW_TEXT = frozenset("style script xmp iframe noembed noframes plaintext noscript".split())
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li dd dt".split()
)
TABLE_SCOPE = frozenset(["table", "html", "template"])
# Where content other than table parts is moved out ("foster parented") to just before the table.
TABLE_BODY = frozenset(["table", "tbody", "thead", "tfoot", "tr"])
TABLE_PARTS = frozenset(
    "caption colgroup col tbody thead tfoot tr td th table script style template form input".split()
)
# Left open when something around them ends, these go on in what follows, up to the end of a table cell.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
CELLS = frozenset("table caption td th template object".split())
# Elements whose content is text with character references, never markup.
PLAIN_TEXT = frozenset(["textarea", "title"])
LIST_SCOPE = frozenset(["ol", "ul", "table", "html", "td", "th", "template"])
ASCII_WS = " \t\n\f\r"


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "text", "kind")

    def __init__(self, kind, tag=None, attrs=None, text=None, parent=None):
        self.kind = kind  # 'element', 'text', 'comment', 'doctype', 'document'
        self.tag = tag
        self.attrs = attrs or []
        self.children = []
        self.parent = parent
        self.text = text

    def attr(self, name):
        for k, v in self.attrs:
            if k == name:
                return "" if v is None else v
        return None

    def iter(self):
        """Elements of this subtree in document (pre-)order, self excluded."""
        stack = list(reversed(self.children))
        while stack:
            n = stack.pop()
            if n.kind == "element":
                yield n
                stack.extend(reversed(n.children))


class _Builder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", *PLAIN_TEXT)

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.doc = Node("document")
        self.stack = [self.doc]
        self.reopen = []

    def _open_index(self, tags, scope):
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in scope:
                return None
        return None

    def _close_to(self, i, ended=None):
        """Close the elements from ``i`` on; formatting ones other than ``ended`` go on afterwards."""
        closed = self.stack[i:]
        del self.stack[i:]
        if any(n.tag in CELLS for n in closed):
            self.reopen = []
        else:
            self.reopen = [n for n in closed if n.tag in FORMATTING and n is not ended] + self.reopen

    def _go_on(self):
        """Open again the formatting elements that were closed before their end tag."""
        if self.reopen and self.stack[-1].tag not in TABLE_BODY:
            again, self.reopen = self.reopen, []
            for n in again:
                node = Node("element", n.tag, n.attrs)
                self._append(node)
                self.stack.append(node)

    def _append(self, node):
        parent = self.stack[-1]
        node.parent = parent
        parent.children.append(node)

    def handle_starttag(self, tag, attrs):
        if tag in ("li",):
            i = self._open_index({"li"}, LIST_SCOPE)
            if i is not None:
                self._close_to(i)
        elif tag in ("dd", "dt"):
            i = self._open_index({"dd", "dt"}, LIST_SCOPE)
            if i is not None:
                self._close_to(i)
        elif tag in ("td", "th"):
            i = self._open_index({"td", "th"}, TABLE_SCOPE)
            if i is not None:
                self._close_to(i)
        elif tag == "tr":
            i = self._open_index({"tr", "td", "th"}, TABLE_SCOPE)
            if i is not None:
                self._close_to(i)
        elif tag in ("tbody", "thead", "tfoot"):
            i = self._open_index({"tbody", "thead", "tfoot", "tr", "td", "th"}, TABLE_SCOPE)
            if i is not None:
                self._close_to(i)
        elif tag == "option":
            if self.stack[-1].tag == "option":
                self.stack.pop()
        elif tag == "a":
            i = self._open_index({"a"}, frozenset(["table", "td", "th", "html"]))
            if i is not None:
                self._close_to(i, self.stack[i])
            self.reopen = [n for n in self.reopen if n.tag != "a"]
        if tag in CLOSES_P:
            i = self._open_index({"p"}, frozenset(["button", "table", "td", "th", "html"]))
            if i is not None:
                self._close_to(i)
        if tag not in CLOSES_P and tag not in TABLE_PARTS:
            self._go_on()
        first = {}
        for name, value in attrs:
            first.setdefault(name, value)
        node = Node("element", tag, list(first.items()))
        if self.stack[-1].tag in TABLE_BODY and tag not in TABLE_PARTS:
            self._foster(node)
        else:
            self._append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        # Only drawings and formulas have elements that end with their own tag.
        drawn = tag in ("svg", "math") or self._open_index({"svg", "math"}, CELLS) is not None
        self.handle_starttag(tag, attrs)
        if drawn:
            self.stack.pop()
        elif tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag(tag, [])
            return
        if tag == "p" and self._open_index({"p"}, frozenset(["button", "table", "td", "th", "html"])) is None:
            self.handle_starttag(tag, [])
        waiting = [n for n in self.reopen if n.tag == tag]
        if waiting:
            self.reopen.remove(waiting[-1])
            return
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                self._close_to(i, self.stack[i])
                return
            if tag not in ("table",) and t == "table":
                return

    def _foster(self, node):
        """Insert ``node`` before the innermost open table, as HTML5 does for misplaced content."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == "table":
                table = self.stack[i]
                parent = table.parent
                node.parent = parent
                parent.children.insert(parent.children.index(table), node)
                return
        self._append(node)

    def handle_data(self, data):
        if self.stack[-1].tag in PLAIN_TEXT:
            data = unescape(data)
        self._go_on()
        parent = self.stack[-1]
        if parent.tag in TABLE_BODY and data.strip(ASCII_WS):
            self._foster(Node("text", text=data))
            return
        if parent.children and parent.children[-1].kind == "text":
            parent.children[-1].text += data
        else:
            self._append(Node("text", text=data))

    def handle_comment(self, data):
        self._append(Node("comment", text=data))

    def handle_decl(self, decl):
        self._append(Node("doctype", text=decl))

    def unknown_decl(self, data):
        self._append(Node("comment", text="[" + data))


_TAG_START = re.compile(r"</?[A-Za-z]")


def _complete_tail(html: str) -> str:
    """Settle what a truncated document leaves open at its end, as HTML5 does.

    A tag cut off before its '>' is dropped, and a comment cut off before
    its '-->' still counts as a comment running to the end of input.
    """
    last_close = html.rfind("-->")
    start = html.find("<!--", last_close + 3 if last_close >= 0 else 0)
    if start >= 0:
        data = html[start + 4:]
        data = data[:-2] if data.endswith("--") else data[:-1] if data.endswith("-") else data
        return html[:start] + "<!--" + data + "-->"
    i = html.rfind("<")
    if i >= 0 and ">" not in html[i:] and _TAG_START.match(html, i):
        return html[:i]
    return html


def parse(html: str) -> Node:
    """Build the document tree; what is open at the end of input is closed.

    As in HTML5 input preprocessing, CR LF and lone CR become LF first.
    """
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    b = _Builder()
    b.feed(_complete_tail(html))
    b.close()
    return b.doc


def _escape_text(s: str) -> str:
    return s.replace("&", "&amp;").replace(" ", "&nbsp;").replace("<", "&lt;").replace(">", "&gt;")


def _escape_attr(s: str) -> str:
    return s.replace("&", "&amp;").replace(" ", "&nbsp;").replace('"', "&quot;")


def inner_html(node: Node) -> str:
    out: list[str] = []
    todo: list[Node | str] = list(reversed(node.children))
    raw = node.tag in RAW_TEXT
    while todo:
        ch = todo.pop()
        if isinstance(ch, str):  # the end of an element whose content is written
            out.append(ch)
            raw = False
        elif ch.kind == "text":
            out.append(ch.text if raw else _escape_text(ch.text))
        elif ch.kind == "comment":
            out.append("<!--" + ch.text + "-->")
        elif ch.kind == "doctype":
            out.append("<!" + ch.text + ">")
        else:
            out.append("<" + ch.tag)
            for k, v in ch.attrs:
                out.append(" " + k + '="' + _escape_attr("" if v is None else v) + '"')
            out.append(">")
            if ch.tag in VOID:
                continue
            todo.append("</" + ch.tag + ">")
            todo.extend(reversed(ch.children))
            raw = ch.tag in RAW_TEXT
    return "".join(out)


def text_content(node: Node) -> str:
    parts: list[str] = []
    stack = list(reversed(node.children))
    while stack:
        n = stack.pop()
        if n.kind == "text":
            parts.append(n.text)
        elif n.kind == "element":
            stack.extend(reversed(n.children))
    return "".join(parts)


def collapse_ws(s: str) -> str:
    """Collapse runs of ASCII white space to one space and trim."""
    return " ".join(_split_ascii_ws(s))


_ASCII_WS_RUN = re.compile("[ \t\n\f\r]+")


def _split_ascii_ws(s: str) -> list[str]:
    """Split on runs of ASCII white space only (not on other Unicode spaces)."""
    return [t for t in _ASCII_WS_RUN.split(s) if t]


def by_id(root: Node, ident: str) -> Node | None:
    for el in root.iter():
        if el.attr("id") == ident:
            return el
    return None


def first_tag(root: Node, tag: str) -> Node | None:
    for el in root.iter():
        if el.tag == tag:
            return el
    return None


def has_class(el: Node, cls_lower: str) -> bool:
    v = el.attr("class")
    if not v:
        return False
    folded = v.translate(_ASCII_LOWER)
    if cls_lower not in folded:
        return False
    return cls_lower in _split_ascii_ws(folded)


def class_tokens(el: Node) -> set[str]:
    """The element's class tokens, ASCII letters in lower case."""
    return set(_split_ascii_ws((el.attr("class") or "").translate(_ASCII_LOWER)))


_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
