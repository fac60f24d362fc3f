"""Archived court pages: reading them and the single parse pass.

The parse pass is the one step that runs Python: Spark has no HTML parser that
survives `<br>`, `&nbsp;` and truncated markup. It runs once per page inside
`mapInArrow` (Arrow batches, no per-row serialisation), builds a small element
tree, and returns only the raw text nodes that each field selects. The standard
library's `html.parser` defines the tree; pages whose tags are all in plain
notation get the same tree without it, in about a third of the time. Joining,
capturing, title-casing, pairing and fallbacks between layouts are Spark
expressions applied afterwards (see `docketflow.operators.extract`).

Selection follows XPath conventions: `table[4]` is a table that is the fourth
table among its siblings, "text" means direct text children, and no `tbody` is
inserted.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketflow import rules, schemas

VOID_TAGS = frozenset({"br", "img", "hr", "input", "meta", "link", "area", "base", "col", "embed", "source", "wbr"})

PARSE_PARTITIONS_CONF = "spark.docketflow.parsePartitions"

_STR_ARRAY = "ARRAY<STRING>"
PARSED_DDL = (
    "page_ord BIGINT, kind STRING, url STRING, location STRING, case_code STRING, error STRING, reason STRING, "
    f"listing ARRAY<STRUCT<row_pos: INT, hrefs: {_STR_ARRAY}, link_texts: {_STR_ARRAY}, c2: {_STR_ARRAY}, "
    f"c3d1: {_STR_ARRAY}, c4d1: {_STR_ARRAY}, c4d2: {_STR_ARRAY}>>, "
    f"related_titles {_STR_ARRAY}, "
    f"parties ARRAY<STRUCT<page_pos: BIGINT, side: STRING, name: STRING, addr: {_STR_ARRAY}, removed: {_STR_ARRAY}, "
    f"etal: {_STR_ARRAY}, law_b: {_STR_ARRAY}, law_after: {_STR_ARRAY}, law_i: {_STR_ARRAY}, s_b: {_STR_ARRAY}, "
    f"s_after: {_STR_ARRAY}, s_i: {_STR_ARRAY}, lawyer_row: BOOLEAN>>, "
    f"judgments ARRAY<STRUCT<heading: STRING, bold_heading: BOOLEAN, th: {_STR_ARRAY}, party: {_STR_ARRAY}, dec1: STRING, dec2: STRING, "
    "dec3: STRING>>, "
    f"events ARRAY<STRUCT<th1: {_STR_ARRAY}, title_b: STRING, title_ba: STRING, title_ab: STRING, label: STRING, "
    f"label_values: {_STR_ARRAY}, created: {_STR_ARRAY}, status_div: STRING, status_tbl: STRING, "
    f"status_tbl_all: {_STR_ARRAY}, line_a: STRING, line_b: STRING, after_table: {_STR_ARRAY}, links: {_STR_ARRAY}, "
    f"canceled: {_STR_ARRAY}>>, "
    f"docket_links: {_STR_ARRAY}, index_links: ARRAY<STRUCT<href: STRING, text: STRING>>"
)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Archived pages with their declared schema (Parquet)."""
    return spark.read.schema(schemas.table_schema("court_pages")).parquet(path)


def read_pages_binary(
    spark: SparkSession,
    path: str,
    kind: str,
    location: str | None = None,
    case_code: str = r"[0-9]{2}[A-Z]{2}[0-9]{7}",
    glob: str = "*.html",
) -> DataFrame:
    """Saved HTML files of one kind (`listing`, `detail` or `documents`) as pages, decoded as UTF-8.

    The case code is the part of the file name that matches `case_code`, NULL if none
    does. `page_ord` is a hash of the file's path: the same in every run, and unrelated
    to the order of the crawl.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    name = F.substring_index("path", "/", -1)
    return files.select(
        F.xxhash64("path").alias("page_ord"),
        F.lit(kind).alias("kind"),
        F.col("path").alias("url"),
        F.lit(location).cast("string").alias("location"),
        F.nullif(F.regexp_extract(name, case_code, 0), F.lit("")).alias("case_code"),
        F.decode("content", "UTF-8").alias("html"),
        F.col("modificationTime").alias("fetched_at"),
    )


# Element tree -----------------------------------------------------------------


class _El:
    __slots__ = ("tag", "attrs", "children", "parent", "index", "seq")

    def __init__(self, tag: str, attrs: dict, parent: _El | None, seq: int = 0):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent
        self.index = 1  # position among same-tag siblings, 1-based
        self.seq = seq  # creation order, which is document order


class _Root(_El):
    """Document root, with every element listed by tag in document order."""

    __slots__ = ("tag_index",)

    def __init__(self):
        super().__init__("#root", {}, None)
        self.tag_index: dict[str, list[_El]] = {}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Root()
        self.stack = [self.root]
        self._counts: list[dict] = [{}]
        self._seq = 0

    def handle_starttag(self, tag, attrs):
        parent = self.stack[-1]
        self._seq += 1
        el = _El(tag, dict(attrs), parent, self._seq)
        counts = self._counts[-1]
        counts[tag] = el.index = counts.get(tag, 0) + 1
        parent.children.append(el)
        self.root.tag_index.setdefault(tag, []).append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)
            self._counts.append({})

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                del self._counts[i:]
                return

    def handle_data(self, data):
        kids = self.stack[-1].children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)


# Tags in plain notation: attributes quoted, or bare words without quotes and slashes. `html.parser` reads
# them in this one way wherever they stand.
_NAME = r"[a-zA-Z][a-zA-Z0-9]*"
_ATTRIBUTE = r"""[ \t\n\r\f]+([a-zA-Z][a-zA-Z0-9_:-]*)(?:=('[^'<>]*'|"[^"<>]*"|[a-zA-Z0-9_%#.:-]+(?![^ \t\n\r\f])))?"""
_PLAIN_TAG = re.compile(rf"(/?)({_NAME})((?:{_ATTRIBUTE})*)[ \t\n\r\f]*")
_PLAIN_ATTRIBUTE = re.compile(_ATTRIBUTE)
# Their content is not markup, or not in every version of `html.parser`.
_RAW_TAGS = frozenset({"script", "style", "textarea", "xmp", "iframe", "noembed", "noframes", "noscript", "plaintext"})


@functools.lru_cache(maxsize=4096)
def _plain_tag(markup: str) -> tuple[str, dict | None] | None:
    """Name and attributes of a tag in plain notation, no attributes for an end tag; None for other markup."""
    m = _PLAIN_TAG.fullmatch(markup)
    if m is None or m[2].lower() in _RAW_TAGS or (m[1] and m[3]):
        return None
    if m[1]:
        return m[2].lower(), None
    attrs = {}
    for name, value in _PLAIN_ATTRIBUTE.findall(m[3]):
        attrs[name.lower()] = unescape(value[1:-1] if value[:1] in ("'", '"') else value) if value else None
    return m[2].lower(), attrs


def _parse_plain(html: str) -> _Root | None:
    """The element tree of a page whose tags are all in plain notation, else None.

    Builds what `_TreeBuilder` builds, in a fraction of the time: most pages of a crawl are plain.
    """
    root = el = _Root()
    tag_index, seq = root.tag_index, 0
    counts: dict = {}  # of the open element's children, by tag
    outer = []  # the same of the elements around it
    first, *pieces = html.split("<")
    if first:
        root.children.append(unescape(first))
    for piece in pieces:
        markup, end, text = piece.partition(">")
        known = _plain_tag(markup) if end else None
        if known is None:
            return None
        tag, attrs = known
        if attrs is not None:
            seq += 1
            new = _El(tag, attrs, el, seq)
            counts[tag] = new.index = counts.get(tag, 0) + 1
            el.children.append(new)
            if tag in tag_index:
                tag_index[tag].append(new)
            else:
                tag_index[tag] = [new]
            if tag not in VOID_TAGS:
                outer.append(counts)
                el, counts = new, {}
        else:
            closed, depth = el, 1
            while closed is not root and closed.tag != tag:
                closed, depth = closed.parent, depth + 1
            if closed is not root:
                el, counts = closed.parent, outer[-depth]
                del outer[-depth:]
        if text:
            if "&" in text:
                text = unescape(text)
            kids = el.children
            if kids and kids[-1].__class__ is str:
                kids[-1] += text
            else:
                kids.append(text)
    return root


def parse_html(html: str) -> _Root:
    plain = _parse_plain(html)
    if plain is not None:
        return plain
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def _release(root: _Root) -> None:
    """Undo the links from elements to their parents, so that the tree is freed at once, not by a search for cycles."""
    for els in root.tag_index.values():
        for el in els:
            el.parent = None


def _kids(el: _El, tag: str, n: int | None = None) -> list[_El]:
    kids = [c for c in el.children if c.__class__ is _El and c.tag == tag]
    return kids if n is None else [c for c in kids if c.index == n]


def _path(els: list[_El], *steps) -> list[_El]:
    """Follow child steps: each is a tag or (tag, n) for the n-th such sibling."""
    for step in steps:
        if not els:
            return els
        tag, n = (step, None) if isinstance(step, str) else step
        els = _kids(els[0], tag, n) if len(els) == 1 else [k for e in els for k in _kids(e, tag, n)]
    return els


def _desc(el: _El, tag: str, n: int | None = None) -> list[_El]:
    if isinstance(el, _Root):
        return [e for e in el.tag_index.get(tag, ()) if n is None or e.index == n]
    out: list[_El] = []
    _walk_tags(el, tag, n, out)
    return out


def _walk_tags(el: _El, tag: str, n: int | None, out: list[_El]) -> None:
    for c in el.children:
        if c.__class__ is _El:
            if c.tag == tag and (n is None or c.index == n):
                out.append(c)
            if c.children:
                _walk_tags(c, tag, n, out)


def _texts(els: list[_El]) -> list[str]:
    return [t for e in els for t in e.children if isinstance(t, str)]


def _string(el: _El) -> str:
    return "".join(t if isinstance(t, str) else _string(t) for t in el.children)


def _first(values: list):
    return values[0] if values else None


def _desc_element_texts(el: _El) -> list[str]:
    """Text nodes whose parent is a descendant element of `el`, in document order."""
    out: list[str] = []
    for c in el.children:
        if isinstance(c, _El):
            _walk_texts(c, out)
    return out


def _walk_texts(el: _El, out: list[str]) -> None:
    for c in el.children:
        if isinstance(c, str):
            out.append(c)
        else:
            _walk_texts(c, out)


def _following_texts(el: _El, child_tag: str) -> list[str]:
    """First text sibling after each `child_tag` child, in order."""
    out, kids = [], el.children
    for i, c in enumerate(kids):
        if isinstance(c, _El) and c.tag == child_tag:
            nxt = next((k for k in kids[i + 1 :] if isinstance(k, str)), None)
            if nxt is not None:
                out.append(nxt)
    return out


def _all_following_texts(el: _El, child_tag: str) -> list[str]:
    """Every text sibling that follows some `child_tag` child (document order, once each)."""
    kids = el.children
    first = next((i for i, c in enumerate(kids) if isinstance(c, _El) and c.tag == child_tag), None)
    if first is None:
        return []
    return [k for k in kids[first + 1 :] if isinstance(k, str)]


def _following_el_texts(el: _El, child_tag: str, sib_tag: str) -> list[str]:
    """Texts of the first `sib_tag` sibling after each `child_tag` child."""
    out, kids = [], el.children
    for i, c in enumerate(kids):
        if isinstance(c, _El) and c.tag == child_tag:
            nxt = next((k for k in kids[i + 1 :] if isinstance(k, _El) and k.tag == sib_tag), None)
            if nxt is not None:
                out.extend(_texts([nxt]))
    return out


# Record selection ---------------------------------------------------------------


def _listing(root: _El) -> list[dict]:
    rows = []
    for table in _desc(root, "table", 4):
        for pos, tr in enumerate(_kids(table, "tr"), start=1):
            if not _path([tr], ("td", 1), "a"):
                continue
            rows.append(
                {
                    "row_pos": pos,
                    "hrefs": [a.attrs.get("href") for a in _desc(tr, "a") if a.parent.tag == "td"],
                    "link_texts": _texts([a for a in _desc(tr, "a") if a.parent.tag == "td"]),
                    "c2": _texts(_desc(tr, "td", 2)),
                    "c3d1": _texts(_path(_desc(tr, "td", 3), ("div", 1))),
                    "c4d1": _texts(_path(_desc(tr, "td", 4), ("div", 1))),
                    "c4d2": _texts(_path(_desc(tr, "td", 4), ("div", 2))),
                }
            )
    return rows


def _caption_divs(root: _El) -> list[str]:
    """Text of each div in the caption of a fourth sibling table."""
    return [_string(d) for d in _path(_desc(root, "table", 4), "caption", "div")]


def _party_table(root: _El) -> int:
    """The party table follows the related-cases table when the page has one."""
    return 5 if rules.RELATED_CASES_CAPTION in _caption_divs(root) else 4


def _parties(root: _El, table_no: int) -> list[dict]:
    out = []
    for side in rules.PARTY_SIDES:
        for table in _desc(root, "table", table_no):
            trs = _kids(table, "tr")
            for i, tr in enumerate(trs):
                if side not in _texts(_kids(tr, "th", 1)):
                    continue
                nxt = trs[i + 1] if i + 1 < len(trs) else None
                next_tds = _kids(nxt, "td") if nxt is not None else []
                nobrs = [n for td in next_tds for n in _kids(td, "nobr")]
                th2 = _desc(tr, "th", 2)
                td3 = _desc(tr, "td", 3)
                out.append(
                    {
                        "page_pos": tr.seq,
                        "side": side,
                        "name": _string(th2[0]) if th2 else "",
                        "addr": _texts(next_tds),
                        "removed": _texts([n for n in nobrs if "Removed" in _string(n)]),
                        "etal": _texts([n for n in nobrs if "Et Al" in _string(n)]),
                        "law_b": _texts(_path(td3, "b")),
                        "law_after": [t for td in td3 for t in _following_texts(td, "table")],
                        "law_i": _texts(_path(td3, "i")),
                        "s_b": _texts(_path(td3, "b", "s")),
                        "s_after": [t for td in td3 for t in _following_el_texts(td, "table", "s")],
                        "s_i": _texts(_path(td3, "i", "s")),
                        "lawyer_row": side in (rules.PLAINTIFF, rules.DEFENDANT),
                    }
                )
    return out


def _judgments(root: _El, table_no: int) -> list[dict]:
    out = []
    for table in _desc(root, "table", table_no):
        for tr in _kids(table, "tr"):
            td3 = _kids(tr, "td", 3)
            if not td3:
                continue
            nodes = _desc_element_texts(td3[0])
            if "Judgment -" not in (_first(nodes) or ""):
                continue
            div_tables = _path(td3, "div", "table")
            inner = _path(div_tables, "tr", "td", "nonobr", "table", "tr", "td")
            out.append(
                {
                    "heading": _first(nodes),
                    "bold_heading": "Judgment -" in (_first(_texts(_kids(td3[0], "b"))) or ""),
                    "th": _texts(_desc(tr, "th")),
                    "party": _texts(_path(inner, "nobr")),
                    "dec1": _first(_texts(inner)),
                    "dec2": _first(_texts(_path(div_tables, "tr", "td"))),
                    "dec3": _first(_texts(_path(_path(td3, "div", ("table", 2)), ("tr", 1), "td"))),
                }
            )
    return out


def _events(root: _El) -> list[dict]:
    out = []
    for tr in _desc(root, "tr"):
        if rules.OTHER_EVENTS_HEADER not in _texts(_kids(tr, "th")):
            continue
        siblings = [s for s in tr.parent.children if isinstance(s, _El)]
        for ev in siblings[siblings.index(tr) + 1 :]:
            if ev.tag != "tr":
                continue
            td3 = _desc(ev, "td", 3)
            bold, divs = _path(td3, "b"), _path(td3, "div")
            bold_links = _path(bold, "a")
            label_tables = _path(divs, "table", "tr")
            status_tables = _texts(_path(td3, "table", "tr", "th", "i"))
            out.append(
                {
                    "th1": _texts(_kids(ev, "th", 1)),
                    "title_b": _first(_texts(bold)),
                    "title_ba": _first(_texts(bold_links)),
                    "title_ab": _first(_texts(_path(td3, "a", "b"))),
                    "label": _first(_texts(_path(label_tables, "th"))),
                    "label_values": _texts(_path(label_tables, "td")),
                    "created": _texts([d for d in divs if any("Created:" in t for t in _texts([d]))]),
                    "status_div": _first(_texts(_path(td3, ("div", 1), "i"))),
                    "status_tbl": _first(status_tables),
                    "status_tbl_all": status_tables,
                    "line_a": _first([t for td in td3 for t in _all_following_texts(td, "a")]),
                    "line_b": _first([t for td in td3 for t in _all_following_texts(td, "b")]),
                    "after_table": [t for td in td3 for t in _all_following_texts(td, "table")],
                    "links": [a.attrs.get("href") for a in bold_links],
                    "canceled": [t for t in _texts(_path(td3, "i")) if t == "CANCELED"],
                }
            )
        break
    return out


def incomplete(kind: str | None, html: str | None) -> str | None:
    """Why a page is not whole: empty, truncated (no closing html tag), or without the tables of its kind."""
    if html is None or not html.strip():
        return "empty"
    lower = html.lower()
    if "</html>" not in lower:
        return "truncated"
    return "no_table" if kind in ("listing", "detail") and "<table" not in lower else None


def parse_page(kind: str | None, html: str | None) -> dict:
    """Raw text nodes of one page, by record kind; failures go to `error`."""
    out = {"error": None, "reason": incomplete(kind, html), "listing": [], "related_titles": [], "parties": [], "judgments": [], "events": [],
           "docket_links": [], "index_links": []}
    if html is None or not html.strip():
        out["error"] = "empty page"
        return out
    try:
        root = parse_html(html)
        if kind in (None, "listing"):
            out["listing"] = _listing(root)
        if kind in (None, "detail"):
            out["related_titles"] = _caption_divs(root)
            t = _party_table(root)
            out["parties"] = _parties(root, t)
            out["judgments"] = _judgments(root, t + 1)
            out["events"] = _events(root)
            out["docket_links"] = [
                a.attrs.get("href") for a in _path(_path(_desc(root, "table", t + 1), "tr", "td"), "b", "a")
            ]
        if kind in (None, "documents"):
            cells = _path(_desc(root, "table"), "tr", "td")
            out["index_links"] = [{"href": a.attrs.get("href"), "text": _string(a) or None} for a in _path(cells, "a")]
        _release(root)
    except Exception as exc:  # a malformed page is quarantined, never fatal
        out["error"] = f"{type(exc).__name__}: {exc}"
    return out


# Pages converted to Python objects at a time; bounds worker memory on large pages.
SLICE_ROWS = 256


def _parse_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            cols = batch.slice(start, SLICE_ROWS).to_pydict()
            rows = []
            for i in range(len(cols["page_ord"])):
                rec = parse_page(cols["kind"][i], cols["html"][i])
                rec.update(
                    page_ord=cols["page_ord"][i], kind=cols["kind"][i], url=cols["url"][i],
                    location=cols["location"][i], case_code=cols["case_code"][i],
                )
                rows.append(rec)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Run the parse pass: one output row per input page, with raw text nodes.

    Only the columns the parser needs are sent to Python. Pages are parsed in the
    partitions they are scanned in. A crawl stored as few large row groups scans as few
    partitions; set `spark.docketflow.parsePartitions` to redistribute its pages first.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    from docketflow.session import ship_package

    ship_package(pages.sparkSession)
    spark_schema = StructType.fromDDL(PARSED_DDL)
    arrow_schema = to_arrow_schema(spark_schema)
    slim = pages.select("page_ord", "kind", "url", "location", "case_code", "html")
    partitions = pages.sparkSession.conf.get(PARSE_PARTITIONS_CONF, None)
    if partitions and not pages.isStreaming:
        slim = slim.repartition(int(partitions))
    return slim.mapInArrow(functools.partial(_parse_batches, schema=arrow_schema), spark_schema)
