"""Pages in plain notation are read without `html.parser`, and give the tree that it gives."""

from __future__ import annotations

import itertools

from docketflow.sources import pages as pg

PAGE = (
    "<html><head><title>Register of Actions</title></head><body class=main>\n<table width='100%' border=0><tr><th>Case</th></tr></table>"
    "<table><tr><td nowrap><a HREF=\"Case.aspx?a=1&amp;b='2'\">22LT0000001</a>&nbsp;A &amp; B<br>C<br/></td></tr></table></body></html>"
)
# Made-up fragments, whole and broken.
PIECES = [
    "<td>", "</td>", "<tr>", "</table>", "<br>", "</br>", "a&nbsp;b", "&am", ">", "<", "</>", "<a b='1' B=2>", "<a b=c/>", "<a b='>'>",
    "<a x =\"y'>", "<a b=''c>", "<a b>", "<!-- c -->", "<script>", "</script>", "<td x='1'>", "<img src=\"a\">", "</a b>", "'>",
]


def tree(el):
    return el.tag, el.attrs, el.index, el.seq, [c if isinstance(c, str) else tree(c) for c in el.children]


def by_html_parser(html: str):
    builder = pg._TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def same_tree(html: str) -> bool:
    got, expected = pg.parse_html(html), by_html_parser(html)
    numbers = [{tag: [e.seq for e in els] for tag, els in root.tag_index.items()} for root in (got, expected)]
    return tree(got) == tree(expected) and numbers[0] == numbers[1]


def test_an_ordinary_page_needs_no_html_parser(monkeypatch):
    expected = tree(by_html_parser(PAGE.replace("<br/>", "<br>")))
    monkeypatch.setattr(pg, "_TreeBuilder", None)
    assert tree(pg.parse_html(PAGE.replace("<br/>", "<br>"))) == expected


def test_any_markup_gives_the_tree_of_html_parser():
    assert same_tree(PAGE)
    assert all(same_tree("".join(parts)) for n in (1, 2, 3) for parts in itertools.product(PIECES, repeat=n))
