"""Archive links: parser-like anchor discovery and the manifest's derived fields."""

from __future__ import annotations

import random
from html.parser import HTMLParser

from trendlake.functions.html import anchor_hrefs
from trendlake.sources.archive import archive_manifest, archive_new_links, archive_site_inventory

BASE = "https://example.org/dump/"

# A made-up index page covering quoting, case, entities, comments and scripts.
PAGE = """<html><body>
<a name="top"></a>
<a href="site-Posts.7z">one</a>
<a href="site-Posts.7z">again</a>
<A class="x" HREF='site-Votes.7z'>votes</A>
<a href="site.7Z">x</a> <a href="site.7z/">x</a> <a href="site.7z?x=1">x</a> <a href="s.7z.torrent">t</a>
<a data-href="x.7z">no href</a>
<a href=plain.7z>bare</a>
<a href="a&amp;b.7z">entity</a>
<!-- <a href="old.7z"> -->
<script>var s = '<a href="inscript.7z">';</script>
<abbr href="abbr.7z">not an anchor</abbr>
</body></html>"""


def test_manifest_on_one_page(spark):
    pages = spark.createDataFrame([(1, BASE, None, PAGE), (2, BASE, None, None)],
                                  "page_id bigint, url string, fetched_at timestamp_ntz, html string")
    rows = archive_manifest(pages).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos, r.href, r.dir_name) for r in rows] == [
        (1, 1, "site-Posts.7z", "site-Posts"),
        (1, 2, "site-Posts.7z", "site-Posts"),
        (1, 3, "site-Votes.7z", "site-Votes"),
        (1, 4, "plain.7z", "plain"),
        (1, 5, "a&b.7z", "a&b"),
    ]
    assert rows[0].archive_url == BASE + "site-Posts.7z"


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append(value)
                    break


def test_manifest_agrees_with_html_parser(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/archive_pages.parquet")
    expected = []
    for r in pages.collect():
        if r.html is None:
            continue
        parser = _Anchors()
        parser.feed(r.html)
        parser.close()
        kept = [h for h in parser.hrefs if h is not None and h.endswith(".7z")]
        expected += [(r.page_id, i + 1, h, r.url + h, h[:-3]) for i, h in enumerate(kept)]
    got = [tuple(r) for r in archive_manifest(pages).select(
        "page_id", "pos", "href", "archive_url", "dir_name").collect()]
    assert sorted(got) == sorted(expected)


def _random_page(chance: random.Random) -> str:
    """A made-up page of tags, comments and scripts that hold pieces of each other."""
    bits = ["<!-- b", "-->", "<a href=x.7z>", "</a>", "</div>", "<script>", "a > b", "it is", "&amp;", "&lt;a", "= ", "/", "é\n"]

    def value() -> str:
        text = "".join(chance.choices(bits, k=chance.randint(0, 3)))
        plain = "".join(c for c in text if c not in "<>\"'= \n/&") or "v"
        return chance.choice([f'"{text}"', f"'{text}'", plain])

    def tag() -> str:
        names = ["href", "HREF", "title", "data-href", "class", "hre"]
        attributes = "".join(f"{chance.choice([' ', chr(10), '  '])}{chance.choice(names)}{chance.choice(['=', ' = ', '= '])}{value()}"
                             for _ in range(chance.randint(0, 3)))
        return f"<{chance.choice(['a', 'A', 'abbr', 'div', 'img', 'a'])}{attributes}{chance.choice(['', ' ', ' flag'])}>"

    def piece() -> str:
        inner = "".join(chance.choices([b for b in bits if "--" not in b and "script" not in b], k=2))
        return chance.choice([tag, tag, tag, lambda: f"<!-- {inner}{tag()} -->".replace("--> -->", "-->"), lambda: f"<script>{inner}{tag()}</script>",
                              lambda: f"<style type='a>b'>{inner}</STYLE>", lambda: "</a>", lambda: "<!doctype html>", lambda: " 1 < 2 & 3 > 2 "])()

    return "".join(piece() for _ in range(chance.randint(1, 12)))


def test_random_pages_agree_with_html_parser(spark):
    chance = random.Random(11)
    pages = ['<a title="a <!-- b" href="a.7z">one</a><a href="b.7z">two</a>', *[_random_page(chance) for _ in range(5000)]]
    got = spark.createDataFrame(list(enumerate(pages)), "i int, html string").select("i", anchor_hrefs("html").alias("hrefs")).collect()
    for i, hrefs in got:
        parser = _Anchors()
        parser.feed(pages[i])
        parser.close()
        assert hrefs == [h for h in parser.hrefs if h is not None], pages[i]


def test_new_links_and_inventory(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/archive_pages.parquet")
    links = archive_manifest(pages).collect()
    first = {}
    for r in sorted(links, key=lambda r: (r.fetched_at, r.page_id)):
        first.setdefault((r.url, r.href), (r.page_id, r.fetched_at))
    got = {(r.url, r.href): (r.first_page_id, r.first_fetched_at) for r in archive_new_links(pages).collect()}
    assert got == first
    inv = {r.dir_name: r for r in archive_site_inventory(pages).collect()}
    for name in list(inv)[:20]:
        mine = [r for r in links if r.dir_name == name]
        assert inv[name].listings == len(mine)
        assert inv[name].mirrors == len({r.url for r in mine})
        assert inv[name].first_seen == min(r.fetched_at for r in mine)
