"""Main text of invented pages, with templates that only their host's other pages tell apart."""

from __future__ import annotations

import random

from tidemark.llm import extraction

SCHEMA = "page_id long, url string, html string, Text string, host string"
FRAME = "<html><head><title>t</title><body class='has-sidebar'><div class=top>Daily  News</div>{}<div>{}</div><p>All rights\nreserved</p><script>if (a < b) '</p>'</script></body>"


def texts(spark, rows):
    table = spark.createDataFrame([(i, u, h, "old", "x") for i, (u, h) in enumerate(rows)], SCHEMA)
    return {r.page_id: r.text for r in extraction.extract_text(table).collect()}


def test_constant_slots_are_the_template_and_varying_ones_content(spark):
    banner = "<section>Win a prize</section>"  # only on every other page, so that slots shift
    bodies = [f"<p>story {i} &amp; <b>mo</b>re&nbsp;{'word ' * i}<p>end {i}" for i in range(12)]
    rows = [("http://User@News.example:80/a", FRAME.format(banner if i % 2 else "", b)) for i, b in enumerate(bodies)]
    rows += [("http://new.example/", FRAME.format("", "<p>only page"))]
    got = texts(spark, rows)
    for i in range(12):
        assert got[i] == f"story {i} & more {'word ' * i}".strip() + f"\nend {i}"
    # a host with one page has shown no template yet
    assert got[12] == "Daily News\nonly page\nAll rights reserved"


def test_copies_of_an_article_do_not_become_a_template(spark):
    page = "<article><h1>Same</h1><p>words</p></article>"
    got = texts(spark, [("http://a/", page)] * 30 + [(f"http://a/{i}", page.replace("words", f"other {i}")) for i in range(3)])
    assert got[0] == "Same\nwords" and got[31] == "Same\nother 1"


def test_marked_parts_and_odd_pages(spark):
    page = """<form><nav>menu</nav><header>site</header><div role="main"><header><h1>T&a</h1></header><p>a<br>b < c<p hidden>secret</p>
      <ul><li>one<li>two<ul><li>three</ul></ul><table><tr><td>x<td>y</table><div class="user-comments"><p>me first</div><span class=ad>buy</span>last</div>footer"""
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    odd = [None, "", "no markup", "<", "</p></div>x<a href='/'>link</a>", "<p><a>only a link</a><p>text", deep, "<article>" + "<p>w" * 20_000]
    got = texts(spark, [("http://a/", page), *((None, h) for h in odd)])
    assert got[0] == "T&a\na b < c\none\ntwo\nthree\nx\ny\nlast"
    assert [got[i] for i in range(1, 9)] == ["", "", "no markup", "<", "xlink", "text", "deep", "\n".join("w" * 20_000)]
    assert texts(spark, []) == {}


def test_tree_matching_finds_the_largest_match():
    pick = random.Random(1)

    def best(a, b, i, j):  # by trying every way to pair the children in order
        (labels, _, below), (others, _, under) = a, b
        if labels[i] != others[j]:
            return 0

        def pair(x, y):
            if not x or not y:
                return 0
            return max(pair(x[1:], y), pair(x, y[1:]), best(a, b, x[0], y[0]) + pair(x[1:], y[1:]))

        return 1 + pair(below[i], under[j])

    for _ in range(60):
        layouts = [";".join(["-1 ", *(f"{pick.randrange(i)} {pick.choice('ab')}" for i in range(1, pick.randrange(2, 9)))]) for _ in range(2)]
        found = extraction.match_trees(*layouts)
        a, b = map(extraction._tree, layouts)
        assert len(found) == best(a, b, 0, 0) == len(set(found.values()))
        assert all(found[a[1][i]] == b[1][j] and a[0][i] == b[0][j] for i, j in found.items() if i)
