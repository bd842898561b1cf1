"""Main text of pages made up here, and alignment against the textbook table."""

import random

import pytest

from sparkmill.llm import page_text

SCHEMA = "page_id long, url string, html string, text int, `a.b` string"


def common(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


@pytest.mark.parametrize("bits", [1 << 27, 40])
def test_alignment_is_a_longest_common_subsequence(monkeypatch, bits):
    monkeypatch.setattr(page_text, "MOST_BITS", bits)
    draw = random.Random(2)
    for _ in range(300):
        a, b = ([draw.randint(0, 9) for _ in range(draw.randint(0, 40))] for _ in range(2))
        pairs = page_text.aligned(a, b)
        assert len(pairs) == common(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def kept(html):
    return [text for place, text in page_text.page_lines(html) if place != page_text.DROPPED]


@pytest.mark.parametrize("html, lines", [
    ("", []),
    ("plain &amp; simple &lt;b&gt; &am x < y", ["plain & simple <b> &am x < y"]),
    ("<p>one\n two<b>three</b><br>four<p>five", ["one twothree four", "five"]),
    ("<nav><ul><li>Home</ul></nav><article><header><h1>Head</h1></header>Body<footer>By me</footer></article>", ["Head", "Body"]),
    ("<script>if (a<b) t='</p>'</script><style>p{}</style><!-- <p>no</p> -->yes<title>t", ["yes"]),
    ('<div class="ad">Buy</div><div class="shadow">Keep</div><p role=navigation>Up<p>Text', ["Keep", "Text"]),
    ('<div class="with-sidebar"><article>Story</article></div>', ["Story"]),
    ('<section id="comments"><article><p>First!</article></section><p title="a > b">Last</p>', ["Last"]),
    ("<form><div>Name</div></form><aside>Aside</aside><p>A&nbsp;b</p></div></nav>after", ["A b", "after"]),
    ("<p>cut off &quot;here&quot;</p><p cla", ['cut off "here"']),
])
def test_lines_of_a_page(html, lines):
    assert kept(html) == lines


def test_lines_shared_with_a_neighbour_are_deleted(spark):
    def page(n, *lines):
        frame = ["Our site", "Contact", *lines, "All rights reserved"]
        return n, f"http://Site.example/news/{n:03d}?x={n}", "".join(f"<div>{x}</div>" for x in frame), 1, None

    rows = [page(n, f"Story {n}", "Said twice", f"It ends {n}") for n in range(0, 60, 2)]
    rows += [page(101, "A copy", "of a page"), page(102, "A copy", "of a page")]
    rows += [(200, "http://other.example/", "<div>Our site</div>alone", 1, "x"), (201, None, "<p>No url</p>", None, None),
             (None, "http://site.example/news/500", None, None, None), (203, "/news/1", "", None, None), rows[0]]
    long = "<article>" + "".join(f"<p>Line {k % 7}</p>" for k in range(20_000)) + "</article>"
    rows += [(300, "http://long.example/1", long, 0, None), (301, "http://long.example/2", long, 0, None)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = page_text.main_text(pages)
    assert found.columns == ["page_id", "url", "a.b", "text"]
    got = {r.page_id: r.text for r in found.collect()}
    assert found.count() == len(rows)
    for n in range(0, 60, 2):
        assert got[n] == f"Story {n}\nIt ends {n}"
    assert got[102] == "Our site\nContact\nA copy\nof a page\nAll rights reserved"
    assert (got[200], got[201], got[None], got[203]) == ("Our site\nalone", "No url", "", "")
    assert got[300] == got[301] == "\n".join(f"Line {k % 7}" for k in range(20_000))
    assert page_text.main_text(pages.limit(0)).count() == 0
