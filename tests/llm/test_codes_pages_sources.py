"""Vector codes, main texts of pages and divergence of sources, each against a
brute-force version, odd rows included.  All rows are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tests.conftest import assert_same_rows, data_root, duck_rows, rows_of
from waferline.llm import codes, divergence, htmltext, jobs

VECTORS = "vec_id long, embedding array<float>, label int, code string, error string"


# --- vector codes ---------------------------------------------------------------

def coded(rows, parts=4, entries=8, rounds=2):
    """What ``codes.compress`` should return, by comparing every part with every entry."""
    whole = lambda v: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int).reshape(parts, -1)
    kept = [(key, whole(v), tag) for key, v, tag in sorted(rows, key=lambda row: row[0])
            if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    points = np.array([v for _, v, _ in kept])
    books = points[:entries].copy()
    for last in range(rounds + 1):
        away = ((points[:, None] - books) ** 2).sum(-1)
        entry = away.argmin(1)
        for part, book in np.ndindex(parts, len(books)) if last < rounds else ():
            own = points[entry[:, part] == book, part]
            if len(own):
                books[book, part] = own.sum(0) // len(own)
    errors, by_label = away.min(1).sum(1), defaultdict(int)
    for (_, _, tag), error in zip(kept, errors):
        by_label[tag] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.swapaxes(0, 1).ravel())).encode()).hexdigest()
    return [(key, "".join(f"{x:02x}" for x in e), int(error), by_label[tag], digest)
            for (key, _, tag), e, error in zip(kept, entry, errors)]


def test_codes_equal_exact_lloyd_rounds(spark):
    rng = np.random.default_rng(3)
    near = [(i, (rng.normal(size=16) * 0.1 + i % 3).tolist(), i % 4 or None) for i in range(900)]
    same = [(i, [0.5] * 16, 7) for i in range(900, 1000)]
    odd = [(2000, None, 1), (2001, [None] + [0.0] * 15, 1), (2002, [float("nan")] * 16, 1),
           (2003, [float("-inf")] * 16, None)]
    rows = near + same + odd
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(*row, "x", "y") for row in rows], VECTORS).repartition(3)
    got = codes.compress(df, parts=4, entries=8)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == coded(rows)
    few = near[:5] + same[:1] * 2
    repeated = codes.compress(spark.createDataFrame([(*r, "", "") for r in few], VECTORS), 4, 8)
    assert sorted(map(tuple, repeated.collect())) == coded(few)
    assert codes.compress(df.where("false"), 4, 8).count() == 0


def test_a_clear_node_takes_its_whole_subtree():
    rng = np.random.default_rng(0)
    centres = np.array([[0, 0], [10_000, 0], [0, 10_000]])
    points = (centres[rng.integers(3, size=2000)] + rng.integers(-50, 50, size=(2000, 2)))[None]
    forest = codes.plant(points)
    assert sorted(forest.place.tolist()) == list(range(2000))
    for begin, end, radius in zip(forest.begin, forest.end, forest.radius):
        away = np.sqrt(((forest.points[begin:end] - forest.points[begin]) ** 2).sum(1))
        assert away.max() <= radius + 1e-9
    ranges = [(b, e) for begin, end, *_ in codes.assign(forest, centres[None]) for b, e in zip(begin, end)]
    assert sum(e - b for b, e in ranges) == 2000 and len(ranges) < 20


# --- pages ----------------------------------------------------------------------

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no";</script></head><body>
<header>Site</header><div class="cookie-notice">We use <b>cookies</b></div><nav><ul><li>Home</nav>
<div class="content no-banner">{}</div><aside>Side</aside><form>Name <input></form>
<section id="comments"><p>First!</p></section><footer>&copy; us</footer></body></html>"""


def texts_of(spark, *pages):
    df = spark.createDataFrame([(i, url, source, "x", "y") for i, (url, source) in enumerate(pages)],
                               "page_id long, url string, html string, text string, tree string")
    return [r.text for r in htmltext.main_text(df).orderBy("page_id").collect()]


def test_main_text_without_what_surrounds_it(spark):
    article = ("<article><header><h1>Big &amp; small</h1></header><p>One\n two&nbsp;<i>th</i>ree <!-- no --> "
               "<span class=ad>Buy!</span>four<p>Five<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>")
    want = "Big & small\nOne two three four\nFive\na\nb\nc d"
    assert texts_of(spark, ("http://a.b/1", PAGE.format(article)), ("http://a.b/2", article[:-10]),
                    (None, None), ("x", ""), ("x", "plain  text"), ("x", "<p>a < b &lt; c<p"),
                    ("x", "<nav>only a menu</nav>")) == [want, want, "", "", "plain text", "a < b < c", ""]


def test_what_pages_of_a_host_share_is_template(spark):
    page = lambda i: f"<div><p>Subscribe today</p></div><div><p>Text {i} of its own</p><p>And more {i}</p></div>"
    texts = texts_of(spark, *[("http://h.com/", page(i)) for i in range(12)], ("http://other.com/", page(0)))
    assert texts == [f"Text {i} of its own\nAnd more {i}" for i in range(12)] + \
        ["Subscribe today\nText 0 of its own\nAnd more 0"]
    # Copies of one page are no template.
    assert texts_of(spark, *[("http://h.com/", page(1))] * 9) == ["Subscribe today\nText 1 of its own\nAnd more 1"] * 9


def test_tree_matching_keeps_labels_parents_and_order():
    tree, reference = "-1:page 0:div 1:p 0:div 3:ul 0:p", "-1:page 0:div 1:ul 0:p"
    assert htmltext.match_trees(tree, reference) == [0, -1, -1, 1, 2, 3]
    deep = "<div>" * 3000 + "deep" + "<p>x" * 3000
    page = htmltext.Page(deep)
    assert page.texts()[0][1] == "deep" and len(page.texts()) == 3001
    assert len(htmltext.match_trees(page.tree(), reference)) == len(page.labels)


def test_pages_table(spark):
    got = jobs.page_texts(spark, data_root("odd")).collect()
    assert len(got) == spark.read.parquet(f"{data_root('odd')}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in got)


# --- sources --------------------------------------------------------------------

def expected_divergence(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR, source VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    return duck_rows(con, divergence.SOURCE_DIVERGENCE_SQL)


@pytest.mark.parametrize("block_rows", [divergence.BLOCK_ROWS, 7])
def test_divergence_equals_sql(spark, monkeypatch, block_rows):
    monkeypatch.setattr(divergence, "BLOCK_ROWS", block_rows)
    rng = random.Random(4)
    words = ["the", "The", "é", "É", "x1y", "漢字", "a-b", "zz", "😀"] + [f"w{c}" for c in "abcdefghijkl"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]),
             rng.choice(["s", "t", "u", None])) for _ in range(120)]
    rows += [(None, "en", "silent"), ("rare words only", "fr", "one"), ("", "fr", "two")] + rows[:9]
    df = spark.createDataFrame([(*row, 1, "x") for row in rows],
                               "text string, lang string, source string, n long, term string")
    assert_same_rows(rows_of(divergence.source_divergence(df)), expected_divergence(rows))


def test_divergence_of_nothing(spark):
    df = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(df).count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    n, total, terms = 10 ** 13, 3 * 10 ** 13, 12345
    df = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long")
    assert df.select(divergence.share(df.n, df.total, df.terms)).first()[0] == \
        1 + 10 ** 9 * (n + 1) // (total + terms)
