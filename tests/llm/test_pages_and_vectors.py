"""Operators on web pages and vectors, against brute force. All pages, archives and vectors
are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdwise.llm.bit_sliced_search import signed_digits, top_inner_products
from holdwise.llm.collision_search import nearest_vectors
from holdwise.llm.main_text import extract_main_text, parse_page, text_at
from holdwise.llm.queries import SITE_RULES
from holdwise.llm.url_rules import judge_urls
from holdwise.llm.web_archives import header_field, read_arc, read_warc, write_warc

URLS = {
    "http://a.org/x": ("a.org", "/x", "org/", "allow"),
    "https://www.Example.ORG/es/1?q": ("www.example.org", "/es/1", "example.org/es/", "block"),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
    "http://b.com/de": ("b.com", "/de", None, "allow"),
    "http://b.org?x=/": ("b.org", "", None, "allow"),
    "b.org/x": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_url_verdicts(spark):
    rows = [(n, url, "x", "y") for n, url in enumerate(URLS)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, key string, verdict string")
    expected = [(n, *verdict) for n, verdict in enumerate(URLS.values())] * 2
    for words in (1, 1024):  # a filter that passes nearly everything changes no verdict
        found = judge_urls(pages, spark.sql(SITE_RULES), filter_words=words).collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert judge_urls(pages.limit(0), spark.sql(SITE_RULES)).isEmpty()


def test_hosts_of_many_labels(spark):
    """All suffixes of a host as long as this one would take gigabytes."""
    long = "a." * 20_000
    urls = {f"http://{long}example.org/es/": "example.org/es/", f"http://{long[:-1]}example.org/es/": "org/", f"http://{long}de": None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [r.rule for r in judge_urls(pages, spark.sql(SITE_RULES)).orderBy("page_id").collect()] == list(urls.values())


@pytest.mark.parametrize("seed", range(3))
def test_url_verdicts_match_a_plain_search(spark, seed):
    pick = random.Random(seed)
    hosts = [".".join(pick.choices(["a", "b", "ab", "org"], k=pick.randint(1, 4))) for _ in range(60)]
    paths = ["/" + "".join(pick.choices("xy/", k=pick.randint(0, 4))) for _ in range(60)]
    listed = {(h, p): pick.choice(["allow", "block"]) for h, p in zip(hosts[:25], paths[:25], strict=True)}
    urls = [f"http://{pick.choice(hosts)}{pick.choice(paths)}" for _ in range(200)]
    expected = []
    for n, url in enumerate(urls):
        host, _, path = url.removeprefix("http://").partition("/")
        fits = [(len(h + p), len(h), h + p) for h, p in listed if f".{host}".endswith(f".{h}") and f"/{path}".startswith(p)]
        expected.append((n, max(fits)[2] if fits else None))
    rules = spark.createDataFrame([(*key, verdict) for key, verdict in listed.items()], "host string, path string, verdict string")
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert [(r.page_id, r.rule) for r in found.orderBy("page_id").collect()] == expected


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>";</script></head><body>
<header class="site">Site name</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
%s<aside>Aside</aside><section id="comments"><p>First!</p></section><footer>Imprint</footer></body></html>"""


def test_main_text(spark):
    article = "<div class='post-%d'><h1>A &amp; B</h1><p>Some <b>bo</b>ld text,\n long   enough to win.<p>Caf&eacute;<br>au lait<form>Name</form></div>"
    rows = [(n, f"http://h.org/{n}", PAGE % (article % n), "x") for n in range(5)]
    rows += [(5, "http://h.org/5", None, "x"), (6, None, "", "x"), (7, "http://h.org/7", "<div class=post-1>cut <b", "x"), (7, "http://h.org/7", "<div class=post-1>cut <b", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert {text[n] for n in range(5)} == {"A & B Some bold text, long enough to win. Café au lait"}
    assert (text[5], text[6], text[7]) == ("", "", "cut")


def test_blocks_that_a_host_repeats_are_left_out(spark):
    """No tag or class tells the slogan and the notice from the text; only other pages do."""
    pick = random.Random(2)
    rows, expected = [], {}
    for n in range(40):
        text = " ".join("".join(pick.choices("abcdefg", k=5)) for _ in range(60))
        around = ("<div class='top'>Our slogan</div>", "<div class='legal'>All rights <b>reserved</b></div>") if n % 4 else ("", "<div>Once</div>")
        rows.append((n, f"http://{'h' if n < 30 else n}.org/{n}", f"<body>{around[0]}<div class='c{n}'>{text}</div>{around[1]}</body>"))
        alone = n >= 30 and n % 4
        expected[n] = f"Our slogan {text} All rights reserved" if alone else text if n % 4 else f"{text} Once"
    rows += [(100 + n, f"http://copies.org/{n}", rows[1][2]) for n in range(9)]  # one page has no neighbours to compare
    expected |= {100 + n: f"Our slogan {expected[1]} All rights reserved" for n in range(9)}
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(table).collect()} == expected
    assert extract_main_text(table.limit(0)).isEmpty()


@pytest.mark.parametrize("cell", ["<td>x ", "<tr><td>x ", "<li>x ", "<div>x ", "<b>x</i> "])
def test_pages_without_end_tags_are_read_in_linear_time(cell):
    assert own_text(f"<table>{cell * 50_000}") == ("x " * 50_000).strip()


def test_cells_end_where_the_next_one_starts():
    page = parse_page("<table><tr><td>a<table><tr><td>b</table>c<td>d<tr><td>e</table>f")
    assert max(e.depth for e in page.elements) == 2 and own_text("<td>a<td class=footer>b<td>c") == "a c"


def own_text(source):
    """The text of a page that has no neighbours."""
    return text_at(parse_page(source), None)


PROSE = "It rained all day, and the river rose. " * 9
COMMENTS = "<div id='comments'>" + f"<article class='comment-body'>{PROSE}</article>" * 5 + "</div>"


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id='aspnetForm'><label>Search</label>%s</form>",
        "<div class='no-sidebar'>%s</div>",
        "<form><div class='comments-open'>%s</div></form>",
        "<head><body>%s",
    ],
)
@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_main_text_inside_marked_wrappers(wrapper, container):
    inside = f"<nav>Menu</nav><{container}><h1>Rain</h1>{PROSE}<form>Name</form></{container}>{COMMENTS}"
    page = f"<html>{wrapper % inside}<div class='cookie-notice'>{PROSE}</div></html>"
    assert own_text(page) == f"Rain {PROSE}".strip()


def test_main_text_leaves_out_long_comments():
    assert own_text(f"<body><div class='post'><h1>Rain</h1>{PROSE}</div>{COMMENTS}</body>") == f"Rain {PROSE}".strip()


@pytest.mark.parametrize(
    "page",
    [
        "<div class='post'><h1>Rain</h1><div class='entry'>%s</div><p>The end.</p></div>",
        "<div><div class='title'><h1><a href='/1'>Rain</a></h1></div></div><div class='text'>%s</div><div class='end'>The end.</div>",
        "<main><h1>Rain</h1><article>%s</article><p>The end.</p></main><div>Elsewhere</div>",
    ],
)
def test_main_text_keeps_what_surrounds_the_largest_container(page):
    menu = "<div><a href='/'>Home</a> <a href='/news'>News</a></div>"
    assert own_text(f"<body>{menu}{page % PROSE}{menu}</body>") == f"Rain {PROSE}The end."


def test_main_text_keeps_both_halves():
    assert own_text(f"<body><div class='a'>{PROSE * 2}</div><div class='b'>{PROSE}</div></body>") == (PROSE * 3).strip()


@pytest.mark.parametrize(
    "markup",
    [
        "<svg class='icon'/>",
        "<math />",
        "<select>",
        "<iframe src='x'>",
        "<svg><title/><path d=''/>",
        "<svg><title>Icon</title><svg>a</svg>b</svg>",
        "<select><!-- </select> --><option>One</select>",
        "<OBJECT><script>'</object>'</script>none</Object >",
    ],
)
def test_main_text_goes_on_after_skipped_elements(markup):
    page = f"<article>Rain {markup}{PROSE}<svg><path/>c</svg><select><option>Two</select>The end.</article>"
    assert own_text(page) == f"Rain {PROSE}The end."


@pytest.mark.parametrize("quote", ['"', "'"])
def test_main_text_after_quoted_values(quote):
    long = f"<div data-page={quote}{'a > b, ' * 5000}{quote}class={quote}x{quote}>"
    unclosed = f"<a href={quote}/x>The</a> <b title={quote}/y{quote}>end"
    assert own_text(f"<article>{long}{PROSE}</div>{unclosed}</article>") == f"{PROSE}The end"


@pytest.mark.parametrize("version", [1, 2])
def test_archives_round_trip(spark, tmp_path, version):
    fields = {
        1: "URL IP-address Archive-date Content-type Archive-length",
        2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
    }[version]
    middle = {1: "", 2: " 200 - - 0 f.arc"}[version]
    payloads = [b"", b"x\r\n\r\ny\r\n", b"a" * 1200, b"a" * 1200, b"b" * 999, b"b" * 999, bytes(range(256)) * 8, b"a" * 1200 + b"\r\n"]
    block = f"{version} 0 test\n{fields}\n\n".encode()
    content = f"filedesc://f.arc 0.0.0.0 20200102030405 text/plain{middle} {len(block)}\n".encode() + block
    for n, payload in enumerate(payloads):
        body = f"HTTP/1.1 200 OK\r\nX-Page-Id: {n}\r\n\r\n".encode() + payload
        content += f"http://h.org/{n} 1.2.3.4 20200102030405 text/html{middle} {len(body)}\n".encode() + body + b"\n"
    archives = spark.createDataFrame([("f.arc", content), ("g.arc", None), ("h.arc", b"no archive\n")], "path string, content binary")
    number = header_field(F.col("head"), "X-Page-Id").cast("long")
    write_warc(read_arc(archives), f"{tmp_path}/warc", number)
    found = {r.n: r for r in read_warc(spark, f"{tmp_path}/warc").withColumn("n", number).collect()}
    assert sorted(found) == list(range(len(payloads)))
    for n, payload in enumerate(payloads):
        revisit = n == 2
        assert found[n].record_type == ("revisit" if revisit else "response")
        assert found[n].refers_to == (found[3].record_id if revisit else None)
        assert bytes(found[n].payload) == (b"" if revisit else payload)
        assert (found[n].payload_bytes, found[n].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[n].date == "2020-01-02T03:04:05Z"


def vectors(spark, n=900, width=12):
    made = np.random.default_rng(4).standard_normal((n, width)).astype(np.float32)
    made[5::7] = made[5]  # many equal vectors, so many ties
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * width, [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] * width]
    rows += [(1000 + 20 * i, v, 0) for i, v in enumerate(odd)]
    return made.astype(np.float64), spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")


def brute_force(values, queries, k):
    found = []
    for q in queries:
        scores = (values * values[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(len(values)), -scores)) if i != q][:k]
        found += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    return found


def test_exact_search_matches_brute_force(spark):
    made, table = vectors(spark)
    values = np.floor(256 * np.vstack([made, np.zeros(made.shape[1])])).astype(int)
    found = top_inner_products(table, F.col("vec_id") % 50 == 0).where("query_id < 900").collect()
    expected = [(q, rank, 1040 if i == 900 else i, s) for q, rank, i, s in brute_force(values, range(0, 900, 50), 5)]
    assert sorted(map(tuple, found)) == expected
    assert top_inner_products(table.limit(0), F.col("vec_id") % 50 == 0).isEmpty()
    assert all(sum(sign << power for power, sign in signed_digits(n)) == n for n in range(-300, 300))


def test_approximate_search_recall(spark):
    made, table = vectors(spark, 4000)
    usable = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(made)], "vec_id long, embedding array<float>")
    found = nearest_vectors(usable, F.col("vec_id") % 200 == 0).collect()
    truth = {(q, i) for q, _, i, _ in brute_force(made, range(0, 4000, 200), 20)}
    assert len(found) == len(truth) and sum((r.query_id, r.vec_id) in truth for r in found) >= 0.9 * len(truth)
    assert all(r.score == pytest.approx(float(made[r.vec_id] @ made[r.query_id])) for r in found)
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 200 == 0).isEmpty()


@pytest.mark.parametrize("lengths", ["one long", "all kinds"])
def test_approximate_search_recall_for_any_norms(spark, lengths):
    made = np.random.default_rng(6).standard_normal((12_000, 24))
    made /= np.linalg.norm(made, axis=1)[:, None]
    if lengths == "one long":
        made[7] *= 30
    else:
        made *= np.exp(np.random.default_rng(7).standard_normal(len(made)) * 2)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 300 == 0).collect()
    truth = {(q, i) for q, _, i, _ in brute_force(made, range(0, 12_000, 300), 20)}
    assert len(found) == len(truth) and sum((r.query_id, r.vec_id) in truth for r in found) >= 0.95 * len(truth)


def test_approximate_search_leaves_out_unusable_vectors(spark):
    _, table = vectors(spark, 900)
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    assert len(found) == 45 * 20 and max(r.query_id for r in found) < 900 and max(r.vec_id for r in found) < 900
