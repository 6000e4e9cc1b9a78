import pytest

from ledgerline.llm import html_text, url_filter
from ledgerline.llm.sample_pages import MAIN, labelled_pages

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


@pytest.fixture(scope="module")
def model():
    return html_text.train_node_model()


def test_unseen_layouts(model):
    wrong = 0
    for html, _ in labelled_pages(150, seed=77):
        wanted = "\n\n".join(t for t in html_text.Page(html).text if MAIN in t)
        wrong += html_text.main_texts([html], model)[0] != wanted
    assert wrong <= 5


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav><a href='/'>Menu</a></nav>", ""),
    ("<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First   part<br>goes\non &lt;here&gt;."
     "<script>var a = '<p>no</p>';</script><p>Second <b>part</b>, cut of", "A & B\n\nFirst part goes on <here>.\n\nSecond part, cut of"),
])
def test_blocks_and_references(model, html, text):
    assert html_text.main_texts([html], model)[0] == text


def test_every_page_has_a_row(spark, model):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>x"), (2, "u", "<p>x"), (None, "u", "<div" * 20_000)],
                                  "page_id long, url string, html string")
    rows = html_text.extract_main_text(pages, model).collect()
    assert len(rows) == 4 and all(r.n_chars == len(r.text) for r in rows)
    assert html_text.extract_main_text(pages.limit(0), model).collect() == []


def test_longest_rule_decides(spark):
    urls = {
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/1?q=/x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://x.net/es/a#b": ("x.net", "/es/a", "net/es/", "block"),
        "http://b.com": ("b.com", "", None, None),
        "http://c.org?u=http://d.com/": ("c.org", "", None, None),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, address string")
    rows = url_filter.filter_urls(pages, RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = list(urls.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0), RULES).collect() == []


def test_models_tell_rejected_from_accepted_spelling(spark):
    rows = [(i, f"http://quiet-garden{i % 50}.com/page/{i}") for i in range(300)]
    rows += [(i, f"http://zz-win-bets{i % 50}.net/es/xx-{i}") for i in range(300, 600)]
    rows += [(700, "http://quiet-garden7.org/page/7"), (701, "http://zz-win-bets3.org/es/xx-3")]
    result = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES)
    assert {r.page_id: r.verdict for r in result.where("page_id >= 700").collect()} == {700: "allow", 701: "block"}


def test_scripts_formulas_and_deep_pages():
    page = html_text.Page("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</p>"
                          "<script src=a />var hidden;</script><p>next <svg/>one")
    assert [text for text in page.text if text] == ["Let x=2 hold.", "next one"]
    deep = html_text.Page("<div>" * 80_000 + "text" + "</div>" * 80_000)
    assert [text for text in deep.text if text] == ["text"]
