"""Main text of made-up pages whose article is known."""

from __future__ import annotations

import os
import re

from postyard.llm.corpus import read_corpus
from postyard.llm.main_text import extract_main_text, host_paths, main_text, page_texts

LAYOUTS = {
    "a.example": ("<body><nav>Home</nav><div class='ad'>Buy</div><article><h1>{0}</h1><p><b>{1}<br><p>{2}</article>"
                  "<footer>(c)</footer>"),
    "b.example": ("<html><head><title>T</title><style>p{{}}</style></head><body><div id=wrap><header>Site</header>"
                  "<div class=\"post post-{3}\"><h2>{0}</h2><div><p>{1}</p></div>\n<P>{2}<script>var a='</div>'</script></P>"
                  "<div class='comments'>me too</div></div><div class='sidebar'>More <a href='#'>links</a></div></div>"
                  "<div class=x>Legal words</div>"),
    "c.example": "{0}<!-- <p>no --><p>{1}<li>{2}</li><form>Name <input></form>",
}


def test_articles_are_found_per_host(spark):
    rows, wanted = [], {}
    for n in range(12):
        for k, (host, layout) in enumerate(LAYOUTS.items()):
            parts = [f"Title {n}", f"caf&eacute; &lt;{n}&gt;\n\t &nbsp;x", "long text " * 20]
            rows.append((100 * k + n, f"https://{host}/{n}", layout.format(*parts, n), "clash"))
            wanted[100 * k + n] = f"Title {n}\ncafé <{n}> x\n" + ("long text " * 20).strip()
    rows += [(900, None, None, "clash"), (901, "no address", "", "clash"), (902, None, "<p>only", "clash"),
             (903, "https://a.example/odd", "<div \"'>plain <b>words</b> &amp; < 3", "clash")]
    wanted |= {900: "", 901: "", 902: "only"}
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert len(found) == len(rows)
    assert {i: found[i] for i in wanted} == wanted
    assert {r.host: r.path for r in host_paths(pages).collect()}["b.example"] == "/body/div/div.post"
    assert extract_main_text(pages.where("false")).count() == 0


def test_unclosed_markup_ends():
    assert main_text("a<!-- b", None) == "a"
    assert main_text("<p>a<script>b", None) == "a"
    assert main_text("<div " + "'\"" * 5000, None).startswith("<div")


def test_pages_give_the_text_of_their_article_element(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r.page_id: r for r in page_texts(spark, base).collect()}
    for page in read_corpus(spark, base, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        letters = re.sub(r"<[^>]*>|&\w+;|[\s&<>\"']", "", article)
        row = found[page.page_id]
        assert re.sub(r"[\s&<>\"']", "", row.text) == letters and row.n_chars == len(row.text)


def test_titles_and_leads_beside_the_long_text_are_kept(spark):
    body = "long text " * 60
    layouts = ["<article><h1>Title</h1><p>Lead</p><div class=body>{}</div></article>",
               "<div class=post><h1>Title</h1><p>Lead</p><div class=body>{}</div></div><div class=x>Legal</div>",
               "<div class=post><div class=top><h1>Title</h1><p>Lead</p></div><div class=body>{}</div></div>"]
    rows = [(10 * k + n, f"https://{k}.example/{n}", "<body>" + layout.format(body))
            for k, layout in enumerate(layouts) for n in range(6)]
    rows.append((99, "https://0.example/x", f"<body><article>Short</article><div class=story><p>{body}</div>"))
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert body.strip() in found.pop(99)
    assert set(found.values()) == {"Title\nLead\n" + body.strip()}


def test_wrappers_named_after_a_sidebar_or_comments_keep_their_text():
    text, side = "long text " * 60, "<div class=sidebar>More</div><div class=comments><article class=comment>Me too</article></div>"
    for name in ("content has-sidebar", "no-sidebar", "content-sidebar-wrap", "with-comments"):
        for inner in ("<article><p>{}</article>", "<main><p>{}</main>", "<p>{}</p>"):
            page = f"<body><div class='{name}'>{inner.format(text)}{side}</div>"
            assert main_text(page, None) == text.strip(), page
    assert main_text("<div class=menu>a</div><div class=share>b</div>", None) == "a\nb"
