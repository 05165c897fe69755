"""Articles of pages in layouts that the extraction model was not trained on."""

from __future__ import annotations

import re
import time
from random import Random

import pytest

from regilake.llm.html_text import main_text, page_model

LONG = "High water comes twice a day along most of this coast, and low water follows six hours later."

#: Made-up pages: html and the article in it.
ARTICLES = [
    (f"<nav><a href=/>Home</a></nav><main><h1>On tides</h1><p>{LONG}</p><p>{LONG}</p></main>", f"On tides {LONG} {LONG}"),
    (
        f'<body><div class="story"><p>{LONG}</p><p>{LONG}</p></div><div class="reactions"><p>I liked it.</p></div>',
        f"{LONG} {LONG}",
    ),
    (
        f'<article><h1>On tides</h1><p>{LONG}</p><p>See <a href="/x">this link</a>.</p><p>{LONG}</p></article>',
        f"On tides {LONG} See this link. {LONG}",
    ),
    ("<article><p title=it's>First words here.</p><p title=it's>Second words here.</p></article>", "First words here. Second words here."),
    (
        f"<article><h1>On tides</h1><p>{LONG}</p><div class='notice'>Accept cookies.</div><aside>Read more.</aside><form>Sign up</form>"
        f"<p>{LONG}</p><footer>Tags</footer></article>",
        f"On tides {LONG} {LONG}",
    ),
    (f"<nav>Home</nav><p>{LONG}</p><p>{LONG}</p><footer>About us</footer>", f"{LONG} {LONG}"),
    ("<article><p>Before<svg class=icon /> and after.</p><title-mark>Kept.</title-mark></article>", "Before and after. Kept."),
    ("<article><p data-x='a>b' title=\"c>d\">One > two.</p><p>An <em>apt</em> end.</p></article>", "One > two. An apt end."),
]


@pytest.mark.parametrize("html,text", ARTICLES)
def test_whole_articles(html, text):
    assert main_text(html, page_model()) == text


#: Layouts of made-up sites.  [[ ]] holds the article; P is a paragraph, S a few words, L a list of links.
LAYOUTS = {
    "weblog": """<div id="page" class="hfeed site"><header id="masthead" class="site-header"><p class="site-title"><a href="/">S</a></p>
        <nav id="site-navigation">L</nav></header><div id="content" class="site-content"><div id="primary" class="content-area">
        <main id="main"><article id="post-12" class="post-12 post type-post hentry">[[<header class="entry-header"><h1 class="entry-title">S</h1></header>
        <div class="entry-content"><p>P</p><p>P</p><h2>S</h2><p>P</p></div>]]</article><nav class="post-navigation">L</nav>
        <div id="comments" class="comments-area"><h2>S</h2><ol class="comment-list"><li><p>P</p></li><li><p>P</p></li></ol></div></main></div>
        <aside id="secondary" class="widget-area"><section class="widget"><h2>S</h2>L</section></aside></div><footer id="colophon">S</footer></div>""",
    "encyclopedia": """<div id="mw-panel" role="navigation"><h3>S</h3>L</div><div id="content" class="mw-body" role="main">[[<h1 id="firstHeading">S</h1>
        <div id="bodyContent"><div class="mw-parser-output"><p>P</p><h2><span class="mw-headline">S</span></h2><p>P</p><ul><li>P</li><li>P</li></ul><p>P</p></div></div>]]</div>
        <div id="footer" role="contentinfo"><ul><li>S</li><li><a href="/p">S</a></li></ul></div>""",
    "newspaper": """<header role="banner"><div class="masthead">S</div><nav>L</nav></header><div class="consent-banner"><p>P</p><button>S</button></div>
        <main><article>[[<h1 class="headline">S</h1><p class="standfirst">P</p><section name="articleBody"><p>P</p><p>P</p>]]<div class="ad-slot">S</div>[[<p>P</p><p>P</p></section>]]</article>
        <section class="relatedArticles"><h2>S</h2>L</section></main><footer><nav>L</nav><p>S</p></footer>""",
    "plain main": "<header><a href=/>S</a></header><nav>L</nav><main>[[<h1>S</h1><p>P</p><p>P</p>]]</main><footer><p>S</p></footer>",
    "journal": """<div class="nav-bar">L</div><div class="postArticle"><div class="postArticle-content">[[<h3 class="graf">S</h3><p class="graf">P</p><p class="graf">P</p>
        <blockquote class="graf">P</blockquote><p class="graf">P</p>]]</div></div><div class="responsesStream"><h4>S</h4><div><p>P</p></div><div><p>P</p></div></div>""",
    "manual": """<div class="sphinxsidebar" role="navigation"><h3>S</h3>L</div><div class="document"><div class="body" role="main">[[<section id="intro"><h1>S</h1><p>P</p><pre>S</pre>
        <p>P</p><dl><dt>S</dt><dd><p>P</p></dd></dl></section>]]</div></div><div class="footer">S</div>""",
    "one form": """<form id="aspnetForm"><div class="topMenu">L</div><div id="wrapper"><div class="articleText">[[<h1>S</h1><p>P</p><p>P</p><p>P</p>]]</div></div>
        <div class="siteFooter">S</div></form>""",
    "breaks": '<div id="menu">L</div><div id="text">[[<h1>S</h1>P<br><br>P<br><br>P]]</div><div id="footer">S</div>',
    "magazine": """<div class="navigation">L</div><section class="feature-content"><h1>[[S</h1><div class="copy"><p>P</p><figure><img src=x><figcaption>S</figcaption></figure><p>P</p><p>P</p></div>]]
        <div class="newsletter-signup"><p>P</p><form><input><button>S</button></form></div></section><div class="most-popular"><h3>S</h3>L</div>""",
    "recipe": """<nav class="breadcrumb">L</nav><div class="recipe-page">[[<h1>S</h1><p>P</p><h2>S</h2><ul class="ingredients"><li>S</li><li>S</li><li>S</li></ul><ol class="steps"><li>P</li><li>P</li></ol>]]</div>
        <div class="share-buttons">L</div><div class="user-comments"><h3>S</h3><p>P</p><p>P</p></div>""",
    "no names": "<div>L</div><div>[[<h1>S</h1><p>P</p><p>P</p><p>P</p><p>P</p>]]</div><div>L</div>",
    "bare": "[[<h1>S</h1><p>P</p><p>P</p>]]",
    "office": """<header class="gov-header"><a href=/>S</a></header><div class="cookie-message"><p>P</p></div><main class="gov-main" id="content">[[<h1>S</h1><div class="govspeak"><p>P</p><h2>S</h2><p>P</p><ul><li>P</li><li>P</li></ul></div>]]</main>
        <aside class="related-items"><h2>S</h2>L</aside><footer class="gov-footer">L<p>S</p></footer>""",
    "unclosed": "<ul><li><a href=/a>S</a><li><a href=/b>S</a></ul><article>[[<h1>S</h1><p>P<p>P<p>P<ul><li>P<li>P</ul>]]</article><footer><p>S</footer>",
}


def _fill(layout: str, seed: int) -> tuple[str, int, int]:
    """The page, with article words starting with k and others with x, and how many there are of both."""
    random, counts = Random(seed), {"k": 0, "x": 0}

    def words(first: str, n: int) -> str:
        counts[first] += n
        text = " ".join(first + "".join(random.choices("aeioulmnrst", k=random.randint(1, 8))) for _ in range(n))
        return text.capitalize()

    page = []
    for k, part in enumerate(re.split(r"\[\[|\]\]", layout)):
        first = "kx"[k % 2 == 0]
        fill = {
            "P": lambda: words(first, random.randint(8, 40)) + ". " + words(first, random.randint(5, 30)) + ".",
            "S": lambda: words(first, random.randint(2, 6)),
            "L": lambda: "<ul>" + "".join(f"<li><a href=/x>{words(first, random.randint(1, 5))}</a></li>" for _ in range(5)) + "</ul>",
        }
        page.append(re.sub(r"(?<![\w<-])[PSL](?![\w-])", lambda m: fill[m[0]](), part))
    return "".join(page), counts["k"], counts["x"]


def test_articles_in_unseen_layouts():
    kept = wanted = extra = others = 0
    short = []
    for name, layout in LAYOUTS.items():
        for seed in range(5):
            html, article, rest = _fill(layout, seed)
            found = main_text(html, page_model()).lower().split()
            right = sum(w[0] == "k" for w in found)
            kept, wanted = kept + right, wanted + article
            extra, others = extra + len(found) - right, others + rest
            if right < 0.9 * article or len(found) - right > 0.2 * rest:
                short.append((name, seed, right, article, len(found) - right, rest))
    assert kept >= 0.98 * wanted and extra <= 0.03 * others, (kept / wanted, extra / others, short)


def test_broken_markup_takes_linear_time():
    pages = ["<div>" * 15_000 + "</section>" * 15_000, "<b class=x>" * 15_000 + "<p>a</p>" * 15_000, "<p a=' b=\"" * 15_000, "<! " * 15_000]
    page_model()
    start = time.monotonic()
    for page in pages:
        main_text(page, page_model())
    assert time.monotonic() - start < 10
