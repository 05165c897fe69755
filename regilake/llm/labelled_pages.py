"""Web pages with marked articles, from which the extraction model is trained.

``data-article`` starts an article; ``data-other`` inside it starts something that
is not part of it.  A page without data-article is an article but for its other parts.  The pages are
put together at random, always in the same way, from the parts that sites are
made of; all text in them is made up.
"""

from __future__ import annotations

from random import Random

PAGES = 300

CLAUSES = [
    "the harbour was rebuilt after the storm",
    "traders came back with their families",
    "rents were higher than before",
    "the new wall cost twice its estimate",
    "nobody had asked the engineers",
    "the council will vote in spring",
    "two schools stayed closed for a month",
    "fishing resumed within days",
    "the old market moved inland",
    "most shops have opened again",
    "the ferry runs every hour",
    "the figures are still disputed",
]
LINKS = "Home|News|Sport|Travel|About us|Contact|Archive|Privacy policy|Terms|Ten quiet beaches to visit|Log in|Next".split("|")

#: Names that sites give to the element around an article.
ARTICLES = (
    "article|story|post|entry|content|main|text|article-body|post-content|entry-content|story-body|page-content|body"
    "|blog-post|prose|markdown|document|main-content|hentry|single|news-item|full-text|topic|chapter|recipe|review"
).split("|")
#: Names of parts that occur inside and outside of articles.
NEUTRAL = "wrapper|container|inner|row|col|box|block|section|page|site|group|layout|grid|clearfix|center|item|view".split("|")
#: What else stands on a page: the elements and names that it goes by, and what it holds.
OTHERS = {
    "links": (
        "nav ul div",
        "nav|menu|navbar|navigation|breadcrumbs|topbar|toolbar|tabs|pagination|pager|toc|links|tags|categories|share"
        "|social|follow|tools|related|recommended|trending|popular|most-read|more-stories|recent-posts|skip|language",
    ),
    "mixed": (
        "header footer aside div section",
        "header|masthead|site-header|logo|branding|footer|site-footer|bottom|copyright|colophon|legal|sidebar|aside"
        "|rail|widget|secondary|related|recommended|read-next|also-like|promo|teaser|author-box|bio|meta-links",
    ),
    "text": (
        "div aside section",
        "ad|ads|advert|advertisement|sponsored|sponsor|promo|banner|cookie|consent|gdpr|notice|alert|popup|modal|overlay"
        "|paywall|subscribe|newsletter|signup|disclaimer|announcement|warning|message|offer|donate",
    ),
    "comments": (
        "div section ol",
        "comments|comment-list|discussion|responses|reactions|replies|respond|disqus|feedback|thread|reader-comments"
        "|conversation|guestbook|opinions",
    ),
    "form": ("form", "search|login|newsletter|signup|contact|subscribe|comment-form|poll"),
}
#: Elements that say by themselves that they are not the article.
PLAIN = {"links": "nav", "mixed": "header footer aside", "text": "aside", "comments": "", "form": "form"}


class _Writer:
    """Writes the parts of one page."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def chance(self, p: float) -> bool:
        return self.random.random() < p

    def some(self, write, least: int, most: int) -> str:
        return "".join(write() for _ in range(self.random.randint(least, most)))

    def sentence(self) -> str:
        clauses = self.random.sample(CLAUSES, self.random.choice([1, 1, 2, 3]))
        if self.chance(0.1):
            clauses[-1] = f'<a href="/x">{clauses[-1]}</a>'
        text = ", and ".join(clauses)
        return (text if text[0] == "<" else text[0].upper() + text[1:]) + ". "

    def text(self) -> str:
        return self.some(self.sentence, 1, self.random.choice([1, 2, 6]))

    def title(self) -> str:
        return self.random.choice(CLAUSES).capitalize()

    def paragraph(self) -> str:
        if self.chance(0.08):
            return f'<p>See <a href="/x">{self.random.choice(CLAUSES)}</a>.</p>'
        return f"<p>{self.text()}</p>"

    def short(self) -> str:
        return self.element(self.random.choice(["p", "p", "div"]), self.title() + self.random.choice([".", ""]))

    def link(self) -> str:
        return f'<a href="/x">{self.random.choice(LINKS)}</a>'

    def links(self) -> str:
        if self.chance(0.3):
            return self.some(lambda: self.link() + " | ", 2, 6)
        items = self.some(lambda: f"<li>{self.link()}</li>", 2, 8)
        return f"<ul>{items}</ul>"

    def element(self, tag: str, inside: str, names: str = "", mark: str = "") -> str:
        key = self.random.choice(["class", "class", "id"])
        return f"<{tag}{f' {key}="{names}"' if names else ''}{mark}>{inside}</{tag}>"

    def wrapped(self, inside: str, mark: str = "") -> str:
        """``inside`` in up to two elements that say nothing about it."""
        for _ in range(self.random.choice([0, 0, 1, 2])):
            names = self.random.choice(NEUTRAL) if self.chance(0.7) else ""
            inside, mark = self.element(self.random.choice(["div", "div", "section"]), inside, names, mark), ""
        return inside

    def other(self, kind: str = "", mark: str = "") -> str:
        """Something that is not part of an article."""
        kind = kind or self.random.choice(list(OTHERS))
        tags, names = OTHERS[kind]
        heading = f"<h3>{self.random.choice(LINKS)}</h3>" if self.chance(0.4) else ""
        if kind == "links":
            inside = self.links()
        elif kind == "mixed":
            inside = self.some(lambda: self.random.choice([self.links, self.paragraph, self.title])(), 1, 3)
        elif kind == "text":
            inside = self.random.choice([self.text, self.paragraph, self.title])()
        elif kind == "comments":
            name = self.random.choice(["comment", "reply", "response", "message", ""])
            inside = self.some(lambda: self.element("div", self.some(self.paragraph, 1, 2), name), 1, 5)
        else:
            inside = f"<label>{self.title()}</label><input><button>{self.random.choice(LINKS)}</button>"
        if PLAIN[kind] and self.chance(0.3):
            return self.element(self.random.choice(PLAIN[kind].split()), heading + inside, "", mark)
        return self.element(self.random.choice(tags.split()), heading + inside, self.random.choice(names.split("|")), mark)

    def part(self) -> str:
        """Something in an article other than a plain paragraph."""
        draw = self.random.choice
        return draw(
            [
                lambda: self.element(draw(["h2", "h3", "h4"]), self.title()),
                lambda: self.element(
                    draw(["ul", "ol"]),
                    self.some(lambda: f"<li>{draw([self.text, self.title])()}</li>", 2, 6),
                    draw(["", "", "list", "items", "points"]),
                ),
                lambda: f"<blockquote>{draw([self.text, self.paragraph])()}</blockquote>",
                lambda: f"<pre><code class='code'>{self.title()}</code></pre>",
                lambda: f"<table>{self.some(lambda: f'<tr><td>{self.title()}</td><td>{draw(LINKS)}</td></tr>', 2, 5)}</table>",
                lambda: f"<figure><img src=x><figcaption>{draw([self.text, self.title])()}</figcaption></figure>",
                lambda: f"<dl>{self.some(lambda: f'<dt>{self.title()}</dt><dd>{self.text()}</dd>', 1, 4)}</dl>",
                lambda: self.element("div", self.text()),
                lambda: self.element("p", self.text(), draw(["lead", "intro", "summary", "caption", "byline", "quote"])),
                lambda: self.element("section", f"<h2>{self.title()}</h2>{self.some(self.paragraph, 1, 3)}"),
            ]
        )()

    def parts(self) -> str:
        """What an article is made of, and things that stand in between."""
        parts = [self.paragraph() for _ in range(self.random.choice([1, 2, 2, 3, 5, 9]))]
        for _ in range(self.random.choice([0, 0, 1, 3])):
            parts.insert(self.random.randint(0, len(parts)), self.part())
        for _ in range(self.random.choice([0, 0, 1, 2, 4])):
            parts.insert(self.random.randint(1, len(parts)), self.other(mark=" data-other"))
        return "".join(parts)

    def article(self) -> str:
        inside = self.parts()
        title = f"<h1>{self.title()}</h1>" if self.chance(0.8) else ""
        if title and self.chance(0.2):
            title = self.element("header", title, self.random.choice(["", "entry-header", "post-header", "title"]))
        mark = " data-article"
        kind = self.random.random()
        if kind < 0.25:
            return self.element(self.random.choice(["article", "main"]), title + self.wrapped(inside), "", mark)
        if kind < 0.75:
            tag = self.random.choice(["div", "div", "article", "section", "main"])
            return self.element(tag, title + self.wrapped(inside), self.random.choice(ARTICLES), mark)
        if kind < 0.9:
            title = title.replace(">", mark + ">", 1)
            return title + self.element("div", inside, self.random.choice(ARTICLES), mark)
        return self.element("div", title + inside, self.random.choice(["", *NEUTRAL]), mark)

    def page(self) -> str:
        if self.chance(0.2):
            inside = self.wrapped(self.some(self.random.choice([self.paragraph, self.short, self.part]), 1, 3))
        elif self.chance(0.15):
            other = " data-other"
            inside = self.other("links", other) + f"<h1>{self.title()}</h1>" * self.chance(0.5) + self.parts() + self.other("mixed", other)
        else:
            before = self.some(lambda: self.other(self.random.choice(["links", "mixed", "text", "form"])), 0, 3)
            after = self.some(self.other, 0, 4)
            article = self.wrapped(self.article() + (self.other() if self.chance(0.4) else ""))
            inside = self.wrapped(before + article + after)
        return f"<html><body>{inside}</body></html>" if self.chance(0.6) else inside


def labelled_pages(pages: int = PAGES) -> list[str]:
    """That many pages, the same ones in every call."""
    return [_Writer(seed).page() for seed in range(pages)]
