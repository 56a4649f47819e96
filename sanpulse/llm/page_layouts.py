"""Labelled web pages for fitting the extractor of main texts.

No page table says which blocks are the article, so pages are put together from
parts whose role is known: article frames, and the menus, headers, footers,
sidebars, notices, adverts, forms and reader comments that surround articles.
The element with the main text carries the attribute `data-main`, and parts inside
it that do not belong to the text carry `data-main="no"`. Pages labelled by hand
in the same way can be used instead. Words are made up, as only the shape of a text
counts. Every fourth part stands in plain elements, so that names are no
precondition.
"""

from __future__ import annotations

import random

LABEL = "data-main"

ARTICLE = """article|main|main article.post|div#content div.entry-content|div.article-body|div.story|section.text
div.post div.post-text|div#main|div.row div.col|table tr td.content|div.page-content|article div.body|main div.wrapper|div.blog-entry"""
PARTS = {
    "menu": "nav ul|div.menu ul|div#nav ul|div.navbar ul|header nav ul|div.breadcrumbs|ul.navigation|div.topbar|div.toc ul|div.pagination|div.tags ul",
    "header": "header|div#header|div.masthead|div.site-title|header.site-header div|div.banner-top|div.branding",
    "footer": "footer|div#footer|footer.site-footer div|div.copyright|div.legal|div.bottom|div.footer-links",
    "sidebar": "aside|div.sidebar|div#sidebar div.widget|aside.related|div.related-posts|div.recent|div.right-column|div.author-box|div.popular|div.teaser",
    "notice": "div.cookie-notice|div.gdpr|div.alert|div.notice|div.consent|div.modal|div.popup|div.paywall|div.subscribe|div.disclaimer|div.message",
    "advert": "div.ad|div.ads|div.advert|div.advertisement|div.sponsored|div.promo|div.banner|aside.ad|div.ad-slot|div.commercial|div.sponsor",
    "form": "form|form.search|form#login|div.newsletter form|form.signup|form.contact|div.search form|fieldset",
    "comments": "section#comments|div.comments|div#comments ol.commentlist li.comment|div.discussion|div.replies div.reply|section.comments article.comment|div.responses|div#disqus_thread|ul.comments li",
}


def _opened(path: str, label: str = "") -> tuple[str, str]:
    """Start and end tags for a path like `div#content div.text`; the label goes to the innermost element."""
    starts, ends = [], []
    steps = path.split()
    for place, step in enumerate(steps):
        tag, _, css = step.partition(".")
        tag, _, own = tag.partition("#")
        names = (f' id="{own}"' if own else "") + (f' class="{css}"' if css else "")
        starts.append(f"<{tag}{names}{label if place == len(steps) - 1 else ''}>")
        ends.append(f"</{tag}>")
    return "".join(starts), "".join(reversed(ends))


class _Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.words = ["".join(self.random.choices("aeinorstlduch", k=self.random.randint(1, 10))) for _ in range(500)]

    def phrase(self, least: int, most: int) -> str:
        return " ".join(self.random.choices(self.words, k=self.random.randint(least, most))).capitalize()

    def prose(self, most: int) -> str:
        return " ".join(self.phrase(1, 18) + self.random.choice("....?!") for _ in range(self.random.randint(1, most)))

    def link(self, text: str) -> str:
        return f'<a href="/{self.random.choice(self.words)}">{text}</a>'

    def heading(self, most: int) -> str:
        level = self.random.choice("234")
        return f"<h{level}>{self.phrase(1, most)}</h{level}>"

    def article(self, title: str) -> str:
        pick = self.random.random
        blocks = [f"<h1>{title}</h1>"] if pick() < 0.8 else []
        if blocks and pick() < 0.2:
            blocks = [f"<header>{blocks[0]}<p>{self.phrase(2, 5)}</p></header>"]
        for _ in range(self.random.choice((1, 2, 4, 8, 12))):
            kind = pick()
            if kind < 0.7:
                text = self.prose(self.random.choice((1, 2, 8)))
                blocks.append(f"<p>{text} {self.link(self.phrase(1, 3)) if pick() < 0.2 else ''}</p>")
            elif kind < 0.8:
                blocks.append(self.heading(7))
            elif kind < 0.9:
                blocks.append("<ul>" + "".join(f"<li>{self.phrase(1, 12)}</li>" for _ in range(self.random.randint(2, 6))) + "</ul>")
            elif kind < 0.94:
                blocks.append(f"<blockquote>{self.prose(3)}</blockquote>")
            elif kind < 0.97:
                blocks.append(f"<figure><figcaption>{self.phrase(3, 12)}</figcaption></figure>")
            else:
                blocks.append("<table>" + "".join(f"<tr><td>{self.phrase(1, 2)}</td><td>{self.random.randint(1, 999)}</td></tr>" for _ in range(4)) + "</table>")
        if pick() < 0.5:
            role = self.random.choice(("advert", "sidebar", "notice", "form", "comments", "footer"))
            blocks.insert(len(blocks) if role in ("comments", "footer") else self.random.randint(1, len(blocks)), self.part(role, f' {LABEL}="no"'))
        return "".join(blocks)

    def other(self, role: str) -> str:
        some = range(self.random.randint(1, 7))
        if role == "menu":
            return "".join(f"<li>{self.link(self.phrase(1, 3))}</li>" for _ in some)
        if role == "header":
            return f"<div>{self.link(self.phrase(1, 3))}</div><p>{self.phrase(2, 7)}</p>"
        if role == "footer":
            return self.random.choice((f"&copy; 2024 {self.phrase(1, 4)} &middot; {self.prose(2)}", f"<p>{self.phrase(1, 5)}</p>" + " | ".join(self.link(self.phrase(1, 2)) for _ in some)))
        if role == "sidebar":
            return self.heading(3) + self.random.choice(("".join(f"<li>{self.link(self.phrase(2, 9))}</li>" for _ in some), f"<p>{self.prose(3)}</p>"))
        if role == "form":
            return f"<label>{self.phrase(1, 4)}</label><input name=q><p>{self.phrase(2, 9)}</p>"
        if role == "comments":
            return self.heading(3) + "".join(f"<div><b>{self.phrase(1, 2)}</b><p>{self.prose(5)}</p></div>" for _ in some)
        return self.random.choice(("{}", "<p>{}</p>")).format(self.prose(3))

    def part(self, role: str, label: str = "") -> str:
        plain = self.random.random() < 0.25 and role != "comments" and not label
        path = "div" if plain else self.random.choice(PARTS[role].split("|"))
        start, end = _opened(f"div {path}" if label else path, "")
        start = start.replace("<div>", f"<div{label}>", 1) if label else start
        return start + self.other(role) + end

    def page(self) -> str:
        crowded = self.random.choice((0, 0.5, 1, 1))
        chance = lambda role, p: self.part(role) if self.random.random() < p * crowded else ""
        title = self.phrase(2, 12)
        start, end = _opened("div" if self.random.random() < 0.25 else self.random.choice(ARTICLE.replace("\n", "|").split("|")), f" {LABEL}")
        before = chance("notice", 0.3) + chance("header", 0.6) + chance("menu", 0.8) + chance("form", 0.2) + chance("sidebar", 0.2) + chance("advert", 0.5)
        after = chance("advert", 0.2) + chance("menu", 0.2) + chance("comments", 0.4) + chance("sidebar", 0.4) + chance("form", 0.2) + chance("notice", 0.2) + chance("footer", 0.8)
        return f"<html><head><title>{title}</title></head><body>{before}{start}{self.article(title)}{end}{after}</body></html>"


def labelled_pages(count: int = 800, seed: int = 1) -> list[str]:
    """Pages whose main text is marked by the attribute `data-main`."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
