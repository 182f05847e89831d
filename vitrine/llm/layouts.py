"""Web pages made for training the block labeller: random layouts around real sentences.

No table says which part of a page is its article, so the labeller learns from pages whose
parts are known. Their texts come from pages of the corpus, their layouts from the habits
of web sites below: which elements and names hold menus, adverts, comments or articles.
"""

from __future__ import annotations

import random
from html import escape

# Stands before every text of the article in a training page.
MAIN_MARK = "\ue000"

# Element and class of what holds each part of a page; an empty class means none.
ARTICLE = [
    ("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "article-body"),
    ("div", "entry-content"), ("div", "post-text"), ("div", "story"), ("section", "article"), ("div", ""), ("td", ""), ("section", ""),
]
MENU = [("nav", ""), ("nav", "menu"), ("div", "navbar"), ("div", "menu"), ("div", "breadcrumbs"), ("div", "topics nav")]
HEADER = [("header", ""), ("div", "header"), ("div", "masthead"), ("div", "topbar"), ("header", "site-header")]
FOOTER = [("footer", ""), ("div", "footer"), ("div", "copyright"), ("footer", "site-footer"), ("div", "legal")]
SIDEBAR = [("aside", ""), ("div", "sidebar"), ("div", "widget"), ("div", "related"), ("section", "recommended"), ("aside", "popular")]
NOTICE = [("div", "cookie-notice"), ("div", "consent"), ("div", "notice"), ("div", "alert"), ("div", "popup"), ("div", "paywall"), ("dialog", "")]
ADVERT = [("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "sponsored"), ("div", "promo banner"), ("aside", "advertisement")]
FORM = [("form", ""), ("form", "search"), ("div", "newsletter"), ("div", "login"), ("form", "subscribe")]
COMMENTS = [("section", "comments"), ("div", "comments"), ("ol", "comment-list"), ("div", "comment"), ("div", "replies"), ("section", "discussion")]
SHARE = [("div", "share"), ("ul", "social"), ("div", "tags"), ("div", "author-links")]

PHRASES = {
    "notice": ["We use cookies.", "Accept all", "This site stores data on your device.", "Manage settings", "Subscribe to read on."],
    "form": ["Search", "Your email", "Sign up", "Log in", "Password", "Send", "Subscribe to our newsletter"],
    "footer": ["All rights reserved.", "© 2024", "Privacy policy", "Terms of use", "Contact", "Imprint"],
    "share": ["Share this", "Print", "Tags:", "Follow us", "Send by email"],
    "comments": ["Reply", "Leave a comment", "3 comments", "Guest wrote:", "Like"],
}


def training_page(rng: random.Random, sentences: list[str]) -> str:
    """One page in a random layout, filled from ``sentences``."""

    def text(words: int) -> str:
        out = " ".join(rng.choice(sentences) for _ in range(1 + words // 12)).split()
        return " ".join(out[: max(1, words)])

    def element(kind: tuple[str, str], inner: str) -> str:
        tag, name = kind
        name = f' {rng.choice(["class", "id"])}="{name}"' if name else ""
        return f"<{tag}{name}>{inner}</{tag}>"

    def block(tag: str, words: int, mark: str = "") -> str:
        own = mark + escape(text(words))
        shape = rng.random()
        if shape < 0.1:
            return f"<{tag}><b>{own}<br>" if tag == "p" else f"<{tag}><b>{own}</b></{tag}>"
        if shape < 0.2:
            return f'<{tag}>{own} <a href="/x">{escape(text(2))}</a></{tag}>'
        return f"<{tag}>{own}</{tag}>"

    def small(kinds: list[tuple[str, str]], phrases: str = "", long: float = 0.2) -> str:
        parts = []
        for _ in range(rng.randint(1, 6)):
            if phrases and rng.random() < 0.5:
                parts.append(f"<{rng.choice(['p', 'div', 'span'])}>{escape(rng.choice(PHRASES[phrases]))}</p>")
            else:
                parts.append(block(rng.choice(["p", "div", "li", "h3"]), rng.randint(15, 60) if rng.random() < long else rng.randint(1, 10)))
        return element(rng.choice(kinds), rng.choice(["", escape(text(5))]) if rng.random() < 0.3 else "".join(parts))

    def menu() -> str:
        items = "".join(f'<li><a href="/{i}">{escape(text(rng.randint(1, 3)))}</a></li>' for i in range(rng.randint(2, 9)))
        return element(rng.choice(MENU), f"<ul>{items}</ul>" if rng.random() < 0.8 else items.replace("li>", "span>"))

    def article() -> str:
        parts = [block("h1", rng.randint(2, 12), MAIN_MARK)] if rng.random() < 0.9 else []
        for _ in range(rng.choice([1, 2, 4, 8, 15, 30])):
            tag = rng.choices(["p", "h2", "li", "blockquote", "div", "pre"], [20, 2, 2, 1, 1, 1])[0]
            parts.append(block(tag, rng.choice([1, 2, 5, 15, 40, 90, 150]), MAIN_MARK))
            if rng.random() < 0.04:
                parts.append(rng.choice([lambda: small(ADVERT), lambda: small(SHARE, "share"), lambda: small(SIDEBAR), lambda: small(FORM, "form")])())
        if rng.random() < 0.2:
            parts.append(small(COMMENTS, "comments", 0.6))
        return element(rng.choice(ARTICLE), "".join(parts))

    maybe = lambda part, p: part() if rng.random() < p else ""
    before = [maybe(lambda: small(NOTICE, "notice"), 0.3), maybe(lambda: small(HEADER), 0.4), maybe(menu, 0.8), maybe(lambda: small(ADVERT), 0.5), maybe(lambda: small(SIDEBAR), 0.2)]
    after = [maybe(lambda: small(SHARE, "share"), 0.2), maybe(lambda: small(COMMENTS, "comments", 0.6), 0.4), maybe(lambda: small(SIDEBAR), 0.3), maybe(lambda: small(FORM, "form"), 0.3), maybe(lambda: small(FOOTER, "footer"), 0.8)]
    body = "".join(before) + article() + "".join(after)
    for _ in range(rng.randint(0, 2)):
        body = element(("div", rng.choice(["", "wrapper", "page", "row", "col container"])), body)
    return f"<html><body>{body}</body></html>"
