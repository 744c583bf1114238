"""Labelled web pages from which the main-text model learns.

The pages are made up: common layouts, filled with random words, in which the attribute
``data-part`` of an element tells whether the text in it is the page's main text.
"""

from __future__ import annotations

import random

MAIN, OTHER = "main", "other"
VOWELS, CONSONANTS = "aeiou", "bcdfglmnprst"


def words(rng: random.Random, low: int, high: int) -> list[str]:
    return ["".join(rng.choice(CONSONANTS) + rng.choice(VOWELS) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high))]


def sentence(rng: random.Random, low: int = 4, high: int = 18) -> str:
    return " ".join(words(rng, low, high)).capitalize() + rng.choice([".", ".", ".", "?", "!"])


def links(rng: random.Random, n: int) -> str:
    return "".join(f'<li><a href="/{w}">{w}</a></li>' for w in words(rng, n, n + 4))


def article(rng: random.Random) -> str:
    """Heading and blocks of a main text, from one short line to long paragraphs with links."""
    blocks = [f"<h1>{sentence(rng, 1, 9)}</h1>"]
    # Verse, dialogue and lists of facts come in many short paragraphs.
    if rng.random() < 0.2:
        return "".join(blocks) + "".join(f"<p>{sentence(rng, 1, 5)}</p>" for _ in range(rng.choice([5, 15, 40])))
    for _ in range(rng.choice([0, 1, 1, 2, 4, 8, 14])):
        text = " ".join(sentence(rng, 1, 20) for _ in range(rng.randint(1, 6)))
        kind = rng.random()
        if kind < 0.7:
            link = f' <a href="/{text[:4]}">{sentence(rng, 1, 3)}</a>' if rng.random() < 0.2 else ""
            blocks.append(f"<p>{text}{link}</p>")
        elif kind < 0.78:
            blocks.append(f"<h2>{sentence(rng, 1, 6)}</h2>")
        elif kind < 0.86:
            blocks.append("<ul>" + "".join(f"<li>{sentence(rng, 2, 12)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
        elif kind < 0.9:
            blocks.append(f"<blockquote><p>{text}</p></blockquote>")
        elif kind < 0.94:
            blocks.append("<table>" + "".join(f"<tr><td>{w}</td><td>{len(w)}</td></tr>" for w in words(rng, 2, 5)) + "</table>")
        elif kind < 0.97:
            blocks.append(f"<figure><figcaption>{sentence(rng)}</figcaption></figure>")
        else:
            blocks.append(f"<pre>{text}</pre>")
    return "".join(blocks)


# Element and attributes of everything around the main text, by what it is.
AROUND = {
    "menu": ["nav", 'div class="nav"', 'div class="menu top-menu"', 'ul id="navigation"', 'div role="navigation"', 'div class="breadcrumb"'],
    "banner": ["header", 'div id="header"', 'div class="site-header"', 'div class="masthead"', 'div role="banner"'],
    "advert": ['div class="ad"', 'div class="ads banner"', 'div class="advert"', 'div class="sponsored promo"', 'aside class="ad-box"'],
    "sidebar": ["aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="related"', 'div class="widget"', 'section class="related-posts"'],
    "notice": ['div class="cookie-notice"', 'div id="cookie-consent"', 'div class="notice"', 'div class="popup newsletter"', 'div role="alert"', 'section class="subscribe"'],
    "comments": ['div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div id="disqus_thread"', 'div class="comment"'],
    "form": ["form", 'form class="search"', 'form id="login"'],
    "footer": ["footer", 'div id="footer"', 'div class="site-footer"', 'div role="contentinfo"', 'div class="copyright"'],
}
# Elements that hold the main text.
HOLDERS = ["article", "main", 'div class="content"', 'div id="content"', 'div class="post"', 'div class="article-body"', 'div class="entry-content"', 'section class="story"', 'div role="main"', "div"]


def around(rng: random.Random, kind: str) -> str:
    element = rng.choice(AROUND[kind])
    tag = element.split()[0]
    if kind == "menu" or rng.random() < 0.2:
        inner = links(rng, 3) if tag in ("ul", "ol") else f"<ul>{links(rng, 3)}</ul>"
    elif kind == "form":
        inner = f"<label>{sentence(rng, 1, 3)}</label><input><button>{words(rng, 1, 1)[0]}</button>"
    elif kind == "comments":
        inner = "".join(f'<div class="comment"><b>{words(rng, 1, 1)[0]}</b><p>{sentence(rng)} {sentence(rng)}</p></div>' for _ in range(rng.randint(1, 5)))
    elif rng.random() < 0.4:
        inner = sentence(rng, 2, 14)
    else:
        inner = "".join(f"<{t}>{sentence(rng, 2, 14)}</{t}>" for t in rng.choices(["p", "div", "h3", "p"], k=rng.randint(1, 3)))
    return f'<{element} data-part="{OTHER}">{inner}</{tag}>'


def labelled_page(rng: random.Random) -> str:
    """One page with its main text marked."""
    holder = rng.choice(HOLDERS)
    inside = article(rng)
    # Some sites put adverts, forms and comments inside the element that holds the text.
    for kind in ("advert", "notice", "comments", "sidebar", "form"):
        if rng.random() < 0.12:
            inside += around(rng, kind)
    text = f'<{holder} data-part="{MAIN}">{inside}</{holder.split()[0]}>'
    if rng.random() < 0.3:
        text = f'<div class="{rng.choice(["wrapper", "container", "page", "row"])}">{text}{around(rng, "sidebar") if rng.random() < 0.5 else ""}</div>'
    before = "".join(around(rng, k) for k in ("notice", "banner", "menu", "advert") if rng.random() < 0.5)
    after = "".join(around(rng, k) for k in ("comments", "sidebar", "advert", "form", "footer") if rng.random() < 0.5)
    return f"<html><head><title>{sentence(rng)}</title></head><body>{before}{text}{after}</body></html>"


def labelled_pages(n: int = 400, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(n)]
