"""Labelled web pages, made up to train the main text model.

Elements marked ``data-main="1"`` begin main text and ``data-main="0"`` end it
again; what lies inside inherits the mark.  Layouts, names of classes and text
lengths follow common site templates; the words themselves don't matter.
"""

from __future__ import annotations

from itertools import cycle

SENTENCE = "The harbour was quiet that morning, and the boats came in later than anyone had expected."
ARTICLE_WRAPS = [
    "<article {}>", '<main {}>', '<div class="post-content" {}>', '<div id="content" {}>', '<section class="entry" {}>',
    '<div class="article-body" {}>', '<div class="story text" {}>', '<article class="post" {}>', '<td class="body" {}>',
]
# Names of regions around the text, by the element that often carries them.
REGIONS = {
    "div": [
        "ad", "ads advert", "advertisement", "sponsored promo", "banner", "sidebar", "menu", "navbar navigation",
        "breadcrumb breadcrumbs", "cookie notice", "consent gdpr", "newsletter subscribe signup", "comments", "comment",
        "share social", "related recommended", "popup modal overlay", "footer", "header masthead", "widget", "login",
        "search", "notice alert", "disclaimer", "pagination pager", "replies discussion", "tags", "toolbar", "copyright",
    ],
    "nav": ["", "menu", "main navigation"],
    "header": ["", "site header"],
    "footer": ["", "site footer"],
    "aside": ["", "sidebar"],
    "form": ["", "search", "comment reply"],
    "section": ["comments", "related", "newsletter"],
    "ul": ["menu", "social share", "comments"],
    "ol": ["comment list commentlist"],
}


def _region(tag: str, name: str, links: bool, place: int) -> str:
    """A region as a list of links, a few lines or bare words."""
    words = SENTENCE if place % 3 else "Read more here"
    named = f' {"class" if place % 2 else "id"}="{name}"' if name else ""
    items = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in SENTENCE.split()[: 3 + place % 5])
    if tag in ("ul", "ol"):
        body = items if links else f"<li>{words}</li>" * 3
    elif links:
        body = f"<ul>{items}</ul>" if place % 3 else items.replace("li>", "span>")
    else:
        body = words if place % 4 == 0 else f"<p>{words}</p>" * (1 + place % 3)
    return f'<{tag}{named} data-main="0">{body}</{tag}>'


def _text(place: int) -> str:
    long, short = f"<p>{SENTENCE * 3}</p>", "<p>So it was.</p>"
    shapes = [
        f"<h1>A quiet harbour</h1>{long}{short}{long}",
        f"<h2>Boats</h2>{short}<ul><li>First the nets</li><li>{SENTENCE}</li></ul>{long}",
        f"<h1>Notes</h1><div>{long}<blockquote><p>{SENTENCE}</p></blockquote></div>",
        f"<p>{SENTENCE} <a href='/y'>A source</a> says so.</p><table><tr><td>Boats</td><td>12</td></tr></table>{short}",
        f"{SENTENCE * 2}<br>{SENTENCE}",
        "<h1>One</h1><p>Word</p>",
        f"<header><h1>Tides</h1></header>{long}<figure><figcaption>The old pier</figcaption></figure><pre>low 3 high 9</pre>",
    ]
    return shapes[place % len(shapes)]


def labelled_pages() -> list[str]:
    """Two pages for each kind of region, with others around the text."""
    regions = [(tag, name) for tag, names in REGIONS.items() for name in names]
    wraps, pages = cycle(ARTICLE_WRAPS), []
    for place, (tag, name) in enumerate(regions * 2):
        own = _region(tag, name, tag == "nav" or place % 2 == 0, place)
        before, after = (_region(*regions[(place * k + 5) % len(regions)], place % 2 == 1, place + k) for k in (7, 11))
        wrap = next(wraps)
        inside = own if place % 3 == 0 else ""
        text = f'{wrap.format("data-main=1")}{_text(place)}{inside}</{wrap[1:].split()[0].rstrip(">")}>'
        if wrap.startswith("<td"):
            text = f"<table><tr>{text}</tr></table>"
        pages.append(f"<html><body>{before}{'' if inside else own}{'<div>' * (place % 3)}{text}{'</div>' * (place % 3)}{after}</body></html>")
    return pages
