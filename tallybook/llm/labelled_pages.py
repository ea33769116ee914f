"""Labelled web pages to train the main-text model on.

The pages are made up: every page combines one way to mark up an article with
several kinds of surroundings (menus, adverts, notices, reader comments and so
on) as sites commonly write them. The attribute `data-main` marks the element
that holds the article; what lies outside or carries data-main="no" is not
main text. Some articles have no element of their own: their paragraphs, or
their bare text, stand directly in the body.
"""

from __future__ import annotations

import random
import re

ARTICLES = [
    '<article data-main="yes">{}</article>', '<main data-main="yes">{}</main>', '<main><article data-main="yes">{}</article></main>',
    '<div class="content" data-main="yes">{}</div>', '<div id="content"><div class="post-body" data-main="yes">{}</div></div>',
    '<div id="main"><section class="entry-content" data-main="yes">{}</section></div>', '<div class="article-text" data-main="yes">{}</div>',
    '<table><tr><td class="story" data-main="yes">{}</td></tr></table>', '<div class="page"><article class="post" data-main="yes">{}</article></div>',
    '<div data-main="yes">{}</div>', '<section data-main="yes">{}</section>',
]
BEFORE = [
    '<nav><ul>{links}</ul></nav>', '<header class="site-header"><h1>{short}</h1><p>{short}</p></header>', '<div class="menu"><ul>{links}</ul></div>',
    '<div class="ad">{text}</div>', '<div class="cookie-notice" role="dialog"><p>{text}</p><button>{short}</button></div>',
    '<div class="banner advert">{text}</div>', '<div id="navigation">{links}</div>', '<form class="search"><label>{short}</label></form>',
    '<div class="breadcrumb">{links}</div>', '<header><nav>{links}</nav></header>', '<div class="notice"><p>{text}</p></div>',
    '<div class="ads sponsored"><p>{text}</p></div>', '<div role="navigation"><ul>{links}</ul></div>', '<div class="alert popup"><p>{text}</p></div>',
]
AFTER = [
    '<footer>{text}</footer>', '<footer><p>{short}</p><ul>{links}</ul></footer>', '<aside><h3>{short}</h3><p>{text}</p></aside>',
    '<div class="sidebar"><h3>{short}</h3><ul>{links}</ul></div>', '<section class="comments" id="comments"><h2>{short}</h2><div class="comment"><p>{text}</p><p>{text}</p></div></section>',
    '<div class="related"><h3>{short}</h3><ul>{links}</ul></div>', '<form class="newsletter"><p>{short}</p><label>{short}</label></form>',
    '<div id="footer"><p>{text}</p></div>', '<ol class="comment-list"><li class="comment"><p>{text}</p></li><li class="comment"><p>{text}</p></li></ol>',
    '<div id="comments"><ol><li><p>{text}</p></li><li><p>{text}</p></li></ol></div>', '<div class="comments-area"><ul><li>{text}</li><li><p>{text}</p></li></ul></div>',
    '<div id="footer"><ul><li>{text}</li><li>{text}</li></ul></div>', '<footer class="site-footer"><ul><li>{text}</li><li><p>{short}</p></li></ul></footer>',
    '<aside class="sidebar widget"><p>{text}</p></aside>', '<div class="share social">{links}</div>', '<div class="copyright">{short}</div>',
]
INSIDE = [
    '<div class="ad" data-main="no">{text}</div>', '<aside data-main="no"><p>{text}</p></aside>', '<div class="related" data-main="no"><ul>{links}</ul></div>',
    '<nav data-main="no"><ul>{links}</ul></nav>', '<form data-main="no"><p>{text}</p></form>', '<div class="comments" data-main="no"><p>{text}</p></div>',
    '<footer data-main="no"><p>{short}</p></footer>',
]


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("w" * rng.randint(2, 9) for _ in range(rng.randint(low, high)))


def _fill(rng: random.Random, template: str) -> str:
    links = "".join(f'<li><a href="/">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(3, 8)))
    while "{text}" in template:
        template = template.replace("{text}", _words(rng, 3, 60) + ".", 1)
    return template.replace("{short}", _words(rng, 1, 5)).replace("{links}", links)


def _outside(block: str) -> str:
    """The block with its outermost element marked as no main text."""
    return re.sub(r"^<(\w+)", r'<\1 data-main="no"', block)


def _article(rng: random.Random) -> list[str]:
    parts = [f"<h1>{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 14)):
        kind = rng.random()
        if kind < 0.7:
            parts.append(f"<p>{_words(rng, 1, rng.choice([3, 8, 20, 90, 400]))}.</p>")
        elif kind < 0.8:
            parts.append(f"<h2>{_words(rng, 1, 8)}</h2>")
        elif kind < 0.87:
            parts.append("<ul>" + "".join(f"<li>{_words(rng, 2, 20)}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.93:
            parts.append(f"<blockquote><p>{_words(rng, 4, 40)}</p></blockquote>")
        else:
            parts.append(_fill(rng, rng.choice(INSIDE)))
    return parts


def labelled_pages(n: int = 500, seed: int = 11) -> list[str]:
    """n pages, the same for the same seed."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        before = [_fill(rng, x) for x in rng.sample(BEFORE, rng.randint(0, 4))]
        after = [_fill(rng, x) for x in rng.sample(AFTER, rng.randint(0, 6))]
        article, marked, layout = _article(rng), "", rng.random()
        if layout < 0.16:
            marked = ' data-main="yes"'
            before, after = ([_outside(block) for block in blocks] for blocks in (before, after))
            article = article if layout < 0.1 else [f"{_words(rng, 5, 200)}.<br>" for _ in article]
        else:
            article = [rng.choice(ARTICLES).format("".join(article))]
        body = "".join([*before, *article, *after])
        if not marked and rng.random() < 0.3:
            body = f'<div class="{rng.choice(["wrapper", "container", "page", "site"])}">{body}</div>'
        pages.append(f"<html><head><title>{_words(rng, 2, 6)}</title></head><body{marked}>{body}</body></html>")
    return pages
