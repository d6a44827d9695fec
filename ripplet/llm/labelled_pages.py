"""Labelled pages for learning what main text looks like, built from common page layouts.

The words and pages are made up. Elements that hold the article carry ``data-main``; menus,
headers, footers, sidebars, notices, adverts, forms and reader comments don't.
"""

from __future__ import annotations

import random

_SYLLABLES = "ba ko ri ten lu mar so vi del pan or ke ti nos gra".split()

# Ways to wrap an article.
_ARTICLES = ["<article data-main>{}</article>", "<main><article data-main>{}</article></main>",
             '<div class="content" data-main>{}</div>', '<div id="main-content" data-main>{}</div>',
             '<div class="post"><div class="entry-content" data-main>{}</div></div>',
             '<main data-main>{}</main>', '<section class="story article-body" data-main>{}</section>',
             '<div class="wrapper"><div class="article" data-main>{}</div></div>',
             "<table><tr><td data-main>{}</td></tr></table>", "<div data-main>{}</div>"]

# What surrounds it or stands within it, by what it holds: links or short or long text.
_LINKS = ["<nav>{}</nav>", '<div class="menu">{}</div>', '<div class="navbar nav">{}</div>',
          '<div id="sidebar">{}</div>', "<aside>{}</aside>", '<div class="related links">{}</div>',
          '<div class="breadcrumb">{}</div>', '<div class="share social">{}</div>',
          '<div class="tags">{}</div>', "<header>{}</header>", "<footer>{}</footer>",
          '<div class="pagination">{}</div>', '<ul class="menu">{}</ul>', "<div>{}</div>"]
_TEXTS = ['<div class="ad">{}</div>', '<div class="ads advert">{}</div>', "<footer>{}</footer>",
          '<div class="advertisement">{}</div>', '<div class="promo sponsored banner">{}</div>',
          '<div class="cookie notice">{}</div>', '<div class="cookie-banner consent">{}</div>',
          '<div class="newsletter subscribe">{}</div>', "<form>{}</form>", "<aside>{}</aside>",
          '<div class="sidebar widget">{}</div>', '<div id="footer">{}</div>', "<header>{}</header>",
          '<div id="header">{}</div>', '<div class="copyright">{}</div>', '<div role="alert">{}</div>',
          '<div class="popup modal">{}</div>', '<div class="notice">{}</div>',
          '<div class="disclaimer">{}</div>', "<dialog>{}</dialog>"]
_COMMENTS = ['<div class="comments">{}</div>', '<section id="comments">{}</section>',
             '<div class="comment-list reply">{}</div>', '<ol class="commentlist">{}</ol>',
             '<div class="discussion responses">{}</div>']


def labelled_pages(count: int = 240, seed: int = 11) -> list[str]:
    """``count`` made-up pages with their content elements marked."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        made = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
        return " ".join(made).capitalize() + rng.choice([".", ".", ".", "?", ""])

    def paragraphs(most: int) -> str:
        out = ""
        for _ in range(rng.randint(1, most)):
            body = " ".join(words(1, 25) for _ in range(rng.choice([1, 1, 2, 4, 12])))
            body = body.replace(" ", f' <a href="/x">{words(1, 2)}</a> ', 1) if rng.random() < 0.2 else body
            out += rng.choice(["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>",
                                                  "<blockquote>{}</blockquote>", "<pre>{}</pre>"]).format(body)
        return out

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="/y">{words(1, 3)}</a></li>'
                                for _ in range(rng.randint(2, 8))) + "</ul>"

    def beside() -> str:
        if rng.random() < 0.5:
            return rng.choice(_LINKS).format(links())
        text = " ".join(words(2, 18) for _ in range(rng.randint(1, 3)))
        return rng.choice(_TEXTS).format(text if rng.random() < 0.6 else f"<p>{text}</p>")

    pages = []
    for _ in range(count):
        inside = f"<h1>{words(1, 9)}</h1>" * (rng.random() < 0.8) + paragraphs(12)
        article = rng.choice(_ARTICLES).format(inside)
        remarks = rng.choice(_COMMENTS).format(paragraphs(5)) if rng.random() < 0.4 else ""
        pages.append("<html><head><title>x</title></head><body>"
                     + "".join(beside() for _ in range(rng.randint(0, 4))) + article + remarks
                     + "".join(beside() for _ in range(rng.randint(0, 3))) + "</body></html>")
    return pages
