"""Invented pages whose main text is known, to teach the extractor layouts that a corpus may lack.

Each page puts a main text into one of many frames, between page parts that aren't
main text.  Parts of both kinds hold long and short sentences, so that their
place and names tell them apart rather than their length.
"""

from __future__ import annotations

from itertools import count, cycle

PAGES = 90

SENTENCES = (
    "The mill by the river will grind flour again.", "Nobody was hurt.",
    "Volunteers worked on it for nine years, and say that the wheel turns well in any weather.", "Why not?",
    "In the year of the great flood the village moved up the hill, and the church followed stone by stone.",
    "It keeps for a week.", "Beds are cheap, and the train arrives in time for breakfast by the sea.", "Open daily",
    "My grandmother always added a spoon of rum, whatever the recipe said about children.", "Two of three",
    "Cut above a bud that looks outwards, at a slant, with clean shears.", "Late winter is best for it.",
)

# What stands around the main text: opening and closing tags.
FRAMES = (
    ("<article>", "</article>"), ("<main>", "</main>"), ('<div class="content">', "</div>"),
    ('<main class="site-main"><article class="post hentry">', "</article></main>"), ("<body>", "</body>"),
    ('<div id="main-content"><div class="article-body">', "</div></div>"), ('<section class="story">', "</section>"),
    ('<div class="wrapper"><div class="entry-content">', "</div></div>"), ('<div id="text">', "</div>"),
    ("<main><article><header><h1>{}</h1></header>", "</article></main>"), ('<div class="blog-post">', "</div>"),
    ("<div><div><article>", "</article></div></div>"), ('<div role="main" id="page">', "</div>"), ("", ""),
)

# Blocks of a main text; each pair of braces takes a sentence, which is a block of its own.
MAIN = (
    "<h1>{}</h1><p>{}</p><p>{}</p>", "<h1>{}</h1><p>{}<p>{}<ul><li>{}<li>{}</ul>", "<p>{}</p><blockquote>{}</blockquote><p>{}</p>",
    "<h2>{}</h2><p>{}</p><h3>{}</h3><p>{}</p><table><tr><td>{}</td></tr><tr><td>{}</td></tr></table>", "<p>{}</p>",
    "<h1>{}</h1><section><h2>{}</h2><p>{}</p></section><figure><figcaption>{}</figcaption></figure>",
    "<div>{}</div><div>{}</div><div>{}</div>", "<h1>{}</h1><ol><li>{}</li><li>{}</li></ol><pre>{}</pre>", "{}<p>{}</p>",
)

# Parts that aren't main text.
MENUS = (
    '<nav><ul><li><a href="/">{}</a></li><li><a href="/a">{}</a></li></ul></nav>', "<header><p>{}</p></header>",
    '<div class="menu"><a href="/">{}</a></div>', '<header class="site-header"><h1>{}</h1><nav><p>{}</p></nav></header>',
    '<div id="header"><h1>{}</h1><p>{}</p></div>', '<div class="breadcrumbs"><a href="/">{}</a></div>',
    '<div class="navbar top-bar"><ul><li>{}</li></ul></div>', '<div role="navigation"><p>{}</p></div>',
)
NOTICES = (
    '<div class="cookie-notice"><p>{}</p></div>', '<div class="ad">{}</div>', '<div class="banner promo"><p>{}</p></div>',
    '<div class="advert">{}</div>', '<form class="search"><p>{}</p></form>', '<div class="popup subscribe"><p>{}</p></div>',
    '<div class="alert warning">{}</div>', '<div id="cookie-consent">{}</div>', '<div class="newsletter"><p>{}</p></div>',
    '<aside class="sponsored"><p>{}</p></aside>', '<form action="/login"><p>{}</p><div>{}</div></form>', "<form>{}</form>",
    '<div class="notice">{}</div>', '<div class="advertisement"><p>{}</p></div>', '<dialog><p>{}</p></dialog>',
)
ASIDES = (
    '<aside><h3>{}</h3><p>{}</p></aside>', '<div class="sidebar"><h3>{}</h3><ul><li><a href="/b">{}</a></li></ul><p>{}</p></div>',
    '<div class="related-posts"><h3>{}</h3><p><a href="/1">{}</a></p></div>', '<div class="share-buttons"><a href="#">{}</a></div>',
    '<section class="tags"><a href="/t">{}</a></section>', '<div id="sidebar"><div class="widget"><p>{}</p></div></div>',
    '<aside class="widget-area"><p>{}</p></aside>', '<div class="social follow"><p>{}</p></div>',
)
COMMENTS = (
    '<section class="comments"><h2>{}</h2><div class="comment"><p>{}</p></div><div class="comment"><p>{}</p></div></section>',
    '<div id="comments"><h3>{}</h3><ol class="comment-list"><li><article class="comment"><p>{}</p></article></li></ol></div>',
    '<div class="user-comments reviews"><h2>{}</h2><p>{}</p></div>', '<section id="disqus_thread"><p>{}</p></section>',
    '<ul class="replies"><li><p>{}</p></li></ul>', '<div class="discussion responses"><div>{}</div><div>{}</div></div>',
    '<section id="comments"><article><h4>{}</h4><p>{}</p></article><article><p>{}</p></article></section>',
    '<div class="reader-comments"><p>{}</p><p>{}</p></div>',
)
FOOTERS = (
    "<footer><p>{}</p></footer>", '<div class="footer">{}</div>', '<footer class="site-footer"><ul><li>{}</li></ul></footer>',
    '<div id="footer"><p>{}</p><p>{}</p></div>', '<div class="copyright">{}</div>', "<footer>{}</footer>",
)


def labelled_examples(pages: int = PAGES) -> list[tuple[str, str]]:
    """HTML and main text of made-up pages.  Every block has a number, so none equals another."""
    numbers, sentences = count(1), cycle(SENTENCES)

    def filled(part: str) -> tuple[str, list[str]]:
        lines = [f"{next(numbers)} {next(sentences)}" for _ in range(part.count("{}"))]
        return part.format(*lines), lines

    examples = []
    for i in range(pages):
        opening, closing = FRAMES[i % len(FRAMES)]
        start, first = filled(opening)
        body, lines = filled(MAIN[i % len(MAIN)])
        # A part of either kind may stand inside the frame, below the text.
        inner = filled((NOTICES, ASIDES, [""])[i % 3][i // 3 % len((NOTICES, ASIDES, [""])[i % 3])])[0] if opening else ""
        before = [filled(kind[i % len(kind)])[0] for kind in (MENUS, NOTICES)[:i % 3]]
        after = [filled(kind[i % len(kind)])[0] for kind in (ASIDES, COMMENTS, FOOTERS)[i % 2:] if i % 5]
        examples.append(("".join([*before, start, body, inner, closing, *after]), "\n".join(first + lines)))
    return examples
