"""Labelled pages to train the main-text extractor on.

All pages are made up. Each is put together from parts of common page layouts;
a part is labelled as main text (1) or as anything else (0), and `{}` stands
for running text.
"""

from __future__ import annotations

from itertools import cycle, islice

SENTENCES = (
    "The harbour was rebuilt after the storm of that year.", "Nobody had expected so many visitors.", "Prices rose again.",
    "In the end, the council agreed to pay for half of the work, and the rest came from a fund that the villages had kept for years.",
    "Why did it take so long?", "It rained.", "The second experiment gave the same result, although the samples had been kept in another room.",
    "She wrote three letters, none of which was answered, and then went to see the office herself.",
)
NAMES = ("Home", "News", "Contact us", "About", "Sports", "Archive", "Privacy policy", "Sign in", "Weather", "Shop", "Older posts", "Help")

POST = '<div class="entry-row"><span>{name}</span> <em>{day} May 2021</em><p>{} {}</p></div>'
ASIDE = '<li><b>{name}</b><div>{day} days ago</div><p>{}</p></li>'

# Parts before the main text, between its paragraphs, and after it.
BEFORE = (
    '<header><a href="/">{name}</a></header>', "<nav><ul>{links}</ul></nav>", '<div class="menu">{links}</div>', '<div id="cookie-notice">{} <a href="#">{name}</a></div>',
    '<div class="ad">{}</div>', '<div class="breadcrumb"><a href="/">{name}</a> &gt; <a href="/x">{name}</a></div>', '<header class="site-header"><h2>{name}</h2><p>{}</p></header>',
    '<aside class="sidebar"><h3>{name}</h3>{links}</aside>', '<form action="/search"><label>{name}</label><input name="q"></form>', '<div role="banner"><p>{}</p></div>', '<table class="navbar"><tr><td>{links}</td></tr></table>',
    "<div><p>We use cookies. {}</p><button>{name}</button></div>", "<div><ul>{links}</ul></div>",
)
BETWEEN = ('<div class="advert">{}</div>', '<aside><p>{}</p></aside>', '<div class="share-buttons">{links}</div>', '<div class="newsletter"><p>{}</p><form><input></form></div>', "", "", "")
AFTER = (
    "<footer>&copy; {name} {}</footer>", '<section class="comments"><h3>{name}</h3><div class="comment"><p>{} {}</p></div><div class="comment"><p>{}</p></div></section>',
    '<div class="related"><h4>{name}</h4><ul>{links}</ul></div>', '<div id="footer"><p>{}</p>{links}</div>', '<div class="banner promo"><p>{} {}</p></div>', '<ol class="commentlist"><li><p>{} {}</p></li><li>{}</li></ol>',
    '<aside id="sidebar"><div class="widget"><p>{}</p></div></aside>', '<div class="subscribe"><p>{}</p></div>', '<div role="contentinfo"><p>{}</p></div>', "<form><p>{}</p><label>{name}</label></form>",
    f"<div><h3>{{name}}</h3>{POST * 3}</div>", "<div><p>© 2021 {name}. All rights reserved.</p></div>", f"<section><ul>{ASIDE * 2}</ul></section>", "<p>Copyright {name}</p>",
    '<div><p>Copyright {name}. All rights reserved.</p><p><a href="/t">{name}</a> <a href="/p">{name}</a></p></div>',
)
WRAPPERS = (
    ("<article>", "</article>"), ('<div class="content">', "</div>"), ("<main>", "</main>"), ('<div id="main"><div class="post">', "</div></div>"), ('<main><article class="entry">', "</article></main>"),
    ("<div><div>", "</div></div>"), ('<section class="story">', "</section>"), ('<div class="article-body">', "</div>"), ("<table><tr><td>", "</td></tr></table>"),
)
MAIN = ("<h1>{}</h1>", "<p>{} {} {}</p>", "<p>{} {} {} {} {}</p>", "<h2>{name}</h2>", "<p>{}</p>", "<p>{name}</p>", "<p>{name} | {name} | {name}</p>", "<blockquote><p>{} {}</p></blockquote>", "<ul><li>{}</li><li>{} {}</li></ul>", "<p>{} {} {}</p><ul>{links}</ul><p>{} {}</p>",
        '<p>{} <a href="/x">{name}</a> {}</p>', "<div>{} {}</div>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>", "<table><tr><th>{name}</th><td>{}</td></tr></table>")


def labelled_pages(count: int = 120) -> list[list[tuple[str, int]]]:
    """Pages as lists of (html, label), in page order."""
    text, name, day = cycle(SENTENCES), cycle(NAMES), cycle(map(str, range(2, 29)))

    def filled(part: str) -> str:
        part = part.replace("{links}", "".join(f'<li><a href="/{k}">{next(name)}</a></li>' for k in range(5)))
        for mark, fillings in (("{name}", name), ("{day}", day), ("{}", text)):
            while mark in part:
                part = part.replace(mark, next(fillings), 1)
        return part

    before, between, after, wrappers, main = map(cycle, (BEFORE, BETWEEN, AFTER, WRAPPERS, MAIN))
    pages = []
    for number in range(count):
        first, last = next(wrappers)
        page = [(filled(part), 0) for part in islice(before, 1 + number % 3)] + [(first, 1)]
        for _ in range(2 + number % 4):
            page += [(filled(part), 1) for part in islice(main, 1 + number % 3)] + [(filled(next(between)), 0)]
        pages.append([*page, (last, 1), *((filled(part), 0) for part in islice(after, 1 + number % 4))])
    return pages
