"""Main text of pages in many layouts. All pages, people and comments are made up."""

import time

import pytest

from spamsift.llm import main_text
from spamsift.llm.page_examples import labelled_pages

HARBOUR = "<h1>Harbour rebuilt</h1><p>The old harbour was rebuilt after the storm, and ships came back within a year.</p><p>Nobody had expected so many visitors in the first summer.</p>"
HARBOUR_TEXT = "Harbour rebuilt\nThe old harbour was rebuilt after the storm, and ships came back within a year.\nNobody had expected so many visitors in the first summer."
BRIDGE = "<p>The council met on Tuesday to speak about the new bridge over the river, which is to open in spring.</p><p>Two members voted against it.</p>"
BRIDGE_TEXT = "The council met on Tuesday to speak about the new bridge over the river, which is to open in spring.\nTwo members voted against it."
POSTS = "<div class='c'><b>Anna</b> <time>3 May 2024</time><p>I was there and it was lovely, thank you for this.</p></div><div class='c'><b>Ben</b> <time>4 May 2024</time><p>They forgot the fish market again.</p></div>"

PAGES = {
    "discussion": (f"<body><article>{HARBOUR}</article><div class='discussion'>{POSTS}</div></body>", HARBOUR_TEXT),
    "reader-responses": (f"<body><div>{HARBOUR}</div><section class='reader-responses'>{POSTS}</section></body>", HARBOUR_TEXT),
    "unnamed posts": (f"<body><main>{HARBOUR}</main><div>{POSTS}</div></body>", HARBOUR_TEXT),
    "gdpr": (f"<body><div class='gdpr-box'><p>We use cookies to make this site better.</p><button>OK</button></div><article>{HARBOUR}</article></body>", HARBOUR_TEXT),
    "bottom": (f"<body><article>{HARBOUR}</article><div class='bottom'>© 2024 Harbour News</div></body>", HARBOUR_TEXT),
    "links in article": (f"<body><nav><a href='/'>Home</a> <a href='/n'>News</a></nav><article>{HARBOUR}<ul><li><a href='/a'>The plan of the port</a></li><li><a href='/b'>The map</a></li><li><a href='/c'>Photographs</a></li></ul></article></body>", HARBOUR_TEXT + "\nThe plan of the port\nThe map\nPhotographs"),
    "slug": (f"<body><section id='comment-on-law'>{HARBOUR}</section></body>", HARBOUR_TEXT),
    "hidden": (f"<body><article>{HARBOUR}<p hidden>Not for readers at all, in any case.</p><div style='display: none'><p>Nor this text.</p></div></article></body>", HARBOUR_TEXT),
    "table layout": (f"<body><table><tr><td><ul><li><a href='/'>Home</a></li><li><a href='/x'>Shop</a></li></ul></td><td><div>{HARBOUR}</div></td></tr></table></body>", HARBOUR_TEXT),
    "plain body": (f"<body>{HARBOUR}</body>", HARBOUR_TEXT),
    "sidebar": (f"<body><div class='wrap'><div class='left'><ul><li><a href='/'>Home</a></li><li><a href='/x'>Shop</a></li><li><a href='/y'>Help</a></li></ul></div><div class='right'>{HARBOUR}</div></div><footer><p>Harbour News, 1 Quay Street</p></footer></body>", HARBOUR_TEXT),
    "dates in article": (f"<body><article><h1>Harbour rebuilt</h1><p>3 May 2024</p>{HARBOUR[24:]}</article></body>", HARBOUR_TEXT.replace("rebuilt\n", "rebuilt\n3 May 2024\n", 1)),
    "timeline": (f"<body><article>{HARBOUR}<section><h2>May 3, 2021</h2><p>The first stone was laid by the mayor of the town.</p></section><section><h2>May 9, 2022</h2><p>The last ship of the old fleet was sold abroad.</p></section></article></body>", HARBOUR_TEXT + "\nMay 3, 2021\nThe first stone was laid by the mayor of the town.\nMay 9, 2022\nThe last ship of the old fleet was sold abroad."),
    "related in article": (f"<body><article>{HARBOUR}<div><h4>More</h4><ul><li><a href='/a'>Storm warning</a></li><li><a href='/b'>New ferry</a></li></ul></div></article></body>", HARBOUR_TEXT),
    "subscribe": (f"<body><article>{HARBOUR}<div class='box'><p>Subscribe to our letter.</p><form><input></form></div></article></body>", HARBOUR_TEXT),
    "login form": (f"<body><form><label>Name</label><input><p>Sign up to write.</p></form><div id='story'>{HARBOUR}</div></body>", HARBOUR_TEXT),
    "cookies article": ("<body><article><h1>How cookies work</h1><p>Browsers send cookies with each request, as the server asked them to.</p><p>They were invented to keep a shopping basket.</p></article></body>", "How cookies work\nBrowsers send cookies with each request, as the server asked them to.\nThey were invented to keep a shopping basket."),
    "wiki": (f"<body><div id='mw-head'><ul><li><a href='/'>Read</a></li><li><a href='/'>Edit</a></li></ul></div><div id='bodyContent'><h1>Bridge</h1>{BRIDGE}</div><div id='catlinks'><a href='/c'>Category</a></div></body>", "Bridge\n" + BRIDGE_TEXT),
    "blog": (f"<body><div id='wrapper'><div id='top'><a href='/'>My blog</a></div><div class='hentry'><h2>Bridge</h2><div class='entry-content'>{BRIDGE}</div></div><div id='respond'><h3>Leave a reply</h3><form><textarea></textarea></form></div></div></body>", "Bridge\n" + BRIDGE_TEXT),
    "news": (f"<body><div class='topbar'>Tuesday edition</div><div class='grid'><div class='col-8'><h1>Bridge</h1>{BRIDGE}</div><div class='col-4'><h3>Most read</h3><ol><li><a href='/1'>Storm at sea</a></li><li><a href='/2'>New mayor</a></li></ol></div></div></body>", "Bridge\n" + BRIDGE_TEXT),
    "one comment": (f"<body><article>{BRIDGE}</article><div class='reactions'><p>I voted for it, and I would again.</p></div></body>", BRIDGE_TEXT),
    "advert": (f"<body><article><p>It is decided.</p><div class='sponsored'><p>Buy a new boat today at the old yard.</p></div>{BRIDGE}</article></body>", "It is decided.\n" + BRIDGE_TEXT),
    "aside": (f"<body><aside>Weather: rain in the evening, and wind from the west.</aside><main>{BRIDGE}</main></body>", BRIDGE_TEXT),
    "definition list": (f"<body><main><dl><dt>Length</dt><dd>400 metres</dd><dt>Cost</dt><dd>Nine million</dd></dl>{BRIDGE}</main></body>", "Length\n400 metres\nCost\nNine million\n" + BRIDGE_TEXT),
    "code": (f"<body><nav><a href='/'>Docs</a></nav><div role='main'>{BRIDGE}<pre>make   bridge\n</pre></div></body>", BRIDGE_TEXT + "\nmake bridge"),
    "data table": (f"<body><article>{BRIDGE}<table><tr><th>Year</th><th>Ships</th></tr><tr><td>2001</td><td><a href='/s'>40</a></td></tr></table></article></body>", BRIDGE_TEXT + "\nYear\nShips\n2001\n40"),
    "forum": (f"<body><div class='q'>{BRIDGE}</div><ul><li><i>Max</i><div>2 hours ago</div><div>Good news for us all here.</div></li><li><i>Eva</i><div>1 hour ago</div><div>And who will pay for it?</div></li></ul></body>", BRIDGE_TEXT),
}


def test_main_text_in_many_layouts(spark):
    rows = [(name, html, "an input column") for name, (html, _) in PAGES.items()] + [("null", None, ""), ("empty", "", ""), ("null", None, "")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id string, html string, text string")).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.text for r in got} == {name: text for name, (_, text) in PAGES.items()} | {"null": "", "empty": ""}
    assert all(r.n_chars == len(r.text) for r in got)


def test_no_pages(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


@pytest.mark.parametrize("part", ["<div>", "<div></p>", "<div><li>", "<a ", "<div class=x id=", "<div 'x' ", "<!-- ", '<a b="', "<td><ul>"])
def test_time_grows_with_the_page(part):
    model, start = main_text.train(labelled_pages(20)), time.process_time()
    main_text.main_text(part * 50_000, model)
    assert time.process_time() - start < 10
