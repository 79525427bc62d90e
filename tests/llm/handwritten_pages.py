"""Handwritten synthetic HTML pages covering common website markup styles."""

TITLE = "Harbour ferry returns after a winter of repairs"
PARAGRAPHS = [
    "The ferry that links the two halves of the town sailed again on Monday, four months after "
    "inspectors found cracks in its hull and ordered it into the dry dock.",
    "Commuters had been driving forty minutes around the bay.",
    "The council says that fares will stay as they are until the autumn, when it must decide "
    "whether to order a second boat or to lengthen the old pier instead.",
    "Nobody expects that debate to be short, least of all the captain, who has heard it twice.",
]
MAIN_TEXT = "\n".join([TITLE, *PARAGRAPHS])

READER_COMMENT = (
    "I took it this morning and it was late as ever, but I am glad to have it back."
)
HTML_FRAGMENTS = {
    "h1": f"<h1>{TITLE}</h1>",
    "h2": f"<h2>{TITLE}</h2>",
    "ps": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "first": "".join(f"<p>{text}</p>" for text in PARAGRAPHS[:2]),
    "rest": "".join(f"<p>{text}</p>" for text in PARAGRAPHS[2:]),
    "divs": "".join(f'<div class="x7q">{text}</div>' for text in PARAGRAPHS),
    "boxed": "".join(f'<div class="blk"><p>{text}</p></div>' for text in PARAGRAPHS),
    "illustrated": "".join(
        f'<p><img class="side" src="a.png">{text}</p>' for text in PARAGRAPHS
    ),
    "interrupted": "".join(
        f"<p>{text.replace(' ', ' <span class=ad>Buy it now!</span> ', 1)}</p>"
        for text in PARAGRAPHS
    ),
    "links": "".join(
        f'<a href="/{name}">{name}</a> ' for name in ("Home", "News", "Sport")
    ),
    "teaser": '<a href="/t">Bridge plan dropped</a><p>The money has gone to the school roof.</p>',
    "cookies": "We use cookies to improve this site. By staying here you agree to their use.",
    "advert": "Cheap flights to the sun this weekend only.",
    "legal": "&copy; The Bay Courier. All rights reserved.",
    "remark": READER_COMMENT,
    "thread": f'<div class="k2"><b>Sam</b><p>{READER_COMMENT} {READER_COMMENT}</p></div>'
    * 8,
    "replies": f"<li><article><footer>Sam</footer><div><p>{READER_COMMENT}</p></div></article></li>"
    * 6,
}
TEMPLATES = {
    "blog": (
        '<div class="site"><header><nav>{links}</nav></header><div class="content-sidebar-wrap">'
        '<main><article class="post tag-social category-legal"><header class="entry-header">{h1}'
        '</header><div class="entry-content">{ps}</div><footer>{links}</footer></article>'
        '<div id="comments"><h2>Replies</h2><ol>{replies}</ol></div></main>'
        "<aside>{teaser}</aside></div><footer>{legal}</footer></div>"
    ),
    "whole page in a form": (
        '<form id="f1"><div id="menu">{links}</div><div id="content">{h1}{ps}</div>'
        '<div id="footer">{legal}</div></form>'
    ),
    "roles": (
        '<div role="banner">{links}</div><div role="dialog">{cookies}</div>'
        '<div role="main">{h1}{ps}</div><div role="complementary">{teaser}</div>'
        '<div role="contentinfo">{legal}</div>'
    ),
    "teasers as articles": (
        "<nav>{links}</nav><main><article>{h1}{ps}</article><section><h2>More news</h2>"
        "<article>{teaser}</article><article>{teaser}</article></section></main>"
    ),
    "generated names": (
        '<div class="a1x">{links}</div><div class="zq9"><div class="pp3"><div class="m0">{h1}{divs}'
        '</div></div><div class="r4">{teaser}{teaser}</div></div><div class="u8">{legal}</div>'
    ),
    "each paragraph boxed": (
        '<div class="a1x">{links}</div><div class="m0">{h1}{boxed}</div>'
        '<div class="u8">{legal}</div>'
    ),
    "each paragraph boxed in an article": "<nav>{links}</nav><article>{h1}{boxed}</article>",
    "more comments than article": (
        '<div class="n1">{links}</div><div class="w"><div class="t3">{h1}{ps}</div>'
        '<div class="k1"><h3>Readers write</h3>{thread}</div></div><div class="z">{legal}</div>'
    ),
    "nested tables": (
        '<table><tr><td colspan="2">{links}</td></tr><tr><td><table><tr><td>{teaser}</td></tr>'
        "</table></td><td>{h2}{ps}</td></tr><tr><td>{legal}</td></tr></table>"
    ),
    "no wrapper": "<div>{links}</div><div>{cookies}</div>{h1}{ps}<div>{legal}</div>",
    "no wrapper, semantic": "<nav>{links}</nav>{h1}{ps}<footer>{legal}</footer>",
    "split by an advert": (
        '<div id="top">{links}</div><div class="story">{h1}{first}</div>'
        '<div class="advert">{advert}</div><div class="story">{rest}</div>'
        '<div class="foot">{legal}</div>'
    ),
    "advert paragraph": '<article>{h1}{first}<p class="sponsored">{advert}</p>{rest}</article>',
    "deep wrappers": (
        "<div><div><div>{links}</div><div><div><div><div>{h1}</div><div><div>{ps}</div></div></div>"
        "</div></div><div><p>{cookies}</p></div><div>{legal}</div></div></div>"
    ),
    "run-together names": (
        '<div id="mainmenu">{links}</div><div id="cookiebar">{cookies}</div><div id="maincol">{h1}'
        '{first}<div class="adbox"><p>{advert}</p></div>{rest}<div id="usercomments">'
        '<p>{remark}</p><p>{remark}</p></div></div><div id="pagefooter">{legal}</div>'
    ),
    "article alone": "{h1}{ps}",
    "a category that sounds like furniture": (
        '<nav>{links}</nav><article class="post category-legal">{h2}{ps}</article>'
        "<footer>{legal}</footer>"
    ),
    "a section on side effects": (
        "<nav>{links}</nav><article>{h1}{first}<section id=side-effects>{rest}</section></article>"
    ),
    "a discussion section": (
        "<article>{h1}<section id=results>{first}</section><section id=discussion>{rest}</section>"
        "</article><footer>{legal}</footer>"
    ),
    "pictures at the side": "<nav>{links}</nav><article>{h1}{illustrated}</article>",
    "adverts inside paragraphs": "<article>{h1}{interrupted}</article><footer>{legal}</footer>",
}
PAGES = {
    name: (template.format(**HTML_FRAGMENTS), MAIN_TEXT)
    for name, template in TEMPLATES.items()
}
PAGES |= {
    "one paragraph": (f"<p>{READER_COMMENT}</p>", READER_COMMENT),
    "bare prose": (READER_COMMENT, READER_COMMENT),
}
