"""Small web pages with their main text marked, from which the extraction model learns.

The pages are made up for training. `data-main` marks an element whose text
belongs to the main text, and `data-rest` one whose text does not; both hold for
everything inside until another mark.
"""

import re

_LONG = "A long sentence of the story that goes on for a while, with commas, and comes to an end. " * 3
_LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("home", "news", "sport", "about", "contact"))

_PATTERNS = [
    f"""<body data-rest><header><h1>The Daily</h1></header><nav class="menu"><ul>{_LINKS}</ul></nav>
    <div class="ad">Buy two, get one free today.</div><article data-main><h1>A headline</h1><p>{_LONG}</p><p>Short.</p>
    <h2>More</h2><p>{_LONG}</p></article><footer>All rights reserved, 2020.</footer></body>""",
    f"""<body data-rest><div class="navbar"><a href="/">Home</a> <a href="/b">Blog</a></div><div class="container">
    <div class="content" data-main><h1>A title</h1><p>{_LONG}</p><ul><li>One thing</li><li>Another thing</li></ul>
    <blockquote>{_LONG}</blockquote><p>Yes.</p></div><div class="sidebar"><h3>Popular</h3><ul>{_LINKS}</ul>
    <p>A few words about the author of this site and what they do.</p></div></div>
    <div class="comments"><h3>Comments</h3><div class="comment"><p>{_LONG}</p></div><div class="comment"><p>Nice.</p></div>
    </div><div class="footer">Imprint</div></body>""",
    f"""<body data-rest><div class="cookie-banner"><p>We use cookies to make this site better for you.</p></div>
    <main data-main><article><h1>News of the day</h1><p>{_LONG}</p><aside class="related" data-rest><p>{_LONG}</p>
    <ul>{_LINKS}</ul></aside><p>{_LONG}</p><div class="advert" data-rest>Cheap flights to the sun, book now.</div>
    <table><tr><td>1</td><td>two</td></tr></table><p>The end.</p><section class="comments" data-rest><p>{_LONG}</p>
    <p>I agree.</p></section></article></main><footer><p>Contact and terms.</p></footer></body>""",
    f"""<body data-rest><div id="header"><h1>Forum</h1></div><div id="menu">{_LINKS}</div><div id="main" data-main>
    <h2>Report</h2><div class="text">{_LONG}</div><div class="text"><p>{_LONG}</p><p>Indeed, said she.</p></div></div>
    <div id="sidebar"><div class="widget"><p>Subscribe to our letter and never miss a story again.</p></div></div>
    <div class="notice">This site is for readers over 18.</div><div id="footer"><p>{_LONG}</p></div></body>""",
    f"""<body data-rest><nav><a href="/">Start</a></nav><div class="post" data-main><h1>My trip</h1>
    <div class="entry-content"><p>{_LONG}</p><figure><figcaption>A view of the sea.</figcaption></figure><p>Bye.</p></div>
    <div class="share" data-rest><a href="/s">Share</a><a href="/t">Send</a></div></div>
    <div class="promo banner"><p>{_LONG}</p></div><div id="comments"><ol><li><p>{_LONG}</p></li><li>First!</li></ol></div>
    <div class="newsletter popup">Sign up.</div><footer>Made with care.</footer></body>""",
    f"""<body data-rest><header><a href="/">Logo</a></header><article data-main><header><h1>Brief</h1></header><p>Yes.</p>
    <p>It is so.</p></article></body>""",
    f"""<body data-main><h1>Plain page</h1><p>{_LONG}</p><p>Short.</p><p>{_LONG}</p></body>""",
]

#: Names that sites give to the same thing. Each page is also labelled with these in place of the first.
_SYNONYMS = [
    ("comment", "reply", "discussion", "response", "disqus"),
    ("sidebar", "aside", "rail", "widget", "related"),
    ("advert", "ad", "ads", "sponsored", "banner"),
    ("notice", "cookie", "consent", "alert", "gdpr"),
    ("menu", "nav", "navigation", "breadcrumb", "toolbar"),
    ("content", "article", "story", "body", "post"),
    ("footer", "bottom", "copyright", "legal", "imprint"),
    ("promo", "newsletter", "subscribe", "popup", "social"),
]


def _renamed(page: str, turn: int) -> str:
    for first, *others in _SYNONYMS:
        if turn:
            page = re.sub(rf'((?:class|id)="[^"]*){first}', rf"\1{others[turn - 1]}", page)
    return page


PAGES = [_renamed(page, turn) for turn in range(5) for page in _PATTERNS]
