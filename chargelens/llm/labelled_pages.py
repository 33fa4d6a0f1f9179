"""Small pages, made up for training, in which main text and its surroundings are marked.

``data-main`` marks an element as main text, ``data-around`` as not; everything inside follows, unless marked itself.
"""

_LINE = "The station opened early in spring and has served the whole district since, as the council had hoped. "
_LONG = "LONG"
_MENU = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "News", "Prices", "Contact"))
_TALK = "I was there last week and had to wait for an hour, what a shame! "

_PAGES = (
    f"<body><nav><ul>{_MENU}</ul></nav><div class='ad'>{_LINE}</div><article data-main><h1>A new station</h1><p>{_LONG}<p>{_LINE}</p>"
    f"<p>Short.</p></article><footer>&copy; The operator. {_LINE}</footer></body>",
    f"<body><header><a href='/'>Daily</a><p>{_LINE}</p></header><main data-main><h1>Prices rise</h1><p>{_LONG}</p><ul><li>One item</li><li>{_LINE}</li></ul>"
    f"<blockquote>{_LINE}</blockquote></main><aside><h3>Most read</h3><p>{_LONG}</p></aside><footer><p>{_LINE}</p></footer></body>",
    f"<body><div id='menu'><ul>{_MENU}</ul></div><div id='content' data-main><h1>Two chargers</h1><p>{_LONG}</p><p>{_LINE}</p><p>And so on.</p>"
    f"<div class='share' data-around><a href='#'>Share this</a></div></div><div class='sidebar'><p>{_LONG}</p></div><div class='footer'>{_LINE}</div></body>",
    f"<body><article data-main><header><h1>Night rates</h1></header><p>{_LONG}</p><h2>What changes</h2><p>{_LINE}</p><table><tr><td>Slow</td><td>12</td></tr></table>"
    f"<section class='comments' data-around><h3>Comments</h3><div><p>{_TALK * 3}</p></div><div><p>{_TALK}</p></div></section></article></body>",
    f"<body><div class='cookie-notice'><p>{_LINE}</p></div><div class='wrap'><div class='post' data-main><h2>Repairs</h2><p>{_LONG}</p><p>{_LONG}</p>"
    f"<aside data-around><p>{_LINE}</p></aside></div><div id='comments'><p>{_TALK * 4}</p><p>{_TALK}</p></div></div></body>",
    f"<body><div><div><a href='/'>Home</a> <a href='/n'>News</a></div><div data-main><h1>No names here</h1><p>{_LONG}</p><p>{_LONG}</p><p>{_LINE}</p></div>"
    f"<div><a href='/a'>{_LINE}</a></div></div></body>",
    f"<body><form class='search'><p>Search the site for a word</p></form><article data-main><p>{_LINE}</p><p>{_LONG}</p><figure><figcaption>The yard.</figcaption></figure>"
    f"<form data-around><p>{_LINE}</p></form><footer data-around><p>{_LINE}</p></footer></article><section class='related'><h3>Related</h3><p>{_LINE}</p></section></body>",
    f"<body><div role='banner'>{_LINE}</div><section id='main' data-main><h1>Map</h1><p>{_LONG}</p><pre>a = b</pre><dl><dt>Kind</dt><dd>Fast</dd></dl>"
    f"<div class='newsletter' data-around><p>{_LINE}</p></div><p>{_LINE}</p></section><div class='promo'><p>{_LONG}</p></div></body>",
    f"<body><nav><p>{_LINE}</p></nav><article data-main><h1>Brief</h1><p>Closed today.</p></article><div class='comment-list'><ol><li><p>{_TALK * 5}</p></li></ol></div></body>",
    f"<body><p data-main>{_LONG}</p><p data-main>A plain page without any parts.</p><h2 data-main>End</h2><p data-main>{_LINE}</p></body>",
    f"<body><div class='notice'>{_LINE}</div><main data-main><h1>Works</h1><p>{_LINE}</p><p>{_LONG}</p><div class='ads' data-around>{_LONG}</div>"
    f"<section id='comments' data-around><article><p>{_TALK * 2}</p></article></section></main><div class='popup'><p>{_LONG}</p></div></body>",
    f"<body><table><tr><td class='sidebar'><p>{_LONG}</p></td><td class='content' data-main><p>{_LONG}</p><p>{_LINE}</p></td></tr></table></body>",
    f"<body><header><h1>The Daily</h1></header><nav>{_MENU}</nav><article data-main><header><h1>Full house</h1></header><p>{_LONG}</p></article></body>",
    f"<body><header><h1>Charge News</h1><p>{_LINE}</p></header><main data-main><h1>Half empty</h1><p>{_LONG}</p></main></body>",
    f"<body><nav><ul>{_MENU}</ul></nav><div class='ad'>{_LINE}</div><article data-main><h1>{_LONG}</h1><p>{_LONG}</p></article><footer>{_LINE}</footer></body>",
    f"<body><article data-main><h1>Only a line</h1><p>{_LONG}</p></article><footer>{_LONG}</footer></body>",
)

#: Every page with short, middling and long paragraphs, so that length alone decides little.
LABELLED_PAGES = tuple(page.replace(_LONG, text) for page in _PAGES for text in ("Open until noon.", _LINE * 2, _LINE * 6))
