"""Small labelled pages for the main-text classifier.

The pages are made up for training. Text blocks that begin with ``BOILERPLATE_MARK`` are not
part of the main text; all others are.
"""

BOILERPLATE_MARK = "~"

SAMPLE_PAGES = (
    """<html><head><title>Tides</title></head><body>
    <header><a href="/">~Coast Almanac</a><p>~News from the shore</p></header>
    <nav><ul><li><a href="/a">~Home</a></li><li><a href="/b">~Tide tables</a></li><li><a href="/c">~Boats</a></li></ul></nav>
    <article><h1>Why tides lag behind the moon</h1>
    <p>The sea does not answer the moon at once, because water has weight and basins have shores that slow it down.</p>
    <p>Short answer: friction.</p><p>Yes.</p>
    <p>Harbour masters have kept tables of the delay for centuries, and <a href="/t">modern tables</a> still follow them.</p>
    <p><a href="/k">The tide calculator of the port authority</a></p><ul><li><a href="/u">How to read a gauge</a></li></ul>
    </article><footer>~&copy; Coast Almanac</footer></body></html>""",
    """<body><div id="wrap"><div class="menu"><a href="/1">~Start</a> <a href="/2">~Archive</a></div>
    <div id="content"><h2>Bread without kneading</h2><p>Mix flour, water, salt and a little yeast and leave the bowl alone overnight.</p>
    <ul><li>Flour</li><li>Water</li><li>Salt and yeast</li></ul><p>Bake it hot.</p>
    <blockquote>Time does the work that hands would do.</blockquote></div>
    <div class="sidebar"><h3>~Popular</h3><p>~Ten soups for cold evenings that you can cook in one pot</p></div>
    <div class="comments"><p>~I tried this at the weekend and the crust came out better than any loaf I ever bought.</p><p>~Same here!</p></div>
    </div></body>""",
    """<body><div class="cookie-notice"><p>~We use cookies to remember your choices. You can change them at any time.</p>
    <button>~Accept</button></div><main><h1>Council approves new bridge</h1>
    <p>The council voted on Tuesday to build a second bridge over the river, two years after the first plan failed.</p>
    <div class="ad">~Summer tyres at half price until Friday</div>
    <p>Work starts in spring.</p><p><a href="/v">The full text of the decision</a></p><table><tr><td>Length</td><td>240 metres</td></tr></table></main>
    <form><label>~Your address</label></form></body>""",
    """<body><p><a href="/x">~Index</a> | <a href="/y">~Next</a> | <a href="/z">~Previous</a></p>
    <p><a href="/p">~Contact us</a></p>
    <h1>Notes on birds</h1><p>Swifts sleep on the wing, which nobody believed until a pilot met a flock of them at night, far above the clouds.</p>
    <p>They land only to breed.</p><p>Read more in <a href="/s">the long study of swifts</a> that appeared last year in the journal.</p>
    <p><a href="/m">~More articles about birds</a></p><p><a href="/q">~Imprint</a> <a href="/r">~Privacy</a></p></body>""",
    """<body><div><div><h1>Meeting minutes</h1><div>Present: all members.</div><div>The treasurer presented the accounts for the year
    and the members approved them.</div><div>No other business.</div></div></div>
    <aside><p>~Next meeting in the town hall, doors open at seven, everyone is welcome to attend</p></aside>
    <div role="contentinfo"><p>~All rights reserved</p></div></body>""",
    """<body><article><header><h1>A walk in the hills</h1><p>By a walker</p></header><p>Start at the mill.</p><p>Turn left.</p>
    <p>After an hour the path leaves the wood and follows a wall of dry stone up to the ridge.</p>
    <div class="share"><a href="/f">~Share</a></div><div class="newsletter"><p>~Get a new walk in your inbox every week</p></div>
    </article><section class="related"><h2>~You may also like</h2><p>~A walk by the sea, with a map and a list of places to eat</p></section></body>""",
    """<body><form method="post" action="/page"><div class="menu"><a href="/1">~Start</a></div><div class="content sidebar-right">
    <h1>Repairing a stone wall</h1><p>Take the fallen stones away first and sort them by size, because the largest belong at the bottom.</p>
    <p>Fill the gaps.</p><div class="comments"><p>~My wall has stood for ten years now</p></div></div>
    <label>~Search this site</label><button>~Go</button></form></body>""",
)
