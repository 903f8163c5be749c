"""Labelled pages that the default extraction model is counted from.

All pages are made up for this purpose.  ``data-main`` is 1 where main text
begins and 0 where something else interrupts it; elements inside inherit the label.
"""

LONG = ("The council met on Tuesday to discuss the new bridge across the river, which has been planned for eleven "
        "years. After three hours the members agreed to begin the work in spring, provided that the ferry keeps running.")
SHORT = "It was a quiet evening."
LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News from the town</a></li><li><a href="/c">Contact</a></li></ul>'

PAGES = [
    # A news page
    f"""<html><body><header class="site-header"><a href="/">The Daily Example</a></header><nav>{LINKS}</nav>
    <div class="ad">Buy two lamps and get one free this week only.</div>
    <article data-main="1"><h1>Bridge to be built at last</h1><p>{LONG}</p><p>{SHORT}</p><p>{LONG}</p>
    <blockquote><p>We have waited long enough.</p></blockquote><p>{LONG}</p></article>
    <aside><h3>Most read</h3>{LINKS}</aside><footer><p>Copyright Example Press. All rights reserved.</p></footer></body></html>""",
    # An article interrupted by an advert and a sign-up form
    f"""<html><body><nav>{LINKS}</nav><article data-main="1"><h1>How to prune apple trees</h1><p>{LONG}</p>
    <div class="advert" data-main="0"><p>{SHORT}</p></div><h2>When to begin</h2><p>{LONG}</p><p>Yes.</p>
    <form class="newsletter" data-main="0"><p>Subscribe to our letter and never miss a story again.</p><label>Email</label></form>
    <ul><li>A sharp saw</li><li>A ladder that stands firmly on soft ground</li></ul><p>{LONG}</p></article>
    <footer>{LINKS}<p>Imprint</p></footer></body></html>""",
    # A blog with long reader comments
    f"""<html><body><div class="cookie-notice"><p>We use cookies to improve your visit. You can change this at any time.</p></div>
    <div id="header"><h1><a href="/">My garden</a></h1></div><div id="content"><div class="post-content" data-main="1">
    <h2>Frost in May</h2><p>{LONG}</p><p>{LONG}</p><p>{SHORT}</p><p>{LONG}</p></div>
    <div class="share"><a href="/s">Share this</a></div>
    <section id="comments"><h3>Comments</h3><ol><li class="comment"><p>{LONG}</p></li><li class="comment"><p>{SHORT}</p></li>
    <li class="comment"><div class="reply"><p>{LONG}</p></div></li></ol></section></div>
    <div class="sidebar"><h3>About me</h3><p>{LONG}</p>{LINKS}</div><div id="footer"><p>{SHORT}</p></div></body></html>""",
    # Documentation with a menu beside the text
    f"""<html><body><header role="banner"><p>Example tool, version 3</p></header><div class="menu">{LINKS}</div>
    <main data-main="1"><h1>Getting started</h1><p>{LONG}</p><h2>Installing</h2><pre>install example</pre>
    <table><tr><th>Option</th><th>Meaning</th></tr><tr><td>-v</td><td>Say more about each step</td></tr></table>
    <p>{LONG}</p><dl><dt>Server</dt><dd>The machine that answers.</dd></dl></main>
    <footer><p>{SHORT}</p></footer></body></html>""",
    # Text in sections, with related stories and a notice
    f"""<html><body><div class="notice"><p>This site will be closed for maintenance on Sunday from eight to ten.</p></div>
    <nav>{LINKS}</nav><article data-main="1"><header><h1>A walk along the coast</h1></header><section><h2>Morning</h2><p>{LONG}</p>
    <figure><figcaption>The old lighthouse at low tide</figcaption></figure><p>{LONG}</p></section><section><h2>Noon</h2><p>{SHORT}</p>
    <p>{LONG}</p></section><div class="related" data-main="0"><h3>Read more</h3>{LINKS}</div>
    <section class="comments" data-main="0"><h3>What readers say</h3><p>{LONG}</p><p>{LONG}</p></section></article>
    <aside class="promo"><p>{LONG}</p></aside><footer><p>{LONG}</p></footer></body></html>""",
    # Plain markup without helpful names
    f"""<html><body><div>{LINKS}</div><div><div data-main="1"><h1>Notes on bread</h1><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p>
    <p>{SHORT}</p></div></div><div><a href="/p">Privacy</a> <a href="/t">Terms</a></div></body></html>""",
    # A short text among much else
    f"""<html><body><nav>{LINKS}{LINKS}</nav><div class="banner"><p>{LONG}</p></div><article data-main="1"><h1>Closed today</h1>
    <p>{SHORT}</p></article><div class="ad"><p>{LONG}</p></div><aside><p>{SHORT}</p>{LINKS}</aside>
    <form id="search"><p>What are you looking for?</p></form><footer>{LINKS}</footer></body></html>""",
    # Reader comments inside the article element
    f"""<html><body><nav>{LINKS}</nav><article data-main="1"><h1>Ten years of the market hall</h1><p>{LONG}</p><p>{LONG}</p>
    <section class="comments" data-main="0"><h3>Comments</h3><p>{LONG}</p><p>{SHORT}</p><p>{LONG}</p></section></article>
    <footer><p>{SHORT}</p></footer></body></html>""",
    f"""<html><body><article data-main="1"><h1>A new ferry</h1><p>{LONG}</p><section><p>{LONG}</p></section>
    <div class="comment-list" data-main="0"><div class="comment"><p>{LONG}</p></div><div class="comment"><p>{LONG}</p></div></div>
    </article><section id="comments"><p>{LONG}</p></section></body></html>""",
]
