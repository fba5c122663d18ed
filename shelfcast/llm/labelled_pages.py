"""Pages with their main text marked, to train the text extractor on.

The pages are made up by rule, in many layouts: the article stands in different
elements, inside different wrappers, with one paragraph or many, and among
different kinds of other blocks. The attribute ``data-main`` says whether the text
in an element is main text ("1") or not ("0"); the innermost one counts.
"""

from __future__ import annotations

import random

_SYLLABLES = "ren ta la vost im er da no kel su ra pell to mi rask en ve lu osk fi nu mar tel si pa ru go sen dor".split()

# Elements that hold an article, and elements around it. Names on the outer ones
# often speak of other parts of the page.
ARTICLES = [
    "<article>", "<article>", "<article>", '<article class="post">', '<div class="story">', '<div class="article-body">', '<div class="post-content">',
    '<div class="entry-content">', '<div class="entry">', '<section class="article">', '<div id="article">', '<div class="text">',
    '<main class="content">', '<div class="news-item">', "<main>", "<div>",
]
WRAPPERS = [
    '<div class="site header-fixed">', '<div id="page">', '<div class="wrapper">', '<div class="container has-sidebar">',
    '<div id="main">', '<div class="layout menu-left">', '<div class="content-area">', '<div class="row footer-dark">',
    '<div class="comments-open">', '<div class="no-ads banner-top">', "<div>", "<main>", '<div id="content">',
]
# Other parts: L is a list of links, P a paragraph, S a few words.
BEFORE = [
    "<nav>L</nav>", '<div class="menu">L</div>', '<ul class="nav navigation">L</ul>', "<header><p>S</p>L</header>", "<header><h1>S</h1><p>P</p></header>",
    '<div class="header"><h2>S</h2></div>', '<div id="header"><a>S</a></div>', '<div class="breadcrumb"><a>S</a> <a>S</a></div>',
    '<div class="cookie-notice notice">P</div>', '<div class="cookie-banner"><p>P</p></div>', '<div class="notice">P</div>',
    '<div class="ad">P</div>', '<div class="ads"><p>P</p></div>', '<div class="advertisement">S</div>', '<div class="banner promo"><p>P</p></div>',
    '<div class="popup modal"><p>P</p></div>', '<div class="alert">P</div>', "<form><p>S</p><label>S</label></form>", '<div class="topbar">S</div>',
]
AFTER = [
    "<footer>&copy; S P</footer>", "<footer><p>P</p>L</footer>", '<div class="footer"><p>P</p></div>', '<div id="footer">S</div>', '<div class="copyright">&copy; S</div>',
    '<aside>P</aside>', '<aside class="sidebar"><h3>S</h3><p>P</p></aside>', '<div class="sidebar widget"><h3>S</h3>L</div>', '<div id="sidebar"><p>P</p></div>',
    '<section id="comments" class="comments"><h3>S</h3>C</section>', '<ol class="commentlist">K</ol>', '<ul class="comment-list">K</ul>',
    '<div class="comments-area"><h2>S</h2><ol class="comment-list">K</ol></div>', '<div class="comments">C</div>', '<div id="comments">C</div>',
    '<div class="share social"><a>S</a></div>', '<div class="related"><h3>S</h3>L</div>', '<div class="newsletter subscribe"><p>P</p></div>',
    '<div class="disclaimer legal"><p>P</p></div>', '<form class="search"><p>S</p></form>', '<div class="author-box"><p>P</p></div>', '<div class="sponsored"><p>P</p></div>',
]
_COMMENT = ['<div class="comment"><p>P</p></div>', '<article class="comment"><p>P</p><p>P</p></article>', '<div class="comment-body"><b>S</b><p>P</p></div>']
_INSIDE = ['<div class="ad" data-main="0">P</div>', '<div class="share" data-main="0"><a>S</a></div>', '<aside data-main="0"><p>P</p></aside>', '<form data-main="0"><p>P</p></form>', '<div class="advert" data-main="0"><p>P</p></div>']
_PART = ["<p>P</p>"] * 8 + ["<p>P P P", "<p>S</p>", "<h2>S</h2><p>P</p>", "<ul><li>S<li>P</ul>", "<blockquote>P</blockquote>", "<table><tr><td>S<td>S</table>", "<pre>S</pre>", "<section><h2>S</h2><p>P</p></section>", "P", "<figure><figcaption>P</figcaption></figure>", "<div>P</div>"]


def labelled_pages(count: int = 400, seed: int = 11) -> list[str]:
    """``count`` pages; the same ones for the same seed."""
    rng = random.Random(seed)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))

    def filled(template: str) -> str:
        made = {
            "S": lambda: words(rng.randint(1, 6)).capitalize(),
            "P": lambda: " ".join(f"{words(rng.randint(3, 12)).capitalize()}, {words(rng.randint(2, 9))}{rng.choice('...?!')}" for _ in range(rng.randint(1, 4))),
            "L": lambda: "<ul>" + "".join(f"<li><a>{words(rng.randint(1, 3))}</a></li>" for _ in range(rng.randint(1, 5))) + "</ul>",
            "C": lambda: "".join(filled(rng.choice(_COMMENT)) for _ in range(rng.randint(1, 3))),
            "K": lambda: "".join(f'<li class="comment">{filled(rng.choice([*_COMMENT, "<p>P</p>", "P"]))}</li>' for _ in range(rng.randint(1, 3))),
        }
        out, in_tag = [], False
        for c in template:
            in_tag = c == "<" or in_tag and c != ">"
            out.append(made[c]() if c in made and not in_tag else c)
        return "".join(out)

    def end(start: str) -> str:
        return f"</{start[1:-1].split()[0]}>"

    pages = []
    for _ in range(count):
        title = rng.choice(["<h1>S</h1>", "<h1>S</h1>", "<header><h1>S</h1></header>", "<header><h1>S</h1><p>S</p></header>", "", ""])
        parts = [title, *rng.choices(_PART, k=rng.choice([1, 1, 1, 2, 3, 5, 8]))]
        if title == "" and len(parts) == 2:
            parts[1] = "<p>P</p>"
        if rng.random() < 0.3:
            parts.insert(rng.randint(1, len(parts)), rng.choice(_INSIDE))
        start = rng.choice(ARTICLES)
        page = f'{start[:-1]} data-main="1">{"".join(parts)}{end(start)}'
        before, after = rng.choices(BEFORE, k=rng.randint(0, 4)), rng.choices(AFTER, k=rng.randint(0, 4))
        for wrapper in rng.choices(WRAPPERS, k=rng.randint(0, 3)):
            # Some of the other parts stand inside the wrappers, too.
            page = f"{wrapper}{before.pop() if before and rng.random() < 0.4 else ''}{page}{after.pop() if after and rng.random() < 0.4 else ''}{end(wrapper)}"
        pages.append(filled(f"<body>{''.join(before)}{page}{''.join(after)}</body>"))
    return pages
