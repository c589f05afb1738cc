"""Labelled pages to train main-text extraction on.

Pages are put together from common layouts with invented filler text.  The attribute
``data-label`` says whether an element's text is main text (1) or not (0); it is read as the
label and never as a feature.
"""

from __future__ import annotations

import random

MAIN = ['<article>{}</article>', '<main>{}</main>', '<main><article class="post">{}</article></main>', '<div class="article-body">{}</div>',
        '<div id="content">{}</div>', '<div class="entry-content">{}</div>', '<section class="story">{}</section>', '<div><div>{}</div></div>']
BEFORE = ['<nav><ul>{links}</ul></nav>', '<div class="menu"><ul>{links}</ul></div>', '<header><p>{short}</p><ul>{links}</ul></header>',
          '<div class="site-header"><h1>{short}</h1></div>', '<div class="breadcrumb">{link} {link}</div>', '<div class="cookie-notice"><p>{long}</p></div>',
          '<div class="ad">{long}</div>', '<div id="banner-ad"><p>{short}</p></div>', '<div role="navigation">{link}{link}{link}</div>', '<div class="alert notice">{long}</div>',
          '<form action="/search"><p>{short}</p></form>']
AFTER = ['<footer>{long}</footer>', '<footer><p>{short}</p><ul>{links}</ul></footer>', '<div class="footer">{short}</div>', '<aside><h3>{short}</h3><p>{long}</p></aside>',
         '<div class="sidebar"><h2>{short}</h2><p>{long}</p></div>', '<section class="comments"><h2>{short}</h2><div class="comment"><p>{long}</p></div><div class="comment"><p>{long}</p></div></section>',
         '<div id="comments"><ol><li><p>{long}</p></li><li><p>{short}</p></li></ol></div>', '<div class="related"><ul>{links}</ul></div>',
         '<form class="newsletter"><p>{long}</p></form>', '<div class="sponsored"><p>{long}</p></div>', '<div class="share">{link}{link}</div>']
WITHIN = ['<aside>{long}</aside>', '<div class="ad">{long}</div>', '<div class="share-buttons">{link}{link}</div>', '<div class="related-posts"><ul>{links}</ul></div>',
          '<form><p>{short}</p></form>', '<div class="newsletter-signup"><p>{long}</p></div>', '<nav>{link}{link}</nav>', '<footer>{short}</footer>', '<div class="promo">{short}</div>']
BODY = ['<p>{long}</p>'] * 6 + ['<p>{short}</p>', '<p>{word}</p>', '<h2>{short}</h2>', '<ul><li>{short}</li><li>{long}</li></ul>', '<blockquote><p>{long}</p></blockquote>', '<p>{long} {link} {long}</p>',
                               '<table><tr><td>{word}</td><td>{short}</td></tr></table>', '<pre>{long}</pre>', '<div>{long}</div>', '<figure><figcaption>{short}</figcaption></figure>', '<section><h3>{short}</h3><p>{long}</p></section>']


def labelled_pages(count: int = 400, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    syllables = [a + b for a in "b d f g k l m n p r s t v".split() for b in "a e i o u".split()]

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))).capitalize() + rng.choice([".", ".", ""])

    def fill(part: str) -> str:
        for name, make in (("{links}", lambda: "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 7)))),
                           ("{link}", lambda: f'<a href="/x">{words(1, 3)}</a>'), ("{long}", lambda: words(9, 70)), ("{short}", lambda: words(2, 9)), ("{word}", lambda: words(1, 2))):
            while name in part:
                part = part.replace(name, make(), 1)
        return part

    def marked(part: str) -> str:
        return part.replace(" ", ' data-label="0" ', 1) if " " in part.split(">")[0] else part.replace(">", ' data-label="0">', 1)

    pages = []
    for number in range(count):
        bare = number % 4 == 0  # the article lies in the page's body itself, sometimes without any element
        body = [fill('<h1>{short}</h1>')] * rng.randint(0, 1) + [fill(rng.choice(BODY + ['{long}', '{long}<br>{long}'] * 2 * bare)) for _ in range(rng.randint(1, 12))]
        for part in rng.sample(WITHIN, rng.choice([0, 0, 1, 2])):
            body.insert(rng.randint(1, len(body)), fill(marked(part)))
        main = "".join(body) if bare else rng.choice(MAIN).format("".join(body)).replace(">", ' data-label="1">', 1)
        before, after = ("".join(fill(marked(p)) for p in rng.sample(kind, rng.randint(0, 4))) for kind in (BEFORE, AFTER))
        if number % 16 == 0:  # nothing but text
            pages.append(f'<{rng.choice(["html", "body"])} data-label="1">{fill("{long}")}')
            continue
        pages.append(f'<html><body data-label="{int(bare)}">{before}{main}{after}</body></html>')
    return pages
