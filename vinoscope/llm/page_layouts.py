"""Labelled page layouts that the main-text model is trained on.

Layouts and texts are made up. In a layout, ``main`` on an element marks its
blocks as main text and ``rest`` marks them as something else; the inner mark
counts. ``{t}`` stands for a sentence or more, ``{s}`` for a few words, and
``{m}`` for one to eight further blocks of main text.
"""

from __future__ import annotations

import random

LAYOUTS = [
    "<head><title>{s}</title></head><body><nav rest><ul><li><a>{s}</a></li><li><a>{s}</a></li></ul></nav><div class='ad' rest>{t}</div>"
    "<article main><h1>{s}</h1><p>{t}</p>{m}</article><footer rest>&copy; {t}</footer></body>",
    "<head><title>{s}</title></head><body><header rest><div>{s}</div><nav><a>{s}</a> <a>{s}</a></nav></header><main main><h1>{t}</h1>{m}<p>{s}</p></main>"
    "<aside rest><h3>{s}</h3><p>{t}</p><ul><li><a>{t}</a></li></ul></aside><footer rest><p>{t}</p><p>{s}</p></footer></body>",
    "<head><title>{t}</title></head><body><div id='header' rest><div class='logo'>{s}</div><div class='menu'><a>{s}</a><a>{s}</a></div></div>"
    "<div id='content' main><h2>{s}</h2><div class='post-body'><p>{t}</p>{m}</div></div><div id='sidebar' rest><p>{t}</p><div>{s}</div></div>"
    "<div id='footer' rest>{t}</div></body>",
    "<body><div class='cookie-notice' rest><p>{t}</p><button>{s}</button></div><div class='navbar' rest><a>{s}</a></div><div class='article-content' main>"
    "<h1>{s}</h1>{m}</div><div class='comments' rest><h3>{s}</h3><div class='comment'><p>{t}</p></div><div class='comment'><p>{t}</p><p>{t}</p></div></div></body>",
    "<body><article main><header main><h1>{s}</h1></header><p>{s}</p>{m}<div class='share' rest><a>{s}</a><a>{s}</a></div><p>{t}</p>"
    "<aside class='related' rest><h4>{s}</h4><a>{t}</a></aside>{m}</article><section id='comments' rest><p>{t}</p><p>{t}</p></section><footer rest>{s}</footer></body>",
    "<body><div class='breadcrumbs' rest><a>{s}</a> <a>{s}</a></div><div class='entry' main><h1>{s}</h1>{m}<blockquote>{t}</blockquote><ul><li>{t}</li><li>{s}</li></ul>"
    "<div class='advert' rest>{t}</div>{m}</div><form rest><label>{s}</label><select><option>{s}</option><option>{s}</option></select><button>{s}</button></form></body>",
    "<head><title>{s}</title></head><body><section class='banner promo' rest><p>{t}</p></section><section class='story' main><h1>{t}</h1><h2>{s}</h2>{m}"
    "<table><tr><td>{s}</td><td>{s}</td></tr></table></section><section class='newsletter' rest><p>{t}</p><form><p>{t}</p></form></section></body>",
    "<body><div class='top-menu' rest><ul><li>{s}</li><li>{s}</li></ul></div><div role='main' main><p>{t}</p>{m}<pre>{t}</pre></div>"
    "<div role='complementary' rest><p>{t}</p></div><div role='contentinfo' rest><p>{t}</p></div></body>",
    "<body><nav rest>{t}</nav><article main><h1>{s}</h1><p>{s}</p></article><article main><p>{t}</p>{m}</article><div class='ads sponsored' rest><p>{t}</p><p>{t}</p></div>"
    "<div class='popup notice' rest>{t}</div></body>",
    "<body><header rest><h1>{s}</h1><p>{t}</p></header><p main>{t}</p><p main>{t}</p><p main>{t}</p><div class='footer-links' rest><a>{s}</a><a>{s}</a></div></body>",
    "<body><div class='wrapper'><div class='text' main><h1>{s}</h1>{m}<figure><figcaption>{s}</figcaption></figure></div><div class='widget' rest><p>{t}</p></div></div>"
    "<article main><h1>{s}</h1>{m}<section class='reader-comments' rest><p>{t}</p><p>{t}</p></section></article><footer rest><ul><li>{t}</li></ul></footer></body>",
    "<head><title>{s}</title></head><body><nav rest><a>{s}</a></nav><div class='ad' rest>{s}</div><article main><h1>{s}</h1><p>{s}</p></article><footer rest>{s}</footer></body>",
]


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choice("aeioulnrstmd") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice((".", ".", "", "!", "?"))


def labelled_pages(per_layout: int = 25, seed: int = 0) -> list[str]:
    """Pages in all layouts, each filled ``per_layout`` times with random words."""
    rng, pages = random.Random(seed), []
    for layout in LAYOUTS * per_layout:
        while "{m}" in layout:
            more = "".join(f"<{tag}>{{{rng.choice('tts')}}}</{tag}>" for tag in rng.choices(("p", "p", "p", "p", "h2", "div", "li"), k=rng.randint(1, 8)))
            layout = layout.replace("{m}", more, 1)
        while "{t}" in layout:
            layout = layout.replace("{t}", _words(rng, 4, 60), 1)
        while "{s}" in layout:
            layout = layout.replace("{s}", _words(rng, 1, 6), 1)
        pages.append(layout)
    return pages
