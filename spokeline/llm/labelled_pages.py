"""A small synthetic dataset of labelled pages for training the default block classifier.

Layouts range from semantic markup to plain tables, where only word counts and links distinguish the
article from boilerplate. Placeholders are filled with seeded random text of varying length, so the
classifier cannot overfit to incidental wording. Labelled pages from your own crawl will give better
results.
"""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

_LAYOUTS = (
    "<header><h1>{line}</h1><p>{line}</p></header><nav>{links}</nav><article>{article}</article>"
    "<aside><h2>{line}</h2>{teaser}{teaser}</aside><footer>{legal}</footer>",
    '<div class="cookie-notice">{text}</div><main><article>{article}</article><p>{line}</p>'
    '<section id="comments"><h2>{line}</h2>{teaser}<p>{line}</p>{teaser}</section></main>',
    "<div>{text}</div><div>{line}</div>{links}<article>{article}</article>"
    "<div><h3>{line}</h3>{teaser}<p>{text}</p>{teaser}</div><div>{legal}</div>",
    '<div id="menu">{links}</div><div class="post">{article}</div><div class="sidebar">{links}'
    '<p>{text}</p></div><form><p>{line}</p></form><div id="footer">{legal}</div>',
    '<div id="content">{links}{article}<div class="ad">{text}</div>{links}</div>',
    "<main>{article}</main>",
    "<div>{line}</div>{links}<div>{article}</div>{links}<div>{legal}</div>",
    "<table><tr><td>{line}{links}</td><td>{article}</td><td>{links}<p>{line}</p>{links}</td></tr>"
    "</table><p>{line}</p>",
    "{article}",
)
_FILLER_WORDS = "the old ferry crossed our river again on a grey morning with forty people aboard".split()


def generate_labelled_pages(
    spark: SparkSession, pages_per_layout: int = 20
) -> DataFrame:
    """Generate pages with their ``html`` and expected main ``text``, one block per line."""
    rng = Random(0)
    pages = [
        _generate_page(layout, rng)
        for layout in _LAYOUTS
        for _ in range(pages_per_layout)
    ]
    return spark.createDataFrame(pages, "html string, text string")


def _generate_page(layout: str, rng: Random) -> tuple[str, str]:
    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices(_FILLER_WORDS, k=rng.randint(min_words, max_words)))

    def make_link() -> str:
        return f'<a href="/">{make_text(1, rng.choice([2, 12]))}</a>'

    def make_paragraph() -> str:
        variants = (
            make_text(20, 90),
            make_text(20, 90),
            make_text(1, 20),
            f"{make_text(3, 30)} {make_link()} {make_text(1, 9)}",
        )
        return f"<p>{rng.choice(variants)}.</p>"

    # Every article block ends in a full stop, so it can never equal a boilerplate block.
    article = [make_paragraph() for _ in range(rng.randint(1, 7))]
    if len(article) > 4:
        article[2] = rng.choice(
            [f"<h2>{make_text(1, 5)}.</h2>", f"<p>{make_link()[:-4]}.</a></p>"]
        )
    if rng.random() < 0.8:
        article.insert(0, f"<h1>{make_text(1, 12)}.</h1>")
    generators = {
        "article": lambda: "".join(article),
        "line": lambda: make_text(1, 9),
        "text": lambda: make_text(5, 80),
        "links": lambda: f"<ul>{''.join(f'<li>{make_link()}' for _ in range(rng.randint(3, 5)))}</ul>",
        "teaser": lambda: f"<p>{make_link()}</p><p>{make_text(5, 80)}</p>",
        "legal": lambda: f"&copy; {make_text(1, 6)} | {make_link()} | {make_link()}",
    }
    html = re.sub(r"\{(\w+)\}", lambda match: generators[match[1]](), layout)
    return html, re.sub(r"<[^>]*>", "", "\n".join(article))
