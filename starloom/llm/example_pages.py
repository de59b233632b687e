"""Synthetic labelled web pages, used as the default training set for the block classifier.

Each page surrounds an article with typical boilerplate, in one of three markup styles: semantic tags, descriptive
class names or generic markup. Words are numbered placeholders, since the classifier uses no lexical features.
"""

from __future__ import annotations

import itertools
import random

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.columns import create_small_df

DEFAULT_PAGE_COUNT = 600


def generate_example_pages(
    spark: SparkSession, num_pages: int = DEFAULT_PAGE_COUNT, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with their `html` and ground-truth main `text`."""
    pages = [_PageGenerator(random.Random(f"{seed}-{i}")) for i in range(num_pages)]
    return create_small_df(
        spark,
        [(page.html(), "\n".join(page.main_text)) for page in pages],
        "html string, text string",
    )


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng
        self.numbers = itertools.count()
        self.main_text = []
        self.style = rng.choice(("tags", "classes", "plain", "plain"))

    def html(self) -> str:
        logo = self.rng.choice(("<div>{}</div>", "<h1>{}</h1>", "<p>{}</p>")).format(
            self.words(1, 6)
        )
        before = [
            self.part("header", "masthead", logo + self.links(6, 2)),
            self.part("nav", "menu", self.links(9, 2)),
        ]
        before += [
            self.part("dialog", "cookie-notice", self.prose(10, 50)),
            self.advert(),
        ]
        article = self.article()
        teasers = f"<h3>{self.words(1, 3)}</h3>{self.links(6, 9)}" + self.some(
            self.prose(8, 60)
        )
        signup = f"{self.prose(4, 25)}<label>{self.words(1, 3)}</label>"
        after = [
            self.part("aside", "sidebar", teasers),
            self.comments(),
            self.part("form", "signup", signup),
        ]
        if self.style != "plain" and self.rng.random() < 0.3:
            article = (
                f"<main>{article}{after.pop(self.rng.randrange(len(after)))}</main>"
            )
        footer = self.part(
            "footer", "footer", self.some(self.links(5, 2)) + self.prose(3, 40)
        )
        chance = self.rng.choice((0.1, 0.6, 0.6, 0.8, 0.8))
        before, after, footer = (
            self.some(*parts, chance=chance)
            for parts in (before, [*after, self.advert()], [footer])
        )
        return f"<html><body>{before}{article}{after}{footer}</body></html>"

    def article(self) -> str:
        headline = self.kept("h1", 1, 14) if self.rng.random() < 0.9 else ""
        if self.style != "plain" and self.rng.random() < 0.25:
            headline = self.part(
                "header",
                "post-header",
                headline + self.some(self.prose(2, 8)),
                marked=True,
            )
        make_passage = (
            self.passage
            if self.rng.random() < 0.9
            else lambda: self.kept("div", 3, 150)
        )
        body = "".join(
            make_passage() for _ in range(self.rng.choice((1, 1, 2, 4, 7, 12)))
        )
        if self.style == "plain" and self.rng.random() < 0.25:
            return headline + body
        body = f"<div>{body}</div>" if self.rng.random() < 0.25 else body
        boilerplate = self.some(
            self.links(5, 8), self.comments(marked=True), chance=0.15
        )
        return self.part(
            "article",
            "post-content",
            headline + body + boilerplate,
            marked=self.style != "plain",
        )

    def passage(self) -> str:
        draw = self.rng.random()
        if draw < 0.1:
            section = self.kept("h2", 1, 9) + self.kept("p", 5, 90)
            return self.rng.choice((section, f"<section>{section}</section>"))
        if draw < 0.18:
            return (
                "<ul>"
                + "".join(self.kept("li", 1, 20) for _ in range(self.rng.randint(2, 5)))
                + "</ul>"
            )
        if draw < 0.22:
            return (
                "<table><tr>"
                + "".join(self.kept("td", 1, 6) for _ in range(3))
                + "</tr></table>"
            )
        if draw < 0.32:
            return self.kept(self.rng.choice(("blockquote", "pre", "div")), 2, 80)
        if draw < 0.38:
            return self.kept("p", 20, 120) + self.advert(marked=True)
        return self.kept("p", *self.rng.choice(((1, 8), (8, 60), (30, 200))))

    def kept(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate a block and record it as main text. Some paragraphs contain a link, which may span all of a short one."""
        self.main_text.append(self.words(min_words, max_words))
        words = self.main_text[-1].split()
        num_link_words = (
            self.rng.randint(1, 6) if tag == "p" and self.rng.random() < 0.3 else 0
        )
        return f"<{tag}><a href='#'>{' '.join(words[:num_link_words])}</a> {' '.join(words[num_link_words:])}</{tag}>"

    def comments(self, marked: bool | None = None) -> str:
        entry_tag = (
            self.rng.choice(("div", "div", "article"))
            if self.style == "tags"
            else "div"
        )
        entries = [
            f"<{entry_tag}><div><a href='#'>{self.words(1, 2)}</a> {self.words(1, 4)}</div>{self.prose(3, 70)}</{entry_tag}>"
            for _ in range(self.rng.randint(1, 4))
        ]
        content = f"<h2>{self.words(1, 2)}</h2>{''.join(entries)}"
        return self.part(
            "section id='comments'",
            "comments",
            content,
            marked or entry_tag == "article" or None,
        )

    def advert(self, marked: bool | None = None) -> str:
        tag = self.rng.choice(("div class='ad'", "p class='sponsored'"))
        return self.part(tag, "advert", self.words(3, 30), marked)

    def part(
        self, tag: str, class_name: str, content: str, marked: bool | None = None
    ) -> str:
        """Wrap content in the page's markup style. If `marked` is None, even semantic styles sometimes use a generic div."""
        if marked is None:
            marked = self.style != "plain" and self.rng.random() < 0.8
        if marked and self.style == "tags":
            return f"<{tag}>{content}</{tag.split()[0]}>"
        return f"<div class='{class_name if marked else 'box'}'>{content}</div>"

    def links(self, max_links: int, max_words: int) -> str:
        links = [
            f"<a href='#'>{self.words(1, max_words)}</a>"
            for _ in range(self.rng.randint(2, max_links))
        ]
        if self.rng.random() < 0.3:
            return f"<div>{' | '.join(links)}</div>"
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def prose(self, min_words: int, max_words: int) -> str:
        return f"<p>{self.words(min_words, max_words)}</p>"

    def some(self, *parts: str, chance: float = 0.65) -> str:
        return "".join(
            part
            for part in self.rng.sample(parts, len(parts))
            if self.rng.random() < chance
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"word{i}"
            for i in itertools.islice(
                self.numbers, self.rng.randint(min_words, max_words)
            )
        )
