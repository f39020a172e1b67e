"""Synthetic labelled pages for users without their own training data: placeholder text in common site layouts.

The content model uses structural features rather than the words themselves, so it can be trained on these pages.
Hand-labelled pages from the actual crawl work better, and can be combined with them.
"""

from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazecast.llm.dom import ARTICLE_KEYWORDS, BOILERPLATE_KEYWORDS, TOPIC_KEYWORDS

_GENERIC_CLASS_NAMES = ["", "", "row", "col", "box", "inner", "x7"]
_WRAPPER_CLASS_NAMES = [
    *_GENERIC_CLASS_NAMES,
    "page",
    "site-content",
    "main",
    "with-sidebar",
    "content-sidebar-wrap",
]


class _SyntheticPage:
    """Generator for one random page, whose sections are marked by semantic tags, by class names, or not at all."""

    def __init__(self, seed: str):
        self.random = Random(seed)
        self.style = self.random.choice(["tags", "tags", "names", "names", "plain"])
        self.paragraph_tag = self.random.choice(["p"] * 8 + ["div", "br"])
        self.longest = self.random.choice([4, 15, 40, 80, 120])
        self.has_title = self.chance(0.9) or (
            self.style == "plain" and self.longest < 80
        )
        self.names_authors = self.chance(0.6)
        self.main_text: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        letters = "".join(self.random.choices(ascii_lowercase, k=5 * count))
        return " ".join(
            letters[start : start + 5] for start in range(0, len(letters), 5)
        )

    def some(self, make_fragment, min_count: int, max_count: int) -> str:
        return "".join(
            make_fragment() for _ in range(self.random.randint(min_count, max_count))
        )

    def box(
        self,
        inner_html: str,
        class_names: list[str] = _GENERIC_CLASS_NAMES,
        tag: str = "div",
    ) -> str:
        return f'<{tag} {"id" if self.chance(0.25) else "class"}="{self.random.choice(class_names)}">{inner_html}</{tag}>'

    def furniture(self, inner_html: str, tag: str | None = None) -> str:
        if self.style == "plain" or self.chance(0.1):
            return self.box(inner_html)
        if self.style == "tags" and tag:
            return self.box(inner_html, tag=tag)
        class_name = self.random.choice(
            ["", "", "", "site-", "main-", "post-"]
        ) + self.random.choice(BOILERPLATE_KEYWORDS)
        return self.box(
            inner_html, [class_name], self.random.choice(["div", "div", "section"])
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self) -> str:
        max_words = self.random.choice([2, 2, 10])
        if self.chance(0.3):
            return self.words(0, 2) + self.some(
                lambda: f" {self.link(max_words)} |", 2, 7
            )
        return f"<ul>{self.some(lambda: f'<li>{self.link(max_words)}</li>', 2, 7)}</ul>"

    def heading(self) -> str:
        return self.box(
            self.words(1, 4), tag=self.random.choice(["h2", "h3", "h4"])
        ) * self.chance(0.6)

    def note(self, max_words: int = 30) -> str:
        text = f"{self.words(2, max_words)} {self.link() * self.chance(0.3)}"
        return f"<p>{text}</p>" if self.chance(0.6) else text

    def comment(self) -> str:
        author = self.box(
            self.link() if self.chance(0.5) else self.words(1, 4),
            tag=self.random.choice(["div", "p"]),
        )
        text = self.some(lambda: self.note(80), 1, 2)
        if self.style == "plain":
            return (
                self.box(author * self.names_authors + text)
                if self.chance(0.7)
                else f"<p>{self.words(5, 80)}</p>"
            )
        text = (
            self.box(text, ["comment-body", "content", "text", ""])
            if self.chance(0.4)
            else text
        )
        tag = self.random.choice(["div", "div", "li", "article", "blockquote"])
        return self.box(
            author * self.names_authors + text, ["comment", "comment", ""], tag
        )

    def form(self) -> str:
        return self.furniture(
            f"{self.heading()}{self.note(15)}<input><button>{self.words(1, 2)}</button>",
            "form",
        )

    def extra(self) -> str:
        """Generate a boilerplate block: a notice, an advert, a form or a list of links."""
        if self.chance(0.2):
            return self.form()
        inner_html = self.note() if self.chance(0.6) else self.heading() + self.links()
        return self.furniture(
            inner_html, self.random.choice([None, None, "aside", "nav"])
        )

    def inset(self) -> str:
        """Generate in-article boilerplate that is identifiable only by its markup or links."""
        if self.style == "plain" or self.chance(0.2):
            return self.box(self.links())
        if self.chance(0.3):
            return self.box(
                self.note(), tag=self.random.choice(["aside", "footer", "form", "nav"])
            )
        if self.chance(0.3):
            return self.box(
                self.words(1, 25),
                BOILERPLATE_KEYWORDS,
                self.random.choice(["p", "span"]),
            )
        if self.chance(0.3):
            return f'<div id="{self.random.choice(TOPIC_KEYWORDS)}">{self.heading()}{self.links()}</div>'
        class_name = self.random.choice(
            BOILERPLATE_KEYWORDS + ["post-meta", "entry-footer"]
        )
        return f'<div class="{class_name}">{self.heading()}{self.note()}</div>'

    def content(self, tag: str, max_words: int) -> str:
        parts = [self.words(1, max_words)]
        if max_words > 20 and self.chance(0.25):
            parts += [self.words(1, 6), self.words(1, 10)]
        self.main_text += parts
        text = (
            parts[0] if len(parts) == 1 else '{} <a href="/">{}</a> {}'.format(*parts)
        )
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def passage(self) -> str:
        kind = self.random.choice(
            ["paragraph"] * 14
            + ["h2", "h3", "pre", "ul", "ol", "quote", "table", "dl", "inset"]
        )
        if kind in ("ul", "ol"):
            return f"<{kind}>{self.some(lambda: self.content('li', self.random.choice([4, 25])), 2, 5)}</{kind}>"
        if kind == "dl":
            return f"<dl>{self.some(lambda: self.content('dt', 3) + self.content('dd', 20), 1, 3)}</dl>"
        if kind == "quote":
            outer_tag, inner_tag = self.random.choice(
                [("blockquote", "p"), ("blockquote", "br"), ("figure", "figcaption")]
            )
            return f"<{outer_tag}>{self.content(inner_tag, 30)}</{outer_tag}>"
        if kind == "table":
            rows = self.some(
                lambda: f"<tr>{self.content('th', 2)}{self.content('td', 6)}</tr>", 2, 4
            )
            return (
                f"<table><tbody>{rows}</tbody></table>"
                if self.chance(0.5)
                else f"<table>{rows}</table>"
            )
        if kind == "inset":
            return self.inset()
        return (
            self.content(self.paragraph_tag, self.longest)
            if kind == "paragraph"
            else self.content(kind, 10)
        )

    def section(self, tag: str) -> str:
        """Generate a heading and its text. Either may have an id mimicking a heading slug, which can contain any word."""
        id_attr = (
            f' id="{self.random.choice(TOPIC_KEYWORDS)}-{self.words(1, 1)}"'
            * self.chance(0.5)
        )
        id_attr *= self.style != "plain"
        heading = self.content("h2", 6) if tag != "section" or self.chance(0.8) else ""
        text = self.content(self.paragraph_tag, self.longest) + self.some(
            self.passage, 0, 3
        )
        if self.chance(0.25):
            heading = heading.replace("<h2", f"<h2{id_attr}")
            id_attr = ""
        return f"<{tag}{id_attr}>{heading}{text}</{tag}>" if tag else heading + text

    def article(self, comments: str) -> str:
        title = (
            self.content(self.random.choice(["h1"] * 5 + ["h2"]), 12)
            if self.has_title
            else ""
        )
        if self.style != "plain" and self.chance(0.25):
            title += self.box(
                self.words(2, 6),
                ["byline", "post-meta"],
                self.random.choice(["p", "div"]),
            )
        if self.style != "plain" and self.chance(0.2):
            title = self.box(title, ["", "entry-header"], "header")
        body = self.content(self.paragraph_tag, self.longest)
        if self.chance(0.25):
            tag = self.random.choice(["section", "section", "div", ""])
            body += self.some(lambda: self.section(tag), 1, 4)
        else:
            body += self.some(
                self.passage, 2 * (not self.has_title), self.random.choice([2, 6, 14])
            )
        class_names = (
            _GENERIC_CLASS_NAMES if self.style == "plain" else ARTICLE_KEYWORDS
        )
        inner_html = (
            title
            + (self.box(body, class_names) if self.chance(0.35) else body)
            + self.inset() * self.chance(0.2)
        )
        if self.style == "tags":
            return self.box(
                inner_html + comments,
                tag=self.random.choice(["article", "article", "main"]),
            )
        return self.box(
            inner_html + comments,
            class_names,
            self.random.choice(["div", "div", "div", "section"]),
        )

    def page(self) -> str:
        site_name = self.box(
            self.link() if self.chance(0.6) else self.words(1, 3),
            tag=self.random.choice(["div", "h1"]),
        )
        menu = self.furniture(self.links(), "nav")
        header = (
            self.furniture(site_name + self.note(8) * self.chance(0.4) + menu, "header")
            if self.chance(0.6)
            else menu
        )
        comments = self.furniture(
            self.heading()
            + self.some(self.comment, 1, 6)
            + self.form() * self.chance(0.3)
        )
        comments *= self.chance(0.5)
        comments_in_article = self.style != "plain" and self.chance(0.25)
        main_html = self.article(
            self.box(comments, ["comments"]) * comments_in_article
        ) + self.some(self.extra, 0, 1)
        main_html = (
            self.some(self.extra, 0, 1)
            + main_html
            + comments * (not comments_in_article)
        )
        class_names = (
            _GENERIC_CLASS_NAMES if self.style == "plain" else _WRAPPER_CLASS_NAMES
        )
        if self.chance(0.5):
            main_html = self.box(
                main_html, class_names, "main" if self.style == "tags" else "div"
            )
        sidebar = self.furniture(
            self.some(lambda: self.heading() + self.note(50) + self.links(), 1, 2),
            "aside",
        )
        columns = self.random.choice(
            [[main_html], [sidebar, main_html], [main_html, sidebar]]
        )
        footer = self.furniture(
            self.some(self.note, 1, 2) + self.links() * self.chance(0.4), "footer"
        )
        if self.chance(0.1):
            rows = [
                [header] * self.chance(0.5),
                columns,
                [footer if self.chance(0.5) else self.note()],
            ]
            return "<table>" + "".join(
                "<tr>" + "".join(f"<td>{cell}" for cell in row) for row in rows
            )
        main_html = "".join(columns)
        main_html = self.box(main_html, class_names) if self.chance(0.4) else main_html
        parts = [
            self.some(self.extra, 0, 1),
            header * self.chance(0.9),
            main_html,
            footer * self.chance(0.9),
        ]
        body = "".join(parts) + self.some(self.extra, 0, 1)
        return (
            self.box(
                body, class_names, self.random.choice(["div", "div", "div", "form"])
            )
            if self.chance(0.3)
            else body
        )

    def bare_page(self) -> str:
        """Generate a minimal page: paragraphs with no container element, or boilerplate with no article."""
        text = self.content("h1", 8) if self.chance(0.4) else ""
        text += self.some(
            lambda: self.content(self.paragraph_tag, self.longest), bool(text), 3
        )
        if self.chance(0.4):
            return text
        advert = self.box(self.note(), BOILERPLATE_KEYWORDS) * self.chance(0.5)
        return (
            f"<nav>{self.links()}</nav>" * self.chance(0.7)
            + advert
            + text
            + f"<footer>{self.note()}</footer>"
        )


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 1500, seed: int = 42
) -> DataFrame:
    """Generate synthetic ``html`` pages, each labelled with the ``main_text`` that should be extracted from it."""
    generators = [
        _SyntheticPage(f"{seed}/{page_index}") for page_index in range(n_pages)
    ]
    pages = [
        generator.bare_page() if generator.chance(0.12) else generator.page()
        for generator in generators
    ]
    main_texts = [" ".join(generator.main_text) for generator in generators]
    return spark.createDataFrame(
        pa.table({"html": pages, "main_text": main_texts}),
        "html string, main_text string",
    )
