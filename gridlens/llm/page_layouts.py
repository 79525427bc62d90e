"""Synthetic HTML pages with known main text, used to train the extractor on common layouts.

Crawled pages are unlabelled, and labels inferred from markup only cover layouts that use
``article``. These pages also cover descriptive, opaque or missing class names, content-only pages,
inline adverts, and content whose class or id resembles boilerplate.
"""

import random
from string import ascii_lowercase

from gridlens.llm.dom_features import NAMING_HINTS, TOPIC_WORDS

# The model uses word lengths rather than the words themselves, so random letters are sufficient.
WORD_LENGTHS = (2, 3, 3, 3, 4, 4, 5, 5, 6, 7, 8, 10)
SUSPECT_WORDS = f"{NAMING_HINTS['furniture']} {NAMING_HINTS['comments']}".split()
# Maps each page section to its semantic tag (div if it has none) and common class or id names.
PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead top"),
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs"),
    "sidebar": ("aside", "sidebar side widget-area related"),
    "footer": ("footer", "footer site-footer legal"),
    "notice": ("div", "cookie-notice consent notice alert banner popup"),
    "advert": ("div", "ad ads advert sponsored promo ad-content"),
    "share": ("div", "share social-links tags related-posts"),
    "teasers": ("section", "more latest related recommended"),
    "teaser": ("article", "card item teaser"),
    "comments": ("section", "comments discussion comment-list responses"),
    "comment": ("article", "comment reply comment-body"),
    "article": ("article", "content post entry-content story article-body main-text"),
    "wrapper": ("main", "page container wrap layout main content has-sidebar"),
}


class Layout:
    """A synthetic page using semantic markup, descriptive or opaque class names, or bare tags."""

    def __init__(self, seed: int):
        self._rng = random.Random(seed)
        self._style = self._rng.choice(
            ["semantic", "semantic", "named", "named", "coded", "bare"]
        )
        self._blocks: list[str] = []
        self.html = self._rng.choices(
            [self._page, self._article, self._note], [88, 7, 5]
        )[0]()
        self.main_text = "\n".join(self._blocks)

    def _phrase(self, min_words: int, max_words: int) -> str:
        lengths = self._rng.choices(
            WORD_LENGTHS, k=self._rng.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._rng.choices(ascii_lowercase, k=length)) for length in lengths
        )

    def _prose(self, max_words: int) -> str:
        words = self._phrase(2, self._rng.choice([8, max_words, max_words]))
        return words + self._sometimes(0.85, lambda: ".")

    def _sometimes(self, probability: float, build) -> str:
        return build() if self._rng.random() < probability else ""

    def _several(self, min_count: int, max_count: int, build) -> str:
        return "".join(build() for _ in range(self._rng.randint(min_count, max_count)))

    def _part(self, kind: str, inner: str) -> str:
        tag, names = PAGE_SECTIONS[kind]
        named_attr = f' {self._rng.choice(["class", "class", "id"])}="{self._rng.choice(names.split())}"'
        if kind == "article" and self._rng.random() < 0.3:
            named_attr = f' class="{self._rng.choice(names.split())} {self._topic()}"'
        if self._style == "semantic":
            needs_attr = tag in ("div", "section") or kind == "comment"
            tag = (
                "div"
                if kind in ("comment", "wrapper") and self._rng.random() < 0.6
                else tag
            )
            return f"<{tag}{named_attr if needs_attr or self._rng.random() < 0.3 else ''}>{inner}</{tag}>"
        opaque_attr = f' class="c{self._rng.randrange(99)}"'
        return f"<div{dict(named=named_attr, coded=opaque_attr, bare='')[self._style]}>{inner}</div>"

    def _topic(self) -> str:
        """Generate a class or id name for main content that could be mistaken for boilerplate."""
        hint_word = self._rng.choice(SUSPECT_WORDS)
        random_word = self._phrase(1, 1)
        topic_word = self._rng.choice(sorted(TOPIC_WORDS))
        return self._rng.choice(
            [f"{hint_word}-{random_word}", f"{random_word}-{topic_word}", topic_word]
        )

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/x">{self._phrase(1, max_words)}</a>'

    def _links(self, max_words: int = 2) -> str:
        if self._rng.random() < 0.3:
            return self._several(
                2, 7, lambda: self._link(max_words) + self._rng.choice([" ", " | "])
            )
        return f"<ul>{self._several(2, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _remark(self, max_words: int) -> str:
        text = self._prose(max_words) + self._sometimes(0.3, lambda: " " + self._link())
        return self._rng.choice([text, f"<p>{text}</p>"])

    def _heading(self) -> str:
        tag = self._rng.choice(["h2", "h3"])
        return self._sometimes(0.6, lambda: f"<{tag}>{self._phrase(1, 3)}</{tag}>")

    def _form(self) -> str:
        intro = self._sometimes(0.5, lambda: f"<p>{self._prose(25)}</p>")
        fields = f"<label>{self._phrase(1, 4)}</label><input><button>{self._phrase(1, 2)}</button>"
        return f"<form>{intro}{fields}</form>"

    def _advert(self) -> str:
        return self._part("advert", self._rng.choice([self._remark(20), self._link(8)]))

    def _named_paragraph(self) -> str:
        if self._style in ("coded", "bare"):
            return self._advert()
        class_name = self._rng.choice(
            PAGE_SECTIONS[self._rng.choice(["advert", "notice"])][1].split()
        )
        return f'<p class="{class_name}">{self._prose(30)}</p>'

    def _further_reading(self) -> str:
        def build_teaser() -> str:
            link = self._rng.choice(["{}", "<h3>{}</h3>"]).format(self._link(8))
            return self._part("teaser", f"{link}<p>{self._prose(30)}</p>")

        return self._part(
            "teasers", self._heading() + self._several(2, 4, build_teaser)
        )

    def _notice(self) -> str:
        button = self._sometimes(0.5, lambda: f"<button>{self._phrase(1, 2)}</button>")
        return self._part("notice", self._remark(50) + button)

    def _sidebar(self) -> str:
        def build_widget() -> str:
            teaser = f"{self._link(8)}<p>{self._prose(30)}</p>"
            inner = self._heading() + self._rng.choice(
                [self._links(8), teaser, self._remark(50)]
            )
            return self._rng.choice([f"{inner}<hr>", f"<div>{inner}</div>"])

        return self._part("sidebar", self._several(1, 3, build_widget))

    def _comments(self) -> str:
        has_author = self._rng.random() < 0.8
        max_words = self._rng.choice([20, 60, 120])
        is_flat = self._rng.random() < 0.25
        author_tag = self._rng.choice(["div", "b"])

        def build_comment() -> str:
            if is_flat:
                return f"<p>{self._prose(max_words)}</p>"
            name = self._rng.choice([self._link(), self._phrase(1, 4)])
            author = f"<{author_tag}>{name}</{author_tag}>" * has_author
            return self._part("comment", f"{author}<p>{self._prose(max_words)}</p>")

        thread = (
            self._heading()
            + self._several(1, 6, build_comment)
            + self._sometimes(0.3, self._form)
        )
        return self._part("comments", thread)

    def _block(self, tag: str, text: str) -> str:
        self._blocks.append(text)
        words = text.split(" ")
        if len(words) > 4 and self._rng.random() < 0.3:
            start = self._rng.randrange(len(words) - 2)
            words[start : start + 2] = [
                f'<a href="/y">{words[start]}',
                f"{words[start + 1]}</a>",
            ]
        elif self._style != "bare" and self._rng.random() < 0.3:
            self._mark_up(words)
        if tag == "boxed":
            return f"<div{' class=b' * (self._style != 'bare')}><p>{' '.join(words)}</p></div>"
        if tag == "br":
            return f"{' '.join(words)}<br><br>"
        return f"<{tag}{self._sometimes(0.1, lambda: ' class=lead')}>{' '.join(words)}</{tag}>"

    def _mark_up(self, words: list[str]) -> None:
        """Wrap a span of ``words`` in a tag with a class, or insert inline boilerplate, in place."""
        first, last = sorted(self._rng.choices(range(len(words)), k=2))
        tag, href_attr = self._rng.choice(
            [("span", ""), ("span", ""), ("a", ' href="/z"')]
        )
        if self._rng.random() < 0.7:
            class_name = self._rng.choice(["x", "x", "text", self._topic()])
            words[first] = f'<{tag}{href_attr} class="{class_name}">{words[first]}'
            words[last] += f"</{tag}>"
        else:
            advert_attrs = [
                f'class="{class_name}"'
                for class_name in PAGE_SECTIONS["advert"][1].split()
            ]
            opening_tag = (
                f"<{tag}{href_attr} {self._rng.choice([*advert_attrs, 'hidden'])}>"
            )
            position = self._rng.choice([0, first, len(words)])
            words.insert(position, f"{opening_tag}{self._prose(12)}</{tag}>")

    def _note(self) -> str:
        """Generate up to three content blocks with no surrounding boilerplate."""
        tag = self._rng.choice(["p", "p", "br", "div"])
        return self._several(
            1, self._rng.choice([1, 3]), lambda: self._block(tag, self._prose(70))
        )

    def _section(self, build_content) -> str:
        has_id = self._style in ("semantic", "named") and self._rng.random() < 0.7
        section_id = self._rng.choice([self._topic(), self._topic(), "x"])
        heading = self._sometimes(0.8, lambda: self._block("h2", self._phrase(1, 3)))
        return f"<section{f' id={section_id}' * has_id}>{heading}{build_content()}</section>"

    def _body(self, paragraph_tag: str) -> str:
        def build_items(parent_tag: str, item_tag: str, max_words: int) -> str:
            blocks = self._several(
                2, 4, lambda: self._block(item_tag, self._phrase(1, max_words))
            )
            return f"<{parent_tag}>{blocks}</{parent_tag}>"

        def build_paragraph() -> str:
            return self._block(paragraph_tag, self._prose(70))

        builder_weights = {
            build_paragraph: 24,
            lambda: self._block("h2", self._phrase(1, 7)) + build_paragraph(): 3,
            lambda: self._section(lambda: self._several(1, 3, build_paragraph)): 2,
            lambda: build_items("ul", "li", 12): 2,
            lambda: f"<table>{self._several(1, 3, lambda: build_items('tr', 'td', 3))}</table>": 1,
            lambda: self._block(
                self._rng.choice(["blockquote", "pre"]), self._prose(30)
            ): 1,
            lambda: f"<blockquote>{self._block('p', self._prose(30))}</blockquote>": 0.5,
            lambda: f"<figure><img>{self._block('figcaption', self._prose(10))}</figure>": 0.5,
            self._advert: 1.5,
            self._named_paragraph: 0.7,
            self._form: 0.4,
            self._sidebar: 0.3,
            lambda: self._part("sidebar", self._remark(70)): 0.4,
            lambda: f"<div hidden>{self._remark(30)}</div>": 0.3,
        }
        builders = self._rng.choices(
            list(builder_weights),
            builder_weights.values(),
            k=self._rng.choice([0, 1, 3, 5, 9]),
        )
        return "".join(build() for build in [build_paragraph, *builders])

    def _article(self) -> str:
        title_tag = self._rng.choice(["h1"] * 5 + ["h2"])
        title = self._sometimes(
            0.9, lambda: self._block(title_tag, self._phrase(1, 10))
        )
        if title and self._style == "semantic" and self._rng.random() < 0.2:
            title = f"<header>{title}</header>"
        paragraph_tag = self._rng.choice(["p"] * 10 + ["div", "br", "boxed"])
        layout_draw = self._rng.random()
        if layout_draw < 0.15:
            body = self._several(
                2, 3, lambda: self._section(lambda: self._body(paragraph_tag))
            )
        else:
            body = ("<div>{}</div>" if layout_draw < 0.35 else "{}").format(
                self._body(paragraph_tag)
            )
        body += self._sometimes(
            0.25, lambda: self._part("share", self._heading() + self._links(6))
        )
        body += self._sometimes(0.1, lambda: self._part("footer", self._remark(12)))
        body += self._sometimes(0.12, self._comments)
        if self._rng.random() < 0.1:
            return title + self._part("article", body)
        if self._rng.random() < 0.05:
            return f"{title}{body}"
        return self._part("article", title + body)

    def _table(self, *rows: list[str]) -> str:
        """Render page sections as the cells of a layout table."""
        cells = (
            "</td><td>".join(cell.removeprefix("<div>") for cell in row) for row in rows
        )
        return f"<table>{''.join(f'<tr><td>{row}</td></tr>' for row in cells)}</table>"

    def _page(self) -> str:
        menu = self._part("menu", self._links())
        brand = self._rng.choice(
            [f"<h1>{self._link(3)}</h1>", self._link(3), self._remark(8)]
        )
        header = self._part("header", brand + self._sometimes(0.5, lambda: menu))
        content = self._article() + self._sometimes(0.2, self._further_reading)
        content += self._sometimes(0.4, self._comments)
        columns = [
            content if self._rng.random() < 0.6 else self._part("wrapper", content)
        ]
        for build in (self._sidebar, self._advert):
            columns.insert(
                self._rng.randint(0, len(columns)), self._sometimes(0.5, build)
            )
        footer = self._sometimes(0.6, lambda: "&copy; ") + self._remark(30)
        footer += self._sometimes(0.4, self._links)
        if self._style == "bare" and self._rng.random() < 0.4:
            if self._rng.random() < 0.6:
                return self._table(
                    [self._rng.choice([header, menu])], columns, [footer]
                )
            content = self._table(columns)
        else:
            content = self._rng.choice(
                ["".join(columns), self._part("wrapper", "".join(columns))]
            )
        parts = [
            self._sometimes(0.7, lambda: header) + self._sometimes(0.6, lambda: menu),
            content,
            self._sometimes(0.9, lambda: self._part("footer", footer)),
        ]
        for build in (self._notice, self._form):
            parts.insert(self._rng.randint(0, len(parts)), self._sometimes(0.3, build))
        return f"<html><head><title>{self._phrase(2, 6)}</title></head><body>{''.join(parts)}"
