"""Generate synthetic training pages for an unlabelled crawl by placing its sentences in common web layouts.

The layouts vary in how informative their markup is. A section may have a semantic tag, a descriptive class name,
or neither, so the model must also learn from text and position features.
"""

from collections.abc import Callable, Iterator, Sequence
from html import escape
from random import Random

from tillstream.llm.extraction.features import NAME_HINTS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "side": "aside",
    "form": "form",
}


def generate_labelled_pages(
    sentences: Sequence[str], num_pages: int, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield `num_pages` (HTML, main text) pairs built from non-empty `sentences`, with one main block per text line."""
    rng = Random(seed)
    for _ in range(num_pages):
        builder = _PageBuilder(sentences, rng)
        yield builder.html(), "\n".join(builder.main_blocks)


class _PageBuilder:
    def __init__(self, sentences: Sequence[str], rng: Random) -> None:
        self._sentences, self._random = sentences, rng
        self._style = rng.choices(["semantic", "named", "bare"], [5, 4, 1])[0]
        self._texts = 0
        self.main_blocks: list[str] = []

    def html(self) -> str:
        top = self._some(
            (0.3, self._notice),
            (0.7, self._header),
            (0.8, self._menu),
            (0.4, self._advert),
        )
        column = (
            self._some((0.2, self._menu), (0.1, self._notice), (0.1, self._advert))
            + self._article()
        )
        column += self._some(
            (0.2, self._advert),
            (0.2, self._side),
            (0.5, self._comments),
            (0.3, self._form),
        )
        if self._chance(0.5):
            column = (
                f"<main>{column}</main>"
                if self._style == "semantic"
                else self._part("content", column)
            )
        columns = [self._some((0.3, self._side)), column, self._some((0.5, self._side))]
        if self._style != "semantic" and self._chance(0.2):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        bottom = self._some(
            (0.2, self._advert), (0.9, self._footer), (0.2, self._notice)
        )
        return f"<body>{top}{''.join(columns)}{bottom}</body>"

    def _article(self) -> str:
        html = (
            self._main(self._random.choice(["h1", "h1", "h1", "h2"]), 3, 14)
            if self._chance(0.85)
            else ""
        )
        html += self._some((0.2, self._extra))
        if self._style == "semantic" and self._chance(0.25):
            html = f"<header>{html}</header>"
        passages = [
            self._passage() for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 12]))
        ]
        if self._chance(0.15):
            passages = [f"<section>{passage}</section>" for passage in passages]
        html += (
            self._part("content", "".join(passages))
            if self._chance(0.3)
            else "".join(passages)
        )
        if self._style != "bare":
            html += self._some(
                (0.2, self._extra), (0.1, self._footer), (0.15, self._comments)
            )
        if self._style != "semantic":
            return self._part("content", html)
        return (
            f"<article>{html}</article>"
            if self._chance(0.8)
            else f"<main>{html}</main>"
        )

    def _passage(self) -> str:
        kind = self._random.choices(
            ["p", "short", "h2", "list", "table", "other"], [10, 4, 2, 1, 1, 2]
        )[0]
        if kind == "list":
            html = f"<ul>{self._repeat(lambda: self._main('li', 1, 16), 2, 5)}</ul>"
        elif kind == "table":
            rows = (
                self._main(cell_tag, 1, 3) + self._main(cell_tag, 1, 6)
                for cell_tag in ("th", "td", "td")
            )
            html = f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"
        elif kind == "h2":
            html = self._main(
                self._random.choice(["h2", "h3", "h4"]), 1, 8
            ) + self._main("p", 10, 120)
        elif kind == "other":
            html = self._main(
                self._random.choice(["blockquote", "pre", "div", "figcaption"]), 3, 60
            )
        else:
            html = (
                self._main("p", 1, 10) if kind == "short" else self._main("p", 10, 140)
            )
        if self._style != "bare" and self._chance(0.12):
            boilerplate_builders = [
                self._advert,
                self._advert,
                self._side,
                self._form,
                self._notice,
                self._menu,
            ]
            html += self._random.choice(boilerplate_builders)()
        return html

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 3))

    def _header(self) -> str:
        tag = self._random.choice(["h1", "h2", "div", "p"])
        tagline = self._some((0.5, lambda: self._other("p", 3, 14)), (0.3, self._menu))
        return self._part("header", self._other(tag, 1, 4) + tagline)

    def _footer(self) -> str:
        notice = (
            f"<p>&copy; {escape(self._text(2, 16))}</p>"
            if self._chance(0.6)
            else self._other("p", 3, 50)
        )
        return self._part(
            "footer", self._some((0.4, lambda: self._links(1, 3))) + notice
        )

    def _side(self) -> str:
        body = (
            self._links(2, 10)
            if self._chance(0.6)
            else self._repeat(lambda: self._other("p", 6, 70), 1, 3)
        )
        return self._part(
            "side", self._some((0.6, lambda: self._other("h3", 1, 3))) + body
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._other(self._random.choice(["p", "span"]), 5, 60)
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._other(self._random.choice(["p", "span", "span", "a"]), 1, 60),
        )

    def _form(self) -> str:
        return self._part(
            "form",
            self._other(self._random.choice(["p", "label", "h3"]), 2, 25) + "<input>",
        )

    def _extra(self) -> str:
        return self._part(
            "extra",
            self._links(1, 2) if self._chance(0.5) else self._other("span", 2, 8),
        )

    def _comments(self) -> str:
        template = self._random.choice(
            ["<div>{}</div>", "<li>{}</li>", "<article>{}</article>", "{}"]
        )
        if self._style == "bare" or self._chance(0.4):
            template = self._part("comment", "{}")
        has_author = self._style == "bare" or self._chance(0.6)

        def build_comment() -> str:
            return template.format(
                (self._other("div", 1, 4) if has_author else "")
                + self._other("p", 3, 110)
            )

        return self._part(
            "comment",
            self._some((0.7, lambda: self._other("h3", 1, 2)))
            + self._repeat(build_comment, 1, 6),
        )

    def _part(self, hint: str, html: str) -> str:
        if self._style == "semantic" and hint in _SEMANTIC_TAGS and self._chance(0.8):
            return f"<{_SEMANTIC_TAGS[hint]}>{html}</{_SEMANTIC_TAGS[hint]}>"
        class_name = (
            "box"
            if self._style == "bare"
            else self._random.choice(NAME_HINTS[hint].split())
        )
        tag = self._random.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{class_name}">{html}</{tag}>'

    def _links(self, min_words: int, max_words: int) -> str:
        if self._chance(0.3):
            return self._repeat(
                lambda: self._other("a", min_words, max_words) + " | ", 2, 7
            )
        return f"<ul>{self._repeat(lambda: '<li>' + self._other('a', min_words, max_words), 1, 7)}</ul>"

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        self.main_blocks.append(self._text(min_words, max_words))
        words = escape(self.main_blocks[-1]).split()
        if self._chance(0.2):
            words[:3] = [f"<a>{' '.join(words[:3])}</a>"]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _other(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{escape(self._text(min_words, max_words))}</{tag}>"

    def _text(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._random.random())
        words = []
        while len(words) < num_words:
            words += self._random.choice(self._sentences).split()
        # Prefix a counter so each text is unique within the page and a label cannot match the wrong block.
        self._texts += 1
        return str(self._texts) + " ".join(
            words[-num_words:] if self._chance(0.7) else words[:num_words]
        )

    def _some(self, *options: tuple[float, Callable[[], str]]) -> str:
        return "".join(
            build_fragment()
            for probability, build_fragment in options
            if self._chance(probability)
        )

    def _repeat(
        self, build_fragment: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            build_fragment() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
