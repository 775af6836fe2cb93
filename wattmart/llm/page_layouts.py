"""Generate labelled synthetic training pages by rendering real text in random HTML layouts.

Labels can only be derived from crawled pages with semantic markup, and a model trained on those alone
would not generalize. The synthetic pages also place similar text in markup with descriptive class names
or anonymous containers, surrounded by typical boilerplate. All hard-coded text below is made up.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

from wattmart.llm.html_blocks import REGION_KEYWORDS

_SEMANTIC, _NAMED, _ANONYMOUS = range(3)
_BOILERPLATE_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_PARAGRAPH_TEMPLATES = (("{}", "p"), ("{}", "div"), ("<div>{}</div>", "p"))
_FILLER_TEXT = "The council met again to discuss the plan and what it would cost the town over the coming years."


def generate_page(paragraphs: Sequence[str], seed: int) -> tuple[str, set[str]]:
    """Return an HTML page built from the words in ``paragraphs``, and the texts of its article blocks."""
    builder = _PageBuilder(
        " ".join(paragraphs).split() + _FILLER_TEXT.split(), random.Random(seed)
    )
    return builder.page(), builder.main_texts


class _PageBuilder:
    def __init__(self, words: list[str], rng: random.Random):
        self._words, self._chance = words, rng
        self._style = rng.choice((_SEMANTIC, _NAMED, _ANONYMOUS))
        self._paragraph_form = rng.choices(_PARAGRAPH_TEMPLATES, (7, 2, 1))[0]
        self.main_texts: set[str] = set()

    def page(self) -> str:
        before = self._some(
            self._header,
            self._menu,
            self._notice,
            self._advert,
            self._sidebar,
            self._form,
        )
        after = self._some(
            self._comments, self._sidebar, self._advert, self._form, self._menu
        )
        if self._chance.random() < 0.4:
            tag = "main" if self._style == _SEMANTIC else "div"
            class_name = self._chance.choice(("", "content", "main", "container"))
            inner = self._some(self._advert, self._menu) + self._article() + after
            body = f'{before}<{tag} class="{class_name}">{inner}</{tag}>'
        elif self._style == _ANONYMOUS and self._chance.random() < 0.4:
            cells = (before, self._article(), self._other(3, 30), after)
            body = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr></table>"
        else:
            body = before + self._article() + after
        body += self._some(self._footer, self._footer, self._notice)
        wrapper = self._chance.choice(
            ("{}", "{}", "{}", '<div id="page">{}</div>', "<form>{}</form>")
        )
        return f"<html><body>{wrapper.format(body)}</body></html>"

    def _article(self) -> str:
        rng = self._chance
        longest = self._chance.choice((25, 80, 200))
        parts = [self._paragraph(longest, shortest=20)]
        for _ in range(rng.choice((0, 1, 3, 5, 12))):
            parts.append(
                rng.choices((self._paragraph, self._structure, self._inset), (8, 2, 1))[
                    0
                ](longest)
            )
        rng.shuffle(parts)
        body = "".join(parts)
        headline = self._main(rng.choice(("h1", "h1", "h1", "h2", "p", "div")), 1, 12)
        if self._style == _SEMANTIC and rng.random() < 0.2:
            return f"<article><header>{headline}</header>{body}</article>"
        if rng.random() < 0.3:
            body = f"<div>{body}</div>"
        if self._style != _ANONYMOUS and rng.random() < 0.3:
            body += self._some(self._comments, self._footer, self._sidebar)
        if self._style != _ANONYMOUS and rng.random() < 0.2:
            return headline + body
        return self._region(
            "content", headline + body, rng.choice(("article", "article", "main"))
        )

    def _paragraph(self, longest: int, shortest: int = 1) -> str:
        wrapper, tag = self._paragraph_form
        return wrapper.format(
            self._main(
                tag, shortest, self._chance.choice((shortest + 5, longest, longest))
            )
        )

    def _structure(self, longest: int) -> str:
        templates = (
            ("{}", "h2", 1, 8),
            ("{}", "h3", 1, 8),
            ("{}", "pre", 1, 30),
            ("{}", "blockquote", 1, 40),
            ("<ul>{}</ul>", "li", 3, 15),
            ("<table><tr>{}</tr></table>", "td", 4, 5),
            ("<figure>{}</figure>", "figcaption", 1, 15),
            ("<section>{}</section>", "p", 3, longest),
        )
        wrapper, tag, count, max_words = self._chance.choice(templates)
        return wrapper.format(
            "".join(self._main(tag, 1, max_words) for _ in range(count))
        )

    def _inset(self, _: int) -> str:
        if self._style == _ANONYMOUS:
            return self._menu()
        return self._chance.choice(
            (self._advert, self._sidebar, self._form, self._notice, self._menu)
        )()

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words)
        self.main_texts.add(text)
        link_end = (
            self._chance.randint(0, min(len(text), 30))
            if tag != "h1" and self._chance.random() < 0.15
            else 0
        )
        return (
            f"<{tag}><a>{escape(text[:link_end])}</a>{escape(text[link_end:])}</{tag}>"
        )

    def _menu(self) -> str:
        item_template, wrapper = self._chance.choice(
            (("<li><a>{}</a></li>", "<ul>{}</ul>"), ("<a>{}</a> | ", "{}"))
        )
        links = (
            item_template.format(self._other(1, 3))
            for _ in range(self._chance.randint(2, 6))
        )
        return self._region("menu", wrapper.format("".join(links)))

    def _header(self) -> str:
        title_template = self._chance.choice(
            ("<h1><a>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>")
        )
        return self._region(
            "header",
            title_template.format(self._other(1, 3))
            + self._some(self._menu, self._remark),
        )

    def _footer(self) -> str:
        line = self._chance.choice(("© {}", "{} All rights reserved.", "{}")).format(
            self._other(2, 25)
        )
        return self._region("footer", self._some(self._menu) + self._line(line))

    def _sidebar(self) -> str:
        teasers = (
            f"<li><a>{self._other(3, 10)}</a></li>"
            for _ in range(self._chance.randint(0, 4))
        )
        heading = f"<h3>{self._chance.choice(('Related', self._other(1, 3)))}</h3>"
        return self._region(
            "sidebar",
            f"{heading}<ul>{''.join(teasers)}</ul>{self._some(self._remark, self._remark)}",
        )

    def _notice(self) -> str:
        line = self._chance.choice(
            ("We use cookies. {}", "{} <a>Privacy policy</a>", "{}")
        ).format(self._other(3, 40))
        return self._region("notice", self._line(line))

    def _advert(self) -> str:
        line = self._chance.choice(("{}", "{}", "<a>{}</a>", "Sponsored: {}")).format(
            self._other(2, 40)
        )
        return self._region("advert", self._line(line))

    def _form(self) -> str:
        return (
            f"<form>{self._line(self._other(1, 40))}<input><button>Send</button></form>"
        )

    def _comments(self) -> str:
        def render_comment() -> str:
            author_template = self._chance.choice(
                ("", "<b>{} says:</b>", "<div><a>{}</a></div>", "<h4>{}</h4>")
            )
            return f"<div>{author_template.format(self._other(1, 2))}{self._remark()}</div>"

        heading = self._chance.choice(
            ("", "<h2>Comments</h2>", "<h3>Leave a reply</h3>")
        )
        return self._region(
            "comments",
            heading
            + "".join(render_comment() for _ in range(self._chance.randint(1, 5))),
        )

    def _remark(self) -> str:
        return f"<p>{self._other(3, 40 if self._style == _ANONYMOUS else self._chance.choice((30, 80, 300)))}</p>"

    def _line(self, content: str) -> str:
        return self._chance.choice(("{}", "<p>{}</p>")).format(content)

    def _region(self, region: str, content: str, tag: str | None = None) -> str:
        tag = tag or _BOILERPLATE_TAGS.get(region)
        if self._style == _ANONYMOUS:
            in_table = self._chance.random() < 0.15
            return (
                f"<table><tr><td>{content}</td></tr></table>"
                if in_table
                else f"<div>{content}</div>"
            )
        if self._style == _SEMANTIC and tag:
            return f"<{tag}>{content}</{tag}>"
        return f'<div class="{self._chance.choice(REGION_KEYWORDS[region].split())}">{content}</div>'

    def _some(self, *renderers: Callable[[], str]) -> str:
        """Call each renderer with probability 0.5, in random order, and concatenate the results."""
        return "".join(
            render()
            for render in self._chance.sample(renderers, len(renderers))
            if self._chance.random() < 0.5
        )

    def _other(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text, reversed so that it does not match any article block."""
        return escape(self._text(min_words, max_words)[::-1]) + self._chance.choice(
            ("s", "s.")
        )

    def _text(self, min_words: int, max_words: int) -> str:
        words = self._chance.choices(
            self._words, k=self._chance.randint(min_words, max_words)
        )
        return " ".join(words) + self._chance.choice(("", ".", "."))
