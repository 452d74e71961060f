"""Data augmentation: render paragraphs from the corpus in randomly generated page layouts.

Training only on pages with semantic markup teaches the labeller to rely on that markup alone.
Synthetic layouts have ground-truth labels even when the markup is missing or misleading, so the
labeller learns to use block order, structure and neighbouring blocks.
"""

import random
import string
from collections.abc import Callable, Sequence
from html import escape

from reelgauge.llm.pages.blocks import AMBIGUOUS_HINT_WORDS, HINT_WORDS

# Private-use character prefixed to each article block. It is never part of a word.
ARTICLE_MARK = "\ue000"

# Maps each page section to its semantic HTML tag (if any) and its common class or id names.
_PAGE_SECTIONS = {
    "article": ("article", ["post"]),
    "main": ("main", ["content"]),
    "header": ("header", ["header"]),
    "menu": ("nav", ["menu", "nav"]),
    "sidebar": ("aside", ["sidebar", "sidebar", "side"]),
    "footer": ("footer", ["footer", "foot"]),
    "advert": (None, ["advert", "advert", "sponsor"]),
    "notice": (None, ["notice", "popup"]),
    "related": (None, ["related", "pager"]),
    "comments": (None, ["comments"]),
    "comment": (None, ["comment"]),
}
_HINTS = sorted(HINT_WORDS - {"header"})
_EVERYDAY_HINTS = sorted(AMBIGUOUS_HINT_WORDS)
_COMMENT_HEADINGS = (
    "Comments",
    "3 comments",
    "Reader comments",
    "2 responses",
    "Replies",
)
_RARE_BLOCK_TAGS = "h2 h3 ul ol table blockquote pre".split()


def generate_random_layout(paragraphs: Sequence[str], rng: random.Random) -> str:
    """Generate a random HTML page from the given paragraphs. A few pages have no article."""
    return _LayoutGenerator(paragraphs, rng).page()


class _LayoutGenerator:
    def __init__(self, paragraphs: Sequence[str], rng: random.Random):
        self._paragraphs, self._rng = paragraphs, rng
        self._marked_share = rng.choice([0.0, 0.0, 0.0, 0.6, 1.0, 1.0])
        self._furnished_share = rng.choice([0.0, 0.3, 0.5, 0.5, 0.8, 0.8, 0.8, 1.0])
        layout_styles = (
            ["boxes"] if self._marked_share else ["boxes"] * 3 + ["table", "flat"]
        )
        self._frame = rng.choice(layout_styles)
        self._paragraph_tag = rng.choice(["p"] * 4 + ["div"])

    def page(self) -> str:
        top = self._some(
            self._notice, self._header, self._menu, self._notice, self._advert
        )
        bottom = self._some(self._sidebar, self._advert, share=0.6) + self._some(
            self._footer
        )
        bottom += self._some(self._notice, share=0.3)
        if self._rng.random() < 0.04:
            return top + self._menu() + bottom
        content = self._article() + self._some(
            self._related, self._comments, self._form, share=0.7
        )
        if self._frame == "table":
            left = self._some(self._menu, self._sidebar)
            right = self._some(
                self._line, lambda: self._words(15), self._advert, share=0.4
            )
            top = self._some(lambda: self._words(4), share=0.4) + top
            columns = f"<td>{left}<td>{content}<td>{right}"
            return f"<table><tr><td>{top}<tr>{columns}<tr><td>{bottom}</table>"
        if self._frame == "boxes" and self._rng.random() < 0.5:
            content = self._part("main", self._some(self._menu, share=0.3) + content)
        sidebar = self._some(self._sidebar, share=0.4)
        content = self._rng.choice([sidebar + content, content + sidebar])
        if self._frame == "boxes" and self._rng.random() < 0.3:
            content = self._wrapper(content)
        page = top + content + bottom
        return self._rng.choice(
            [page] * 6 + [self._box(page)] * 3 + [self._wrapper(page)]
        )

    def _article(self) -> str:
        rng = self._rng
        blocks = [
            self._article_piece()
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8, 12, 24]))
        ]
        blocks.append(self._block(self._paragraph_tag, self._prose(), main=True))
        if self._frame != "flat" and rng.random() < 0.15:
            tag = rng.choice(["div", "section"])
            blocks = [f"<{tag}>{block}</{tag}>" for block in blocks]
        if self._frame != "flat" and rng.random() < 0.3:
            index = rng.choice([len(blocks), rng.randint(0, len(blocks))])
            blocks[index:index] = [self._chapter() for _ in range(rng.randint(1, 3))]
        if len(blocks) > 1 and rng.random() < 0.4:
            make_boilerplate = rng.choice(
                [self._advert, self._advert, self._related, self._form]
            )
            blocks.insert(rng.randrange(len(blocks)), make_boilerplate())
        body = "".join(blocks)
        if rng.random() < 0.25:
            body = rng.choice([self._box(body), f"<section>{body}</section>"])
        title_tags = ["h1"] * 5 + ["h2"] + ["div"] * 4 * (self._paragraph_tag == "div")
        title = self._block(rng.choice(title_tags), self._words(12), main=True)
        title = rng.choice([title] * 6 + ["", self._box(title)])
        if not self._furnished_share and rng.random() < 0.6:
            return rng.choice([title + body, body, ARTICLE_MARK + self._prose()])
        if self._marked_share == 1:
            title = rng.choice(
                [title, title, self._part("header", title + self._line(4))]
            )
            body += self._some(self._sidebar, self._notice, self._footer, share=0.3)
            body += self._some(self._comments, share=0.6)
            return self._part(rng.choice(["article", "article", "main"]), title + body)
        return self._part("article", title + body)

    def _chapter(self) -> str:
        """Generate an article section whose id mimics a heading slug, often with a hint word."""
        rng = self._rng
        words = rng.choice(
            [[], [rng.choice(_EVERYDAY_HINTS)], [rng.choice(_HINTS), self._noise()]]
        )
        words += [self._noise() for _ in range(rng.randint(not words, 1))]
        blocks = [self._article_piece() for _ in range(rng.choice([0, 0, 1, 2, 4]))]
        body = "".join(
            [*blocks, self._block(self._paragraph_tag, self._prose(), main=True)]
        )
        heading = f"{ARTICLE_MARK}{self._words(4)}</h2>"
        id_attr = f'id="{"-".join(words)}"'
        if rng.random() < 0.15:
            return f"<h2 {id_attr}>{heading}{body}"
        tag = rng.choice(["section"] * 4 + ["div"])
        has_heading = tag == "div" or rng.random() < 0.8
        return f"<{tag} {id_attr}>{f'<h2>{heading}' * has_heading}{body}</{tag}>"

    def _wrapper(self, content: str) -> str:
        """Wrap content in a form, or in a container with a misleading boilerplate name."""
        if self._rng.random() < 0.3:
            return f'<form id="{self._noise()}{self._rng.choice(["", "Form"])}">{content}</form>'
        return self._box(
            content, self._rng.choice(["", "content-"]) + self._rng.choice(_HINTS)
        )

    def _article_piece(self) -> str:
        def make_items(tag: str, max_words: int) -> str:
            count = self._rng.randint(2, 4)
            return "".join(
                self._block(tag, self._words(max_words), main=True)
                for _ in range(count)
            )

        kind = self._rng.choice([self._paragraph_tag] * 24 + _RARE_BLOCK_TAGS)
        if kind in ("ul", "ol"):
            return f"<{kind}>{make_items('li', 20)}</{kind}>"
        if kind == "table":
            return f"<table><tr>{make_items('th', 2)}</tr><tr>{make_items('td', 4)}</tr></table>"
        return self._block(
            kind, self._words(8) if kind[0] == "h" else self._prose(), main=True
        )

    def _header(self) -> str:
        site_name = self._rng.choice([self._block("h1", self._link(3)), self._line(4)])
        if self._frame == "boxes" and self._rng.random() < 0.3:
            site_name = self._block("h1", self._words(2))
            return (
                self._rng.choice([site_name, self._part("header", site_name)])
                + self._menu()
            )
        return self._part(
            "header", site_name + self._some(self._line, self._menu, share=0.6)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _related(self) -> str:
        return self._part("related", self._some(self._heading) + self._links(9))

    def _sidebar(self) -> str:
        intro = self._some(self._heading, self._line, lambda: self._line(60), share=0.7)
        return self._part(
            "sidebar", intro + self._links(7) + self._some(self._line, share=0.3)
        )

    def _advert(self) -> str:
        text = self._rng.choice([self._link(12), f"{self._words(20)} {self._link(3)}"])
        text = (
            self._rng.choice([text, self._prose()]) if self._marked_share == 1 else text
        )
        label = self._rng.choice(["Advertisement ", "Sponsored: ", ""])
        return self._part("advert", self._bare_or_paragraph(label + text))

    def _notice(self) -> str:
        text = f"{self._rng.choice(['This site uses cookies.', ''])} {self._words(30)}"
        return self._part(
            "notice", self._bare_or_paragraph(f"{text} {self._some(self._link)}")
        )

    def _comments(self) -> str:
        def make_comment() -> str:
            author = self._rng.choice(["", self._words(2), self._line(3)])
            return self._part("comment", author + self._block("p", self._prose()))

        comments = "".join(make_comment() for _ in range(self._rng.randint(1, 6)))
        if self._marked_share and self._rng.random() < 0.4:
            # Only the id distinguishes these comments from an article section.
            plain = "".join(
                self._block("p", self._prose()) for _ in range(self._rng.randint(1, 4))
            )
            heading = self._rng.choice(
                [self._heading(), self._block("h2", self._words(2)), ""]
            )
            body = self._rng.choice([comments, plain])
            return f'<section id="comments">{heading}{body}</section>'
        if self._rng.random() < 0.5:
            return self._part("comments", self._some(self._heading) + comments)
        # Even on pages with semantic markup elsewhere, only a heading may identify the comments.
        heading = self._block(
            self._rng.choice(["h2", "h3"]), self._rng.choice(_COMMENT_HEADINGS)
        )
        return self._box(heading + comments)

    def _form(self) -> str:
        return f"<form>{self._some(self._heading)}{self._line()}</form>"

    def _footer(self) -> str:
        formats = ["© {}", "© {} All rights reserved."] + ["{}"] * (
            self._frame != "flat"
        )
        text = self._bare_or_paragraph(
            self._rng.choice(formats).format(self._words(25))
        )
        return self._part(
            "footer", self._some(lambda: self._links(2), share=0.6) + text
        )

    def _part(self, section: str, content: str) -> str:
        tag, names = _PAGE_SECTIONS[section]
        if self._rng.random() >= self._marked_share:
            is_unwrapped = self._frame != "boxes" and section in (
                "article",
                "menu",
                "footer",
            )
            return content if is_unwrapped else self._box(content)
        if tag and self._rng.random() < 0.6:
            return f"<{tag}>{content}</{tag}>"
        return self._box(content, self._rng.choice(names))

    def _box(self, content: str, name: str = "") -> str:
        """Wrap content in a container whose class or id is ``name`` plus random suffixes."""
        attribute = self._rng.choice(["class"] * 3 + ["id"])
        n_suffixes = (
            self._rng.randint(0, 2)
            if attribute == "class"
            else self._rng.random() < 0.15
        )
        name = "-".join([name, *(self._noise() for _ in range(n_suffixes))])
        tag = self._rng.choice(["div"] * 10 + ["section"] * 2 + ["td"])
        container = f'<{tag} {attribute}="{name}">{content}</{tag}>'
        return f"<table><tr>{container}</tr></table>" if tag == "td" else container

    def _noise(self) -> str:
        return "".join(self._rng.choices(string.ascii_lowercase, k=6))

    def _bare_or_paragraph(self, text: str) -> str:
        return self._rng.choice([text, self._block("p", text)])

    def _some(self, *builders: Callable[[], str], share: float = 1.0) -> str:
        probability = share * self._furnished_share
        return "".join(
            build() for build in builders if self._rng.random() < probability
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._rng.randint(1, 7))]
        if self._rng.random() < 0.3:
            return self._block("div", self._rng.choice([" ", " | "]).join(links))
        return f"<ul>{''.join(self._block('li', link) for link in links)}</ul>"

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(max_words)}</a>'

    def _heading(self) -> str:
        return self._block(self._rng.choice(["h2", "h3", "h4"]), self._words(3))

    def _line(self, max_words: int = 15) -> str:
        return self._block(self._rng.choice(["p", "div"]), self._words(max_words))

    def _prose(self) -> str:
        text = escape(self._rng.choice(self._paragraphs))
        return (
            f"{self._words(9)} {self._link(5)} {text}"
            if self._rng.random() < 0.2
            else text
        )

    def _words(self, max_words: int) -> str:
        words = self._rng.choice(self._paragraphs).split(maxsplit=max_words)
        return escape(" ".join(words[: self._rng.randint(1, max_words)]))

    @staticmethod
    def _block(tag: str, content: str, main: bool = False) -> str:
        return f"<{tag}>{ARTICLE_MARK if main else ''}{content}</{tag}>"
