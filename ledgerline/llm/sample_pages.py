"""Labelled sample pages in many layouts, from which the main-text classifier learns."""

from __future__ import annotations

import random
from collections.abc import Iterator

# Marks each word of the main text of a sample page.
MAIN = "⁠"
_SYLLABLES = "ta ri no se lu ma ke do pi va en ur is ol an che bri sto qua mel".split()


class _Writer:
    """Writes random page parts; every part has several spellings, with and without telling names."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int, mark: str = "") -> str:
        pick = self.random
        words = ["".join(pick.choices(_SYLLABLES, k=pick.randint(1, 4))) + mark for _ in range(pick.randint(low, high))]
        for i in range(pick.randint(4, 14), len(words), pick.randint(6, 14)):
            words[i - 1] += pick.choice(",..")
        return " ".join(words).capitalize() + pick.choice([".", ".", "", "!"])

    def block(self, tags: str, names: str, content: str) -> str:
        tag, name = self.random.choice(tags.split()), self.random.choice(names.split() + [""])
        if not name and tag in ("div", "section"):
            name = self.random.choice(names.split())
        key = self.random.choice(["class", "class", "id"])
        suffix = self.random.choice(["", "", "-box", " clear", "-1"])
        return f"<{tag} {key}=\"{name}{suffix}\">{content}</{tag}>" if name else f"<{tag}>{content}</{tag}>"

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/{i}">{self.words(1, 4)}</a>' for i in range(self.random.randint(low, high))]
        if self.random.random() < 0.7:
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
        return self.random.choice([" | ", " ", "<br>"]).join(items)

    def paragraphs(self, low: int, high: int, longest: int, mark: str = "") -> str:
        out = []
        for _ in range(self.random.randint(low, high)):
            text = self.words(1, self.random.choice([6, 40, longest]), mark)
            if self.random.random() < 0.2:
                text += f' <a href="#">{self.words(1, 3, mark)}</a>'
            out.append(self.random.choice([f"<p>{text}</p>"] * 4 + [f"<p><b>{text}<br>", f"<p>{text}"]))
        return "".join(out)

    def advert(self) -> str:
        content = self.random.choice([self.words(3, 30), self.paragraphs(1, 2, 25), self.links(1, 3)])
        return self.block("div div aside section", "ad ads advert sponsored promo", content)

    def comments(self) -> str:
        one = lambda: self.block("div li article", "comment reply comment-body", self.paragraphs(1, 3, 60))
        return self.block("section div", "comments discussion respond disqus",
                          f"<h3>{self.words(1, 3)}</h3>" + "".join(one() for _ in range(self.random.randint(1, 5))))

    def notice(self) -> str:
        return self.block("div section aside", "cookie-notice consent alert newsletter popup gdpr",
                          self.random.choice(["<p>{}</p>", "{}"]).format(self.words(5, 40)) + "<button>Ok</button>")

    def form(self) -> str:
        return (f'<form action="/s"><label>{self.words(1, 4)}</label><input name="q">'
                f"{self.random.choice(['', '<p>' + self.words(3, 20) + '</p>'])}<button>Go</button></form>")

    def article(self) -> str:
        pick = self.random
        parts = [f"<h{pick.choice('112')}>{self.words(1, 12, MAIN)}</h1>"] if pick.random() < 0.85 else []
        for _ in range(pick.randint(1, 4)):
            parts.append(self.paragraphs(1, 6, 120, MAIN))
            extra = pick.random()
            if extra < 0.08:
                parts.append(self.advert())
            elif extra < 0.2:
                parts.append(f"<h2>{self.words(1, 6, MAIN)}</h2>")
            elif extra < 0.32:
                items = "".join(f"<li>{self.words(1, 20, MAIN)}</li>" for _ in range(pick.randint(2, 6)))
                parts.append(f"<ul>{items}</ul>")
            elif extra < 0.38:
                parts.append(f"<blockquote>{self.paragraphs(1, 2, 40, MAIN)}</blockquote>")
            elif extra < 0.44:
                cells = lambda: "".join(f"<td>{self.words(1, 5, MAIN)}</td>" for _ in range(3))
                parts.append("<table>" + "".join(f"<tr>{cells()}</tr>" for _ in range(3)) + "</table>")
        if pick.random() < 0.15:
            parts.append(self.block("div", "share social follow", self.links(2, 4)))
        if pick.random() < 0.12:
            parts.append(self.comments())
        if pick.random() < 0.1:
            parts.append(self.block("aside div", "related more recommended", self.links(2, 5)))
        body = "".join(parts)
        if pick.random() < 0.15:
            return body
        if pick.random() < 0.04:
            return self.words(3, 60, MAIN)
        return self.block("article article main div section", "content article post entry story main-text", body)

    def page(self) -> str:
        pick = self.random
        if pick.random() < 0.06:
            return self.article()
        some = lambda chance, part: [part()] if pick.random() < chance else []
        nav = lambda: self.block("nav nav div", "nav menu navigation breadcrumb", self.links(2, 9))
        header = lambda: self.block("header header div", "header masthead banner top",
                                    f"<h1>{self.words(1, 4)}</h1>" + self.words(1, 10))
        footer = lambda: self.block("footer footer div", "footer copyright legal bottom",
                                    pick.choice(["&copy; " + self.words(2, 25), self.paragraphs(1, 2, 25), self.links(2, 6)]))
        side = lambda: self.block("aside aside div", "sidebar widget related side",
                                  f"<h3>{self.words(1, 4)}</h3>" + pick.choice([self.links(3, 8), self.paragraphs(1, 3, 40)]))
        before = some(0.5, header) + some(0.8, nav) + some(0.25, self.notice) + some(0.35, self.advert) + some(0.2, self.form)
        after = some(0.3, self.comments) + some(0.3, self.advert) + some(0.15, self.form) + some(0.15, self.notice)
        middle = some(0.25, side) + some(0.95, self.article) + some(0.25, side)
        content = "".join(middle + after)
        for _ in range(pick.choice([0, 0, 1, 2])):
            content = f'<div class="{pick.choice(["wrapper", "container", "page", "row"])}">{content}</div>'
        return f"<html><body>{''.join(before)}{content}{''.join(some(0.85, footer))}</body></html>"


def labelled_pages(count: int = 900, seed: int = 3) -> Iterator[tuple[str, str]]:
    """Sample pages with the mark that only words of their main text carry."""
    writer = _Writer(seed)
    for _ in range(count):
        yield writer.page(), MAIN
