"""Synthetic web pages with varied layouts, each paired with its expected article text."""

from __future__ import annotations

import random

from tests.llm.samples import prose

# How a site marks up its page sections: semantic HTML elements, descriptive class names, opaque class names,
# or no markers at all.
NAMING_SCHEMES = ("elements", "words", "codes", "none")
PARAGRAPH_TEMPLATES = (
    "<p>{}</p>",
    "<div>{}</div>",
    '<div class="t">{}</div>',
    '<div class="t"><p>{}</p></div>',
    "{}<br><br>",
)

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "story": "article",
}


class SyntheticPage:
    """A randomly generated page: ``html`` is the markup and ``text`` is the expected extraction result."""

    def __init__(self, seed: int, naming_scheme: str, paragraph_template: str) -> None:
        self._draw = random.Random(seed)
        self._naming = naming_scheme
        self._paragraph = paragraph_template
        self._blocks: list[str] = []
        columns = [self._story(), self._sometimes(self._sidebar())]
        self._draw.shuffle(columns)
        layout_template = self._draw.choice(
            [
                "{}{}",
                "<div><div>{}</div>{}</div>",
                "<table><tr><td>{}</td><td>{}</td></table>",
            ]
        )
        header = self._part("header", f"<b>{self._words(1, 3)}</b> {self._words(3, 8)}")
        header_and_menu = header + self._part("menu", self._links())
        footer = self._part("footer", f"<p>© {self._words(5, 20)}</p>{self._links()}")
        notice = self._part(
            "notice", f"<p>{self._words(15, 45)} {self._link()}</p><button>OK</button>"
        )
        parts = [
            self._sometimes(notice),
            header_and_menu,
            self._sometimes(self._advert()),
            layout_template.format(*columns),
            footer,
        ]
        self.html = f"<html><head><title>{self._words(2, 6)}</title></head><body>{''.join(parts)}</body></html>"
        self.text = " ".join(self._blocks)

    def _story(self) -> str:
        body = [f"<h1>{self._kept(3, 10)}</h1>"]
        for _ in range(self._draw.choice([1, 2, 3, 5, 8, 12])):
            body += [self._inset(), self._paragraph.format(self._sentences())]
        nested_comments, trailing_comments = self._draw.sample(
            [self._sometimes(self._comments()), ""], 2
        )
        return (
            self._part("story", "".join(body) + self._inset() + nested_comments)
            + trailing_comments
        )

    def _sentences(self) -> str:
        inline_template = self._draw.choice(
            ["{}", "{}", "<b>{}</b>", '<a href="/a">{}</a>']
        )
        return f"{self._kept(8, 60)} {inline_template.format(self._kept(1, 5))} {self._kept(8, 60)}"

    def _inset(self) -> str:
        match self._draw.randrange(16):
            case 0:
                return f"<h2>{self._kept(1, 6)}</h2>{self._paragraph.format(self._sentences())}"
            case 1:
                return f"<ul>{''.join(f'<li>{self._kept(1, 12)}</li>' for _ in range(4))}</ul>"
            case 2:
                return f"<blockquote><p>{self._kept(5, 40)}</p></blockquote>"
            case 3:
                rows = [
                    f"<tr><td>{self._kept(1, 3)}<td>{self._kept(1, 3)}"
                    for _ in range(3)
                ]
                return f"<table>{''.join(rows)}</table>"
            case 4:
                return self._paragraph.format(self._kept(1, 6))
            case 5:
                return self._advert()
        return ""

    def _comments(self) -> str:
        comment_template = self._draw.choice(
            [
                "<div>{link} {name}</div><p>{text}</p>",
                "<b>{name}</b><p>{text}</p>{link}",
            ]
        )
        comments = [
            comment_template.format(
                link=self._link(), name=self._words(2, 3), text=self._words(5, 70)
            )
            for _ in range(self._draw.randint(1, 15))
        ]
        list_html = f"<ol>{''.join(f'<li>{comment}</li>' for comment in comments)}</ol>"
        comments_html = self._draw.choice(
            [list_html, "".join(self._part("comment", comment) for comment in comments)]
        )
        form = f"<form><label>{self._words(2, 8)}</label><textarea></textarea></form>"
        return self._part(
            "comments",
            f"<h3>{self._words(1, 2)}</h3>{comments_html}{self._sometimes(form)}",
        )

    def _sidebar(self) -> str:
        about = self._sometimes(f"<p>{self._words(10, 60)}</p>")
        return self._part(
            "sidebar", f"<h3>{self._words(1, 3)}</h3>{about}{self._links()}"
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            f'<a href="/buy"><img src="a.png"></a> {self._words(4, 20)} {self._link()}',
        )

    def _part(self, role: str, content: str) -> str:
        force_semantic_tag = role == "story" and self._draw.random() < 0.25
        if force_semantic_tag or (
            self._naming == "elements" and role in _SEMANTIC_TAGS
        ):
            return f"<{_SEMANTIC_TAGS[role]}>{content}</{_SEMANTIC_TAGS[role]}>"
        class_attr = {"codes": f' class="c{sum(role.encode())}"', "none": ""}.get(
            self._naming, f' class="{role}"'
        )
        return f"<div{class_attr}>{content}</div>"

    def _links(self) -> str:
        links = [self._link() for _ in range(self._draw.randint(3, 9))]
        return self._draw.choice(
            [
                " | ".join(links),
                f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>",
            ]
        )

    def _link(self) -> str:
        return f'<a href="/b">{self._words(1, 3)}</a>'

    def _sometimes(self, content: str) -> str:
        return content if self._draw.random() < 0.6 else ""

    def _kept(self, min_words: int, max_words: int) -> str:
        self._blocks.append(self._words(min_words, max_words))
        return self._blocks[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        return prose(
            self._draw.getrandbits(32), self._draw.randint(min_words, max_words)
        )
