"""Data augmentation: generate synthetic page layouts from the text of sampled pages.

A sample covers few layouts, and only pages with semantic markup can be labelled. Each synthetic
layout is therefore rendered twice: with full semantic markup to derive the labels, and with that
markup randomly masked as the model input, so the classifier also learns from shape and context.
"""

from html import escape
from random import Random
from typing import NamedTuple

from watchtide.llm.extraction.blocks import CONTENT_SECTIONS, SECTION_KEYWORDS

# The semantic HTML tag for each section that has one.
_SECTION_TAGS = {
    "article": "article",
    "footer": "footer",
    "form": "form",
    "header": "header",
    "main": "main",
    "menu": "nav",
    "notice": "dialog",
    "sidebar": "aside",
}
# Typical boilerplate phrases for each section.
_BOILERPLATE_PHRASES = {
    "advert": ["Advertisement", "Sponsored", "Buy now and save!"],
    "comments": ["Comments", "Leave a reply", "3 responses"],
    "footer": ["© All rights reserved.", "Privacy policy · Terms of use", "Copyright"],
    "form": ["Subscribe to our newsletter", "Your email address", "Search"],
    "notice": [
        "We use cookies to improve your experience.",
        "Accept all cookies",
        "Sign in to continue.",
    ],
    "teasers": ["Related articles", "Share this", "Read more"],
}
# Non-semantic wrapper elements, as format strings that take a class name and the inner HTML.
_WRAPPER_TEMPLATES = [
    *['<div class="{}">{}</div>'] * 8,
    *['<section class="{}">{}</section>'] * 2,
    '<table><tr><td class="{}">{}</td></tr></table>',
    '<ul><li class="{}"><div>{}</div></li></ul>',
]
_NEUTRAL_CLASSES = "block box col container grid inner item layout page panel row text wrap wrapper".split()


class _Element(NamedTuple):
    """A page section (``part``) or plain wrapper whose children are HTML strings or nested elements."""

    part: str
    children: list


class LayoutGenerator:
    """Generates random pages filled with words sampled from ``words``."""

    def __init__(self, words: list[str], seed: int):
        self._words = [escape(word) for word in words] or _NEUTRAL_CLASSES
        self._random = Random(seed)

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        ).rstrip(".")

    def _paragraph(self, max_words: int) -> str:
        link = f" <a>{self._text(1, 3)}</a>" * (self._random.random() < 0.15)
        punctuation = "." * (self._random.random() < 0.85)
        return f"<p>{self._text(1, self._random.choice([8, max_words, max_words]))}{link}{punctuation}</p>"

    def _several(self, factory, min_count: int, max_count: int) -> list:
        return [factory() for _ in range(self._random.randint(min_count, max_count))]

    def _links(self, max_words: int) -> str:
        links = self._several(lambda: f"<a>{self._text(1, max_words)}</a>", 2, 6)
        return self._random.choice(
            [" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"]
        )

    def _comment(self) -> _Element:
        author_template = self._random.choice(
            ["<div>{}</div>", "<p><a>{}</a></p>", "<h4>{}</h4>", ""]
        )
        children = [
            author_template.format(self._text(1, 3)),
            *self._several(lambda: self._paragraph(40), 1, 2),
        ]
        return _Element(self._random.choice(["comments", "article", ""]), children)

    def _boilerplate(self, section: str) -> _Element:
        phrase = self._random.choice(
            [
                *_BOILERPLATE_PHRASES.get(section, []),
                self._text(1, 6),
                self._text(4, 25) + ".",
            ]
        )
        caption = self._random.choice(
            ["{}", "<p>{}</p>", "<h3>{}</h3>", "<a>{}</a>"]
        ).format(phrase)
        if section == "menu":
            return _Element(section, [self._links(2)])
        if section == "header":
            return _Element(
                section,
                [self._random.choice([caption, f"<h1>{self._text(1, 4)}</h1>"])],
            )
        if section == "comments":
            return _Element(section, [caption, *self._several(self._comment, 1, 3)])
        extras = [self._links(8), self._paragraph(60), self._structure()]
        return _Element(
            section, [caption, *self._random.sample(extras, self._random.randint(0, 2))]
        )

    def _some(self, sections: str, probability: float) -> list[_Element]:
        selected = [
            section
            for section in sections.split()
            if self._random.random() < probability
        ]
        return [
            self._boilerplate(section)
            for section in self._random.sample(selected, len(selected))
        ]

    def _structure(self) -> str:
        level = self._random.randint(2, 4)
        items = self._several(lambda: self._text(2, 14), 2, 3)
        return self._random.choice(
            [
                f"<h{level}>{self._text(1, 8)}</h{level}>",
                "<{0}><li>{1}</{0}>".format(
                    self._random.choice(["ul", "ol"]), "<li>".join(items)
                ),
                f"<table><tr><th>{'<td>'.join(items)}</table>",
                f"<dl><dt>{'<dd>'.join(items)}</dl>",
                f"<blockquote>{self._random.choice([self._paragraph(40), items[0]])}</blockquote>",
                f"<pre>{self._text(3, 30)}</pre>",
                f"<figure><figcaption>{items[0]}</figcaption></figure>",
            ]
        )

    def _passage(self) -> str | _Element:
        factory_weights = {
            lambda: self._paragraph(90): 12,
            self._structure: 4,
            lambda: _Element("", self._several(lambda: self._paragraph(90), 1, 3)): 1,
            lambda: _Element("", [self._text(25, 90) + "."]): 1,
            lambda: self._boilerplate(
                self._random.choice("advert teasers form sidebar notice".split())
            ): 2,
        }
        return self._random.choices(list(factory_weights), factory_weights.values())[
            0
        ]()

    def _page(self) -> _Element:
        heading = "<{0}>{1}</{0}>".format(
            self._random.choice(["h1", "h1", "h2"]), self._text(1, 12)
        )
        title = self._random.choice(
            [[], [_Element("header", [heading])], *[[heading]] * 4]
        )
        body = self._several(self._passage, 1, self._random.choice([3, 10, 20]))
        article = _Element(
            "article", [*title, *body, *self._some("teasers footer comments", 0.1)]
        )
        main_children = [article, *self._some("comments teasers advert", 0.35)]
        before = self._some("notice header menu advert", 0.55) + self._some(
            "sidebar form", 0.15
        )
        after = self._some("sidebar form advert notice", 0.25) + self._some(
            "footer", 0.8
        )
        root_section = "form" if self._random.random() < 0.1 else ""
        return _Element(
            root_section,
            [
                *before,
                _Element(self._random.choice(["main", ""]), main_children),
                *after,
            ],
        )

    def _markup(
        self,
        node: str | _Element,
        content_markup_prob: float,
        boilerplate_markup_prob: float,
    ) -> str:
        if isinstance(node, str):
            return node
        template = self._random.choice(_WRAPPER_TEMPLATES)
        class_name = self._random.choice(["", *_NEUTRAL_CLASSES])
        markup_prob = (
            content_markup_prob
            if node.part in CONTENT_SECTIONS
            else boilerplate_markup_prob
        )
        if node.part and self._random.random() < markup_prob:
            if node.part in _SECTION_TAGS and self._random.random() < 0.6:
                template = _WRAPPER_TEMPLATES[0].replace(
                    "div", _SECTION_TAGS[node.part]
                )
            else:
                class_name += " " + self._random.choice(
                    SECTION_KEYWORDS[node.part].split()
                )
        inner_html = "".join(
            self._markup(child, content_markup_prob, boilerplate_markup_prob)
            for child in node.children
        )
        return template.format(class_name, inner_html)

    def draw(self) -> tuple[str, str]:
        """Return one random page rendered twice: with full semantic markup, and with all, some or none of it."""
        page = self._page()
        markup_probs = self._random.choice(
            [(1, 1), (1, 0.7), (0.5, 1), (0.5, 1), (0, 0.7), (0, 0)]
        )
        return self._markup(page, 1, 1), self._random.choice(
            ["<body>", ""]
        ) + self._markup(page, *markup_probs)
