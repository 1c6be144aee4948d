"""Main text of pages in common layouts, broken markup, and the model's marginals on small trees."""

from __future__ import annotations

import random
import time
from itertools import product
from math import exp, log

import pytest

from ridelake.llm.html_text import Potentials, default_potentials, features, main_text, parse

# Made-up pages.
TEXT = "<h1>On boats</h1><p>Boats float, as most people have seen for themselves.</p><p>Some sink, and then they do not.</p>"
LINES = "On boats\nBoats float, as most people have seen for themselves.\nSome sink, and then they do not."
LAYOUTS = [
    "{}",
    "<body>{}</body>",
    "<body><div>{}</div></body>",
    "<body><div><div>{}</div></div></body>",
    "<body><div><div><div>{}</div></div></div></body>",
    '<body><div id="page">{}</div></body>',
    '<div class="container"><div class="row"><div class="col">{}</div></div></div>',
    "<body><section>{}</section></body>",
    "<body><table><tr><td>{}</td></tr></table></body>",
    '<body><nav><a href=/>Home</a> <a href=/us>About us</a></nav><div id="x7">{}</div><footer>Imprint 2020</footer></body>',
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_text_in_common_layouts(layout):
    assert main_text(layout.format(TEXT), default_potentials()) == LINES


def test_markup_as_browsers_read_it():
    pages = {
        "<p>A <a title=it's href=/>link</a> and more's here.</p>": "A link and more's here.",
        "<!--><p>After an empty comment.</p>": "After an empty comment.",
        "<!-- x --!><p>After a comment.</p><!-- open": "After a comment.",
        '<p data-x="a > b">Quoted signs.</p><p b="': "Quoted signs.",
        "<pre>Only this\n  text.</pre>": "Only this text.",
        "<p>1 < 2 </ p>and on.</p>": "1 < 2 and on.",
    }
    assert {page: main_text(page, default_potentials()) for page in pages} == pages


@pytest.mark.parametrize("part", ["<a b ", "<p a='", "<!--", "</script", "<a ", "<![x "])
def test_long_broken_pages_take_linear_time(part):
    start = time.monotonic()
    main_text(part * (1_000_000 // len(part)), default_potentials())
    assert time.monotonic() - start < 10


def test_marginals_equal_those_of_all_labellings():
    rng = random.Random(1)
    for _ in range(20):
        page = "<div>"
        for _ in range(rng.randint(1, 6)):
            page += rng.choice(["<div>x", "<p>some text</p>", "</div>", "<ul><li>y</ul>"])
        elements, _ = parse(page)
        weights = {f: rng.uniform(-2, 2) for fs in features(elements) for f in fs}
        model = Potentials(weights, rng.uniform(-1, 1), [[rng.uniform(-2, 2) for _ in range(2)] for _ in range(2)])
        own = [model.base + sum(weights[f] for f in fs) for fs in features(elements)]
        on, off = [0.0] * len(elements), [0.0] * len(elements)
        for states in product((0, 1), repeat=len(elements)):
            pairs = sum(model.pair[states[e.parent]][s] for e, s in list(zip(elements, states))[1:])
            weight = exp(pairs + sum(o * s for o, s in zip(own, states)))
            for i, s in enumerate(states):
                (on if s else off)[i] += weight
        assert model.log_odds(elements) == pytest.approx([log(a / b) for a, b in zip(on, off)])
