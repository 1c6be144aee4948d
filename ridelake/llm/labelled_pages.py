"""Labelled web pages to train content extraction on.

The pages are made up: the main text in an element that sites commonly use for it,
in plain or oddly named containers or right in the page's body, among regions of
links, sentences or form fields of varying length. Regions that are not main text
carry a label among their class names, which training takes off.
"""

from __future__ import annotations

from random import Random

OTHER = "labelother"

# Tag and class names of regions that hold the main text.
CONTENT_REGIONS = """
article | article | article | article | main | main | main | section | div | div | div | div content | div main content | div article body | div post | div post content |
div entry content | div story | div story body | div text | section body | article post | article entry | main content |
div page content | div articlebody | div markdown body | div prose | td content
""".replace("\n", " ")

# Containers that say nothing about what is in them; {} stands for any word.
WRAPPERS = ["div", "div", "div", "div page", "div wrapper", "div container", "div row", "div col", "div {}", "div {} {}", "section"]

# Tag and class names of regions that hold something else, with what usually fills them.
OTHER_REGIONS = """
nav : links | nav menu : links | ul menu : links | div nav : links | div navbar : links | div navigation : links |
div breadcrumb : links | div breadcrumbs : links | div pagination : links | div topbar : links | div tags : links |
header : links | header : short | header : title | div header : title | div masthead : title | header header : short | div header : short | div masthead : short | div top : links |
footer : short | footer : links | footer footer : long | div footer : short | div footer : links | div copyright : short |
div legal : long | aside : links | aside : long | aside sidebar : long | div sidebar : long | div sidebar : links |
div widget : links | div widget : short | div ad : short | div ad : long | div ads : short | div advert : short |
div advertisement : long | div adsbygoogle : short | div banner : short | div sponsored : long | div sponsor : short |
div promo : short | div promotion : long | section promo : long | div cookie : long | div cookie notice : long |
div cookie banner : short | div consent : long | div gdpr : long | div notice : short | div notice : long |
div alert : short | div popup : short | div modal : long | div overlay : short | div newsletter : fields |
div newsletter : long | div subscribe : fields | div signup : fields | form : fields | form search : fields |
form : short | div search : fields | div login : fields | div comments : long | section comments : long |
div comment : long | li comment : long | div comment body : long | div commentlist : long | ol comments : long |
div disqus : short | div replies : long | div reply : long | div respond : fields | div reviews : long |
div related : links | section related : links | div related : long | div recommended : links | div more : links |
div share : links | div social : links | div sharing : short | div skip : links | dialog : long | menu : links |
div feedback : fields | div survey : fields | div paywall : long | div hint : short
""".replace("\n", " ")


def _text(pick: Random, words: int) -> str:
    said = ["w" * pick.randint(2, 9) + pick.choice(["", "", "", "", "", ",", "."]) for _ in range(words)]
    return " ".join(said) + "."


def _filling(pick: Random, kind: str) -> str:
    if kind == "links":
        links = [f'<a href="/">{_text(pick, pick.randint(1, 5))[:-1]}</a>' for _ in range(pick.randint(2, 9))]
        return "<ul>" + "".join(f"<li>{a}</li>" for a in links) + "</ul>" if pick.random() < 0.6 else " ".join(links)
    if kind == "fields":
        return f"<label>{_text(pick, 2)}</label><input><p>{_text(pick, pick.randint(2, 12))}</p><button>Ok</button>"
    if kind == "title":
        return f"<h1>{_text(pick, pick.randint(1, 5))}</h1>" + (f"<p>{_text(pick, 6)}</p>" if pick.random() < 0.5 else "")
    size = (2, 14) if kind == "short" else (8, 60)
    parts = [_text(pick, pick.randint(*size)) for _ in range(1 if kind == "short" else pick.randint(1, 3))]
    return parts[0] if len(parts) == 1 and pick.random() < 0.7 else "".join(f"<p>{p}</p>" for p in parts)


def _main_text(pick: Random) -> str:
    parts = [f"<h1>{_text(pick, pick.randint(2, 12))}</h1>"] if pick.random() < 0.8 else []
    for _ in range(pick.randint(0, 7)):
        words = pick.choice([2, 8, 25, 60, 120])
        link = f' <a href="/">{_text(pick, 2)}</a> ' if pick.random() < 0.2 else ""
        body = _text(pick, pick.randint(1, words)) + link
        kind = pick.choice(["p"] * 8 + ["h2", "blockquote", "ul", "pre", "table", "div", "figcaption"])
        inner = {"ul": f"<li>{body}</li><li>{_text(pick, 6)}</li>", "table": f"<tr><td>{body}</td><td>7</td></tr>"}
        parts.append(f"<{kind}>{inner.get(kind, body)}</{kind}>")
    return "".join(parts) or f"<p>{_text(pick, 5)}</p>"


def _region(named: str, body: str) -> str:
    tag, *names = named.split()
    return f'<{tag} class="{" ".join(names)}">{body}</{tag}>' if names else f"<{tag}>{body}</{tag}>"


def _wrapped(pick: Random, body: str, layers: int) -> str:
    for _ in range(layers):
        body = _region(pick.choice(WRAPPERS).format(_text(pick, 1)[:-1], _text(pick, 1)[:-1]), body)
    return body


def labelled_pages(n: int = 600, seed: int = 5) -> list[str]:
    """``n`` pages in which regions other than the main text carry a label as a class name."""
    pick = Random(seed)
    content = [r.strip() for r in CONTENT_REGIONS.split("|")]
    others = [[x.strip() for x in r.split(":")] for r in OTHER_REGIONS.split("|")]
    pages = []
    for _ in range(n):
        other = lambda k: [_region(f"{r} {OTHER}", _filling(pick, kind)) for r, kind in pick.sample(others, k)]
        main = _main_text(pick) + "".join(other(pick.choice([0, 0, 1, 1, 2])))
        if pick.random() < 0.6:
            main = _region(pick.choice(content), main)
        main = _wrapped(pick, main, pick.choice([0, 0, 1, 2, 3, 4]))
        most = pick.choice([0, 0, 1, 4, 4])
        body = "".join([*other(pick.randint(0, most)), main, *other(pick.randint(0, most))])
        pages.append(f"<html><body>{_wrapped(pick, body, pick.choice([0, 0, 1, 2]))}</body></html>")
    return pages
