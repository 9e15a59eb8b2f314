"""Small labelled web pages from which the content model is trained.

The pages are put together from the parts that sites are made of.  An element's
``data-role`` says what it and all inside it is: content, boilerplate or (only the
element itself) a wrapper around both.
"""

from __future__ import annotations

from collections.abc import Iterator

SENTENCE = "The committee met on Tuesday to talk about the plan, and most members agreed that it should go on. "
SHORT = "Read it all"

BODIES = (
    f"<h1>{SHORT}</h1><p>{SENTENCE * 3}</p><p><b>{SENTENCE}</b><br>{SENTENCE}</p><p>{SHORT}</p>",
    f"<header><h1>{SHORT}</h1></header><p>{SENTENCE}<a href='#'>{SHORT}</a> {SENTENCE}</p><h2>{SHORT}</h2><p>{SENTENCE}</p>",
    f"<h1>{SHORT}</h1><p>{SENTENCE}</p><ul><li>{SENTENCE}</li><li>{SHORT}</li></ul><blockquote><p>{SENTENCE}</p></blockquote>",
    f"<h2>{SHORT}</h2><div>{SENTENCE * 2}</div><div><i>{SENTENCE}</i><span>{SHORT}</span></div><h3>{SHORT}</h3>",
    f"<p>{SENTENCE}</p><table><tbody><tr><th>{SHORT}</th><td>{SHORT}</td></tr></tbody></table><pre><code>{SENTENCE}</code></pre>",
    f"<h1>{SHORT}</h1><figure><img src='a'><figcaption>{SHORT}</figcaption></figure><section><h2>{SHORT}</h2><p>{SENTENCE}"
    f"<em>{SHORT}</em> <strong>{SHORT}</strong></p><ol><li><p>{SENTENCE}</p></li></ol></section>",
)
SHELLS = (
    "<article data-role=content>{}</article>",
    "<main data-role=wrapper><article data-role=content>{}</article></main>",
    "<main data-role=content>{}</main>",
    "<div data-role=wrapper class='page'><div data-role=content class='content'>{}</div></div>",
    "<div data-role=wrapper id='wrapper'><div data-role=content class='post entry'>{}</div></div>",
    "<div data-role=wrapper class='container'><section data-role=content class='story text'>{}</section></div>",
    "<div data-role=wrapper class='row'><div data-role=content id='main' class='article body'>{}</div></div>",
    "<div data-role=content>{}</div>",
)
# Names that classes and ids give to what isn't the article.
BOILERPLATE_NAMES = (
    "ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored", "promo", "menu", "nav", "navbar", "navigation",
    "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "sidebar", "aside", "widget", "related", "recommended",
    "comments", "comment", "reply", "replies", "discussion", "cookie", "cookies", "consent", "notice", "alert", "popup",
    "modal", "newsletter", "subscribe", "signup", "login", "form", "search", "share", "social", "copyright", "legal",
    "disclaimer", "pagination", "pager", "toolbar", "tags", "skip",
)
LINKS = f"<ul><li><a href='#'>{SHORT}</a></li><li><a href='#'>{SHORT}</a></li></ul>"
BOILERPLATE_INSIDES = (
    SENTENCE, LINKS, f"<p>{SENTENCE}</p>", f"<h3>{SHORT}</h3>{LINKS}", f"<div><p>{SENTENCE}</p><a href='#'>{SHORT}</a></div>",
    f"<form><label>{SHORT}</label><input><button>{SHORT}</button></form>", f"<span>{SHORT}</span>",
)
BOILERPLATE_TAGS = ("nav", "header", "footer", "aside", "form", "dialog", "menu")


def labelled_pages() -> Iterator[str]:
    """One page for each name and tag above with the parts taken in turn, and fragments that are all content."""
    yield from (SENTENCE, SHORT, f"<p>{SENTENCE}</p>", f"<div><p>{SENTENCE}</p><p>{SHORT}</p></div>")
    names = [f"<div data-role=boilerplate class='{name}'>{{}}</div>" for name in BOILERPLATE_NAMES]
    names += [f"<section data-role=boilerplate id='{name}'>{{}}</section>" for name in BOILERPLATE_NAMES]
    tags = [f"<{tag} data-role=boilerplate>{{}}</{tag}>" for tag in BOILERPLATE_TAGS]
    for i, named in enumerate(names):
        inside = BOILERPLATE_INSIDES[i % len(BOILERPLATE_INSIDES)]
        before = tags[i % len(tags)].format(LINKS)
        after = tags[(i + 2) % len(tags)].format(BOILERPLATE_INSIDES[(i + 3) % len(BOILERPLATE_INSIDES)])
        body, named = BODIES[i % len(BODIES)], named.format(inside)
        if i % 3 == 0:
            body, named = body + named, ""
        article = SHELLS[i % len(SHELLS)].format(body)
        yield (f"<html data-role=wrapper><body data-role=wrapper>{before}{named if i % 2 else ''}{article}"
               f"{'' if i % 2 else named}{after}</body></html>")
