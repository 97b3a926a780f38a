"""Main text of pages whose templates differ."""

from __future__ import annotations

import time

import pytest

from odflow.llm import html_text

STORY = "<h1>Title</h1><p>First part of the story, which is not long.</p><p>And its end.</p>"
TEXT = "Title\nFirst part of the story, which is not long.\nAnd its end."


def text(html: str, container: str | None = None) -> str:
    return html_text.text_in(html_text.blocks(html), container)


@pytest.mark.parametrize("page", [
    "<div class='site has-sidebar'><article>{}</article><div class='sidebar'><p>About this site.</p></div></div><footer>(c)</footer>",
    "<form id='pageForm' action='/'><nav>Home</nav><div class='text'>{}</div><div class='comments'><p>Well said.</p></div></form>",
    "<div class='no-comments'><form><main>{}</main><aside>See also this.</aside></form></div>",
    "<head><meta charset='utf-8'><body><div class='text'>{}</div>",
])
def test_wrappers_named_like_furniture_keep_the_article(page):
    assert text(page.format(STORY)) == TEXT


def test_long_furniture_is_no_wrapper():
    related = "<div class='related'>" + "<article><p>Another story in short.</p></article>" * 5 + "</div>"
    assert text(f"<article>{STORY}</article>{related}<div class='comments'><p>{'A reader says much. ' * 30}</p></div>") == TEXT
    assert text("<nav>Home</nav><footer>All rights reserved.</footer>") == ""


LINKS = "<div class='more'><ul><li><a href='/1'>One more story</a></li><li><a href='/2'>And another</a></li></ul></div>"
BODY = "<p>" + "The body of the story is long. " * 20 + "</p>"


def test_title_lead_and_sections_around_the_container_stay():
    page = (
        f"<div class='post'><h2><a href='/me'>Title</a></h2><p>The lead.</p><div class='entry'>{BODY}</div>"
        f"<div class='update'><p>A later section.</p></div></div>{LINKS}"
    )
    container = html_text.best_container(html_text.blocks(page))[0]
    assert container == "div.post/div.entry"
    lines = text(page, container).split("\n")
    assert [*lines[:2], *lines[3:]] == ["Title", "The lead.", "A later section."] and len(lines) == 4


def test_pages_with_little_text_in_the_elected_container_use_their_own():
    page = f"<div class='post'><p>See below.</p></div><div class='report'>{BODY}<ul><li><a href='/source'>A source of the report</a></li></ul></div>"
    assert text(page, "div.post").split("\n")[::2] == ["See below.", "A source of the report"]


@pytest.mark.parametrize(("part", "kept"), [
    ("<h2 id='related-work'>Related work</h2>", "Related work"),
    ("<h2 id='search'>How to search</h2>", "How to search"),
    ("<table><tr><td class='share-price'>12.50</td></tr></table>", "12.50"),
    ("<section aria-label='The hidden costs'><p>Costs.</p></section>", "Costs."),
    ("<p data-note='display: none'>Shown.</p>", "Shown."),
    ("<p>A<img alt=\"a 5\" screen\"> B</p>", "A B"),
    ("<p title='1 > 0'>One <b>is</b> more, 0 < 1 &amp; 2<3.</p>", "One is more, 0 < 1 & 2<3."),
    ("<p>Draw <svg class='i'/>this</p><select><option>x</option></select><select>", "Draw this"),
    ("<SCRIPT>if (a</b) '<p>'</SCRIPT ><p>After.</p>", "After."),
    ("<p hidden>No.</p><div style='display : none'><p>No.</p></div><div aria-hidden=true>No.</div>", None),
    ("<!-- <p>no</p> --><!doctype x><?php echo 1 ?>", None),
])
def test_parts_of_an_article(part, kept):
    assert text(f"<article>{STORY}{part}</article>") == "\n".join([TEXT, *([kept] if kept else [])])


def test_a_page_that_breaks_off_keeps_what_came_before():
    assert text(f"<article>{STORY}<a href='x") == TEXT
    assert text(f"<article>{STORY}<script>var a = 1; <p>no</p>") == TEXT


# Made-up broken pages: unclosed tags, quotes, comments and elements, and deep nesting.
BROKEN = ["<a ", "<a b=\"", "<a b='x", "<div>", "</x>", "<div></p>", "<form>", "<select>", "<p class='menu'>a", "<nav><b>", "<!--", "<", "</", "<table><tr><td>x"]


@pytest.mark.parametrize("piece", BROKEN)
def test_time_grows_with_the_size_of_a_broken_page(piece):
    def seconds(size: int) -> float:
        page = f"<article>{STORY}" + "<i><div>" * (size // 16) + piece * (size // 2 // len(piece)) + "</article>"
        best = float("inf")
        for _ in range(2):
            start = time.process_time()
            text(page)
            best = min(best, time.process_time() - start)
        return best

    small, large = seconds(125_000), seconds(1_000_000)
    assert large < 20 * small + 1  # eight times the size; the square would be 64 times
