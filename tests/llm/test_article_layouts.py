"""Page layouts whose article must stay whole.  All pages are made up for the test."""

import pytest

from tierflow.llm.main_text import extract

PROSE = "This sentence belongs to the article and is long enough to count as text. " * 6
MENU = "<nav><a href='/'>Home</a> <a href='/news'>News</a></nav>"


@pytest.mark.parametrize("article, kept", [
    ("<article><header><h1>Own title</h1></header><p>{}</p></article>", "Own title"),
    ("<main><p>{}</p><h2>References</h2><ul><li><a href='a'>First source</a></li>"
     "<li><a href='b'>Second source</a></li></ul></main>", "Second source"),
    ("<main><p>{}</p><div>See <a href='a'>this study</a> and <a href='b'>that one</a>.</div></main>", "that one"),
    ("<main><p>{}</p><table><tr><td>Plain cell</td><td><a href='a'>Linked cell</a></td>"
     "<td><a href='b'>Another linked cell</a></td></tr></table></main>", "Plain cell"),
    ("<main><p>{}</p><p aria-hidden='true'>Marked paragraph</p></main>", "Marked paragraph")])
def test_the_whole_article_stays(article, kept):
    page = f"<html><body><header>Site name</header>{MENU}{article.format(PROSE)}<footer>Imprint</footer></body></html>"
    text = extract(page)
    assert kept in text and PROSE.strip() in text
    assert not any(part in text for part in ("Site name", "Home", "Imprint"))
