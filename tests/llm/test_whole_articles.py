"""Articles that stand in several elements of a page."""

from poststream.llm.html_template import extract_main_text


def test_the_whole_article_stays_beside_its_body_and_after_a_standard_heading(spark):
    def page(i):
        return (f"<body><div class='top'>Our site</div><div id='post'><h1>Head {i}</h1><div class='lead'>Lead {i}</div>"
                f"<div class='text'>{f'Long text {i}. ' * 40}</div></div></body>")

    def report(i):
        return f"<body><div class='top'>Our site</div><article><h1>Daily report</h1><p>News {i}</p><ul class='tags'><li>Tag {i}</li></ul></article></body>"

    rows = [(f"https://{host}.example/{i}", make(i)) for host, make in (("a", page), ("b", report)) for i in range(5)]
    got = {r["url"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    for i in range(5):
        assert got[f"https://a.example/{i}"] == f"Head {i}\n\nLead {i}\n\n{(f'Long text {i}. ' * 40).strip()}"
        assert got[f"https://b.example/{i}"] == f"Daily report\n\nNews {i}\n\nTag {i}"


def extracted(spark, pages):
    """Texts by page of {host: [html, ...]}."""
    rows = [(f"https://{host}.example/{i}", html) for host, some in pages.items() for i, html in enumerate(some)]
    got = {r["url"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    return {host: [got[f"https://{host}.example/{i}"] for i in range(len(some))] for host, some in pages.items()}


def test_pages_with_one_article_say_nothing_about_their_template(spark):
    article = "<div class='text'><p>The whole article.</p><p>Its end.</p></div>"
    got = extracted(spark, {
        "pair": [f"<body>{article}<div class='seen'>Seen {n} times</div></body>" for n in (3, 4)],
        "many": [f"<body><div class='top'>Our site</div>{article}<div class='seen'>Seen {n}</div></body>" for n in range(4)]
        + [f"<body><div class='top'>Our site</div><div class='text'><p>Another article, number {n}.</p></div></body>" for n in range(3)]})
    assert got["pair"] == [f"The whole article.\n\nIts end.\n\nSeen {n} times" for n in (3, 4)]
    assert got["many"] == ([f"The whole article.\n\nIts end.\n\nSeen {n}" for n in range(4)]
                           + [f"Another article, number {n}." for n in range(3)])


def test_texts_that_come_with_other_elements_belong_to_the_template(spark):
    def page(i):
        state, mark = ("Log in", "guest") if i % 2 else ("Log out", "member")
        return f"<body><div class='top'>{state}</div><div class='{mark}'></div><div class='text'>Article {i}, long enough to be one.</div></body>"

    without = [page(i).replace("guest", "x").replace("member", "x") for i in range(6)]
    got = extracted(spark, {"marked": [page(i) for i in range(6)], "unmarked": without})
    assert got["marked"] == [f"Article {i}, long enough to be one." for i in range(6)]
    assert got["unmarked"][1] == "Log in\n\nArticle 1, long enough to be one."


def test_names_of_all_elements_count_and_missing_end_tags_cost_no_text(spark):
    got = extracted(spark, {"one": [
        "<body><div class='entry-header'><h1>Title</h1></div><button>Menu<article><p>Text <span class='sponsored'>buy <span>now</span> this</span>goes on</p>"
        "<p class='advert'>Cheap<p>More</p><ul><li class='comment'>I agree<li>Item</ul><table><tr><td class='ad'>No<td>Yes</table>"
        "<select><option>A</select>End</article></body>"], "empty": ["", "<p>", "plain &amp; text"]})
    assert got["one"] == ["Title\n\nText goes on\n\nMore\n\nItem\n\nYes\n\nEnd"]
    assert got["empty"] == ["", "", "plain & text"]
