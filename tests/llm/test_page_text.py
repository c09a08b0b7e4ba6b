from shoplens.llm.page_text import extract_main_text, read_blocks, text_under

# Pages are made up for the test.
LONG = "This is a sentence of the article that has quite a few words in it. " * 3


def page(body: str, box: str = '<div class="story-12">') -> str:
    return f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
    <header>Site</header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
    <div class="ad">Buy &amp; save</div>{box}{body}</div><aside>More</aside><form><input>Search</form>
    <section id="comments"><p>{LONG * 5}</p></section><footer>&copy; Site</footer></body></html>"""


def test_article_is_kept_and_furniture_goes(spark):
    body = f"<h1>A  title</h1><p>{LONG}<b>bold</b>&nbsp;&lt;x&gt;<p>Second\n\tblock &amp;amp; more<br>line<script>if (a < b) '</p>'</script><ul><li>One<li>Two</ul>"
    wanted = f"A title\n{LONG.strip()} bold <x>\nSecond block &amp; more line\nOne\nTwo"
    rows = [
        (1, "http://a.example/1", page(body), 5), (2, "https://A.example:80/2", page("<p>Short.</p>", '<div class="story-7">'), 5),
        (3, "http://a.example/3", None, 5), (4, None, "", 5), (5, "http://b.example/", "plain text", 5), (6, "x", "<p>cut off <b", None),
        (6, "x", "<p>cut off <b", None), (7, "http://c.example/", f"<p>{'<div>' * 3000}{LONG * 2000}", 1),
    ]
    out = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    found = {r.page_id: r.text for r in out}
    assert len(out) == len(rows)
    assert found[1] == wanted.replace("  ", " ") and found[2] == "Short."
    assert found[3] == found[4] == "" and found[6] == "cut off"
    assert found[5] == "plain text" and len(found[7]) == len(LONG * 2000) - 1
    assert extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0


def test_unclosed_and_stray_tags():
    assert [t for _, t, _ in read_blocks("<div><p>a<div>b</p>c</div></i>d<!-- x --><nav>e")] == ["a", "b", "c", "d"]


def test_title_and_lead_beside_the_longest_part_stay():
    for box in ("article", "div"):
        html = f'<body><nav>Menu</nav><{box}><h1>Title</h1><p>Lead</p><div class="body"><p>{LONG}</p></div><p>End</p></{box}></body>'
        assert text_under(read_blocks(html), [f"/body/{box}/div.body"]) == f"Title\nLead\n{LONG.strip()}\nEnd"


def test_page_with_its_hosts_container_around_a_small_part_is_whole(spark):
    usual, other = f'<div class="story"><p>{LONG}</p></div>', f'<div class="story">Intro.</div><div class="long"><p>{LONG}</p></div>'
    rows = [(i, "http://a.example/", f"<body>{usual if i else other}<div><a href='/'>More pages</a></div></body>") for i in range(5)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[1] == LONG.strip() and found[0].startswith(f"Intro.\n{LONG.strip()}")


def test_layouts_named_for_their_surroundings_are_no_furniture():
    for name in ("content-sidebar-wrap", "content has-sidebar", "post category-social", "entry share-enabled", "sidebar"):
        html = f"""<body><div class="{name}"><h1>Title</h1><p>{LONG}</p><div class="share-buttons">Share</div></div>
        <div class="comments-area"><p>{LONG * 5}</p></div><div class="site-footer">Imprint</div></body>"""
        assert text_under(read_blocks(html), []) == f"Title\n{LONG.strip()}"


def test_a_form_around_the_page_and_headers_of_articles():
    search, heading = "<form><input>Search</form>", "<h1>Title</h1>"
    for inner in (f"<p>{LONG}</p>", f"{heading}<p>{LONG}</p>"):
        html = f'<body><form action="/"><nav>Menu</nav><div class="text">{inner}</div><footer>Site</footer></form></body>'
        assert text_under(read_blocks(html), []).endswith(LONG.strip())
    html = f"<body><header><h1>Site</h1></header>{search}<article><header>{heading}<p>Lead</p></header><p>{LONG}</p></article></body>"
    assert text_under(read_blocks(html), []) == f"Title\nLead\n{LONG.strip()}"
    long_form = f"<form><p>{'Tell us what you think of this page. ' * 9}</p></form>"
    assert text_under(read_blocks(f"<body><article><p>Short text.</p></article>{long_form}</body>"), []) == "Short text."


def test_apostrophes_in_attributes_and_formulas():
    html = f"<div><p title=it's>One</p><p title='a > b' data-x=\"'\">Two</p><p>{LONG}the sum <math><mi>a</mi><mo>+</mo><mi>b</mi></math> is right</p></div>"
    assert text_under(read_blocks(html), []) == f"One\nTwo\n{LONG}the sum a+b is right"


def test_a_host_may_have_many_layouts(spark):
    box = "<div class='{}'><p>{}</p></div><div class='more'><a href='/'>{}</a></div>"
    rows = [(i, "http://a.example/", "<body>" + box.format("abcdefghijkl"[i % 12], LONG, LONG) + "</body>") for i in range(36)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.text for r in found} == {LONG.strip()}
