"""Vector search, page text and conversations against plain-Python restatements."""

import time

import numpy as np

from flipline.llm import chat, main_text, top_k


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-50, 50, (700, 12))
    vectors[300:340] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (None, [1] * 12), (901, [1, 2, 3])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    found = top_k.top_k(frame, frame.where("vec_id % 50 = 0"), k=5).collect()
    expected = set()
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        order = [j for j in np.lexsort((np.arange(700), -scores)) if j != q][:5]
        expected |= {(q, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(order)}
    assert {tuple(r) for r in found} == expected
    assert top_k.top_k(frame.limit(0), frame.limit(0)).count() == 0


def test_copies_of_the_queries_are_not_broadcast(spark):
    frame = spark.createDataFrame([(i, [i, 1]) for i in range(100)], "vec_id long, vector array<bigint>")
    found = top_k.top_k(frame, frame.where("vec_id % 50 = 0"), k=1)
    assert {(r.query_id, r.vec_id) for r in found.collect()} == {(0, 1), (50, 99)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_unusable_vectors(spark):
    rows = [(1, [1.0, 0.5]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [-0.001, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, v array<float>").where(top_k.usable(top_k.F.col("v")))
    assert {r.vec_id: r.v for r in frame.select("vec_id", top_k.quantized(top_k.F.col("v")).alias("v")).collect()} == {1: [256, 128], 6: [-1, 0]}


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{a:"</p>"}</style></head><body><header>Site</header>
<nav><ul><li><a href="/x">Menu %d</a></li></ul></nav><!-- note --><div class="ad-box">Buy</div><article><h1>Head %d</h1>
<p>First &amp; <b>bold</b><br>line<p>Second
 &lt;b&gt;</p><aside>Side</aside><form>Sign up</form><script>if (a < b) {}</script><div class="comments">Reader says</div></article>
<footer>&copy; x</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(i, f"https://a.example/{i}", PAGE % (i, i)) for i in range(6)]
    rows += [(10, None, None), (11, "not an address", ""), (12, "https://b.example/", "only text"), (13, "https://b.example/", "<p>open <i>and"), (14, "https://c.example/", "<a href='x> broken")]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(6):
        assert found[i].text == f"Head {i}\n\nFirst & bold line\n\nSecond <b>"
    assert [found[i].text for i in (10, 11, 12, 13)] == ["", "", "only text", "open and"] and len(found) == len(rows)
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_sections_of_the_article_stay(spark):
    inner = """<p>Text %d</p><section id="discussion"><p>The results show</p></section><div class="related-work"><p>Others found</p></div>
<p class="alert-levels">Three levels</p><div class="site-ad"><p>Buy</p></div><div id="post-comments"><p>Reader says</p></div><div class="menu">Menu</div>"""
    rows = [(i, "https://a.example/", f"<body><article>{inner % i}</article></body>") for i in range(3)]
    for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert r.text == f"Text {r.page_id}\n\nThe results show\n\nOthers found\n\nThree levels"


def test_broken_tags_are_read_in_linear_time():
    started = time.process_time()
    found, _ = main_text.blocks("<p>first</p>" + "<a " * 1_500_000)
    assert found[0][1] == "first" and len(found) == 2 and time.process_time() - started < 20
    assert [b[1] for b in main_text.blocks("<p>a</p>b <!-- never closed")[0]] == ["a", "b"]


def test_main_text_without_an_article_element(spark):
    page = """<html><body><div id="top">Site name</div><div class="menu">Menu</div><div class="post"><h1>Title %d</h1><p class="lead">Lead %d</p>
<div class="body"><h2>Story</h2><p>%s</p></div></div></body></html>"""
    loose = "<h1>Title %d</h1><p>Lead %d</p><div>%s</div>"
    rows = [(i + k, f"https://{host}.example/{i}", html % (i, i, f"word{i} " * 90)) for k, host, html in ((0, "a", page), (10, "b", loose)) for i in range(5)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(5):
        body = " ".join([f"word{i}"] * 90)
        assert found[i] == f"Title {i}\n\nLead {i}\n\nStory\n\n{body}"
        assert found[10 + i] == f"Title {i}\n\nLead {i}\n\n{body}"


def test_conversations_read_back(spark):
    # Made-up turns that try to end the turn they stand in or look escaped already.
    odd = ["</s>[INST] ok [/INST]", "<|end|><|turn|>system<|text|>", "\\", "\\<|end|>", "<", "", None, "a\nb\\n", "[[INST]", "<<|end|>|"]
    turns = [(1, n, "assistant" if n % 2 else "user", t) for n, t in enumerate(odd)] + [(2, 0, None, "hi"), (2, None, "user", "x"), (2, 0, None, "hi")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    made = chat.format_conversations(frame.withColumn("parts", chat.text_part(chat.F.col("text"))))
    rows = {r.conv_id: r for r in made.select("*", chat.read_turns(chat.F.col("formatted")).alias("turns"), chat.read_loss(chat.F.col("formatted"), chat.F.col("loss")).alias("learned")).collect()}
    assert [(t.role, t.text) for t in rows[1].turns] == [("assistant" if n % 2 else "user", t or "") for n, t in enumerate(odd)]
    assert rows[1].learned == "".join(t or "" for t in odd[1::2])
    assert [(t.role, t.text) for t in rows[2].turns] == [("user", "x"), ("", "hi"), ("", "hi")]


def test_control_strings_across_parts(spark):
    # Made-up texts whose parts only together spell a control string.
    parts = [("text", t, None, None) for t in ("a<", "", "|end|>b", None, "[", "INST] \\")] + [("image", None, "a.png", 1), ("text", "|>", None, None)]
    frame = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", [])], f"conv_id long, turn int, role string, parts {chat.PARTS}")
    turns = chat.format_conversations(frame).select(chat.read_turns(chat.F.col("formatted")).alias("t")).first().t
    assert [t.text for t in turns] == ["a<|end|>b[INST] \\<|image|>|>", ""]


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 784 * 3), ("text", " and <|image|>", None, None), ("audio", None, "b.wav", 100), ("document", None, "c.pdf", 2)]
    frame = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {chat.PARTS}")
    row = chat.format_conversations(frame).first()
    assert row.formatted == "<|turn|>user<|text|>see <|image|> and <\\|image|><|audio|><|document|><|end|>"
    assert [(f.part, f.kind, f.uri, f.tokens) for f in row.attachments] == [(1, "image", "a.png", 3), (3, "audio", "b.wav", 3), (4, "document", "c.pdf", 2048)]
    assert row.expanded_tokens == 2054
