"""Page text extraction and near-duplicate vectors."""

import html
import random
import time

import numpy as np

from quotestar.llm import embeddings, page_text


def _page(rng, frame):
    body = [" ".join(f"word{rng.randrange(900)}" for _ in range(rng.randint(4, 40))) + " &amp; &eacute;." for _ in range(rng.randint(2, 6))]
    other = lambda n: " ".join(f"menu{rng.randrange(50)}" for _ in range(n))
    page = (f"<!DOCTYPE html><html><head><title>{other(3)}</title><script>var x='</p><p>no';</script></head><body>"
            f"<nav><ul><li><a href='/'>{other(1)}</a><li><a href='/b'>{other(1)}</a></ul></nav><div class=ad>{other(5)}</div>"
            + frame[0] + "".join(f"<p>{b[:9]}<b>{b[9:]}</b>\n" for b in body) + frame[1] + f"<footer>&copy; {other(4)}</footer>")
    return page, " ".join(" ".join(html.unescape(b).split()) for b in body)


def test_main_text_is_found_in_known_and_new_frames(spark):
    rng = random.Random(1)
    made = [_page(rng, ("<article>", "</article>")) for _ in range(150)]
    pages = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(made)] + [(900, None), (901, ""), (901, "")], "page_id bigint, html string")
    model = page_text.learn(pages.where("page_id < 100 or page_id >= 900"))
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(pages, model).collect()}
    assert [got[i] for i in range(150)] == [t for _, t in made] and got[900] == got[901] == ""
    frames = [("<div class='post-content'>", "</div><div class='comments'><p>I think so too, and I said it at length before.</p></div>"),
              ("<div id=cookie-banner><p>We use cookies on this site.</p></div><main>", "</main><aside><p>Read also these stories.</p></aside>")]
    new = [_page(rng, f) for f in frames * 10]
    more = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(new)], "page_id bigint, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(more, model).collect()}
    assert sum(got[i] == t for i, (_, t) in enumerate(new)) >= 19
    untaught = page_text.learn(pages.limit(0))
    assert page_text.extract_text(pages.where("page_id = 1"), untaught).first()["text"] == made[1][1]


def test_body_starts_without_its_tags():
    head = "<html><head><meta charset=utf-8><title>Title</title><script>let a</script><noscript><p>No script</p></noscript>\n"
    for start in ("", "</head>", "<body>", "</head><body>"):
        for first in ("<article><p>Text <b>here</b>", "<b>Text</b> here", "Text here"):
            assert [text for text, _ in page_text.leaf_blocks(head + start + first)] == ["Text here"]


def test_quotes_and_open_tags_hide_no_text_and_leave_no_markup():
    texts = lambda page: [text for text, _ in page_text.leaf_blocks(page)]
    for tag in ('<p class="x"">', "<p title='a>b' \">", '<p a=b"c>', '<p =">', "<p data-x = 'it\"s' hidden>", "</ x><p/ >", "<!--><p>", "<!x><p>"):
        assert texts(f"{tag}Hello world</p><p>Next</p>") == ["Hello world", "Next"], tag
    assert texts("1 < 2 <b>and</b> a<3") == ["1 < 2 and a<3"]
    assert texts('<p>Kept</p><a href="never closed') == ["Kept"]


def test_time_to_read_a_page_grows_with_its_length():
    # Reading the rest of the page again for every tag would take minutes.
    for part in ("<a ", '<a x="', "<!", "</script ", "<div>x", "<b></i>", "<title></title "):
        start = time.monotonic()
        page_text.leaf_blocks(part * 100_000)
        assert time.monotonic() - start < 20, part


def test_near_vectors_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PART", 60)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    rows = []
    for i in range(500):
        v = centres[i % 40 if i % 2 else 0] + rng.standard_normal(16) * rng.choice([0, 0.05, 0.1, 0.2])
        rows.append((i, [float(np.float32(x)) for x in v], i % 2))
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None], 1), (904, rows[0][1], None), (905, [], 1)]
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    least = np.arange(500)
    while True:
        now = np.minimum(least, np.where(near, least, 999).min(1))
        if (now == least).all():
            break
        least = now
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embeddings.near_duplicates(vectors).collect()}
    assert got == {i: (near[i].sum(), least[i], least[i] == i) for i in range(500)} | {i: (0, i, True) for i, *_ in odd}
    assert embeddings.near_duplicates(vectors.limit(0)).count() == 0
