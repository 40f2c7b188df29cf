"""Pages, chats, packing and the quality rules on small made-up rows."""

import os

import numpy as np

from careflow.llm.chat_snapshots import format_chats
from careflow.llm.main_text import main_text
from careflow.llm.packing import default_tokenizer, pack_documents
from careflow.llm.quality_rules import fit_rules, score_documents
from careflow.llm.web_archive import read_archives, write_archives


def test_only_the_longest_log_of_a_conversation_stays(spark):
    # Made-up chat turns: 1 and 2 begin 3; 5 and 6 are equal; 4 differs in its last turn.
    talk = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", "bye")]
    logs = {1: talk[:1], 2: talk[:2], 3: talk, 4: [*talk[:2], ("user", "more")], 5: [("user", None)], 6: [("user", None)]}
    rows = [(c, i, r, t) for c, turns in logs.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")
    for turns_per_part in (1000, 2):
        got = format_chats(df, turns_per_part).orderBy("conv_id", "part").collect()
        assert {r.conv_id: r.n_copies for r in got} == {3: 1, 4: 1, 5: 2}
        assert "".join(r.text for r in got if r.conv_id == 3) == (
            "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n<|im_start|>user\nbye<|im_end|>\n")


def test_archives_round_trip(spark, scratch_dir):
    html = {3: "<p>a\r\n\r\nWARC/1.1\r\n</p>", 5: "é", 7: "<p>a\r\n\r\nWARC/1.1\r\n</p>", 8: None, 9: ""}
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://x/{i}\n", h, 1) for i, h in html.items()],
                                  "page_id long, url string, html string, sha int")
    path = os.path.join(scratch_dir, "archives")
    write_archives(pages, path, records_per_file=2)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {3: None, 5: None, 7: 3, 8: None, 9: 8}
    assert {i: bytes(r.payload).decode() for i, r in got.items() if r.record_type == "response"} == {3: html[3], 5: "é", 8: ""}


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer
    texts = ["Hello, World! it's 12 o'clock", None, "", "a " * 300, "Ünïcode … “quotes” x", "word\tword\n\nΣΑΣ.",
             'It is above). "yes". (x), [1]; he said "no!", f(x)... 5%). a.). İ. \u0958. e\u0301! <b>. it\'s.'] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, default_tokenizer(), window=64).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(texts):
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(bytes(p) for _, p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and len(filled) <= 1 + sum(filled.values()) / 64 * 1.1


def test_article_without_its_surroundings():
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><div class='cookie notice'>Accept"
            "</div><article><h1>On  tea</h1><p>Tea &amp; milk\n go well.<p>So does <a href=y>lemon</a>.<script>x</script></article>"
            "<section id=comments><p>Nice article, I liked it very much, thanks a lot.</p></section><footer>&copy;</footer></body>")
    assert main_text(page) == "On tea\n\nTea & milk go well.\n\nSo does lemon."
    assert main_text(None) == main_text("") == main_text("<p>") == ""


def test_article_of_several_sections():
    long, short = [[f"{w}{i} " + "tea goes well with milk " * n + "." for i in range(5)] for w, n in (("a", 12), ("b", 5))]
    first, second = ["".join(f"<p>{t}</p>" for t in part) for part in (long, short)]
    menu = "<div><ul>" + "<li><a href=x>Another page</a></li>" * 9 + "</ul></div>"
    for a, b in [("<div>", "</div>"), ("<section>", "</section>"), ("<div><div>", "</div></div>"), ("<table><tr><td>", "</table>")]:
        for parts in ((first, first), (first, second), (second, first)):
            page = f"<body>{menu}<div>All rights reserved</div><h1>On tea</h1>{a}{parts[0]}{b}{a}{parts[1]}{b}{menu}</body>"
            want = ["On tea", *(t for p in parts for t in (long if p is first else short))]
            assert main_text(page).split("\n\n") == want


def test_article_inside_a_form_or_a_wrapper_named_for_its_surroundings():
    texts = [f"Part {i} " + "tea goes well with milk " * 9 + "." for i in range(6)]
    text = "".join(f"<p>{t}</p>" for t in texts)
    comments = "<div id=comments><article class=comment><p>" + "I like tea. " * 200 + "</p></article></div>"
    sidebar = "<div class=sidebar><p>Read more about coffee.</p></div>"
    for page in (f"<form id=f><div>{text}</div>{sidebar}</form>", f"<div class='content with-sidebar'>{text}{sidebar}</div>",
                 f"<div class=no-comments><div>{text}</div></div>", f"<main><form>{text}</form></main>",
                 f"<main><div class='with-sidebar'><article>{text}</article>{sidebar}</div></main>",
                 f"<div class='with-sidebar'><article>{text}</article>{comments}</div>", f"<article>{text}</article>{comments}"):
        assert main_text(f"<body><nav><a href=x>Home</a></nav>{page}</body>").split("\n\n") == texts


def test_quality_rules_tell_noise_from_prose(spark):
    good = [(i, f"A plain sentence about item {i}, with words that differ from each other.", 1) for i in range(0, 120)]
    bad = [(i, "BUY!!! NOW!!! $$$ " * (1 + i % 7), 0) for i in range(120, 240)]
    df = spark.createDataFrame(good + bad + [(999, None, None)], "doc_id long, text string, quality int")
    model = fit_rules(df.filter("doc_id % 3 > 0"), df.select("doc_id", "quality"))
    scored = score_documents(df, model).filter("doc_id % 3 = 0").collect()
    assert all(0 <= r.quality_score <= 1 for r in scored)
    assert all((r.quality_score >= 0.5) == (r.quality == 1) for r in scored if r.quality is not None)
    assert fit_rules(df.limit(0), df.select("doc_id", "quality")).rules == ()


def test_malformed_pages_take_linear_time():
    import time
    from careflow.llm.main_text import main_text
    story = "<article><p>" + "The mill turned all night. " * 20 + "</p></article>"
    start = time.process_time()
    for tags in ("<div>", "<span>", "<p><button><i>", "<div class=sidebar>", "</b><td>", "<header>"):
        assert "The mill turned all night." in main_text(story + tags * (300_000 // len(tags)) + "x")
    assert time.process_time() - start < 60


def test_nearest_vectors_reach_the_true_ones(spark):
    import numpy as np
    from careflow.llm.neighbor_graph import nearest
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(3000, None), (3001, [0.0] * 16), (3020, [float("nan")] * 16)]
    got = {}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for r in nearest(table, table.filter("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert sorted(found) == list(range(1, 21)) and all(abs(s - scores[i]) < 1e-9 for i, s in found.values())
        hits += len({i for i, _ in found.values()} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.95 * 20 * len(got)


def test_neighbours_of_random_vectors_are_found_fast():
    import time

    import numpy as np
    from careflow.llm.neighbor_graph import descend, walk
    vectors = np.random.default_rng(4).normal(size=(4000, 64))
    start = time.process_time()
    found = walk(vectors[:200], vectors, descend(vectors))
    true = np.argsort(-(vectors[:200] @ vectors.T), axis=1)[:, :5]
    assert np.mean([np.isin(t, f).mean() for t, f in zip(true, found)]) >= 0.95
    assert time.process_time() - start < 9
