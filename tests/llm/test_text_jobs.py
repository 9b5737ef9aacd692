"""Text jobs on small made-up tables with odd rows, against plain-Python versions of their rules."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchside.llm import boilerplate, bpe, chat, contamination, exact_copies, shards, similar, site_style
from pitchside.llm import token_counts, toxicity
from pitchside.llm.components import components

DOCS = "doc_id long, text string, source string, n int, shard string"
LONG = " ".join(f"w{i}" for i in range(9000))
# Made-up documents: copies up to white space, a repeated row, null and empty texts, a missing id.
TEXTS = [
    (1, "a b  c\n", "s"), (2, "a b c ", "s"), (2, "a b c ", "s"), (3, None, "s"), (4, "", None),
    (5, LONG, "t"), (6, LONG + " ", "t"), (7, LONG.replace(" ", "\t"), "u"), (None, "alone", "u"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, 7, "x") for i, t, s in TEXTS], DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_copies_are_named_without_collisions(docs):
    rows = exact_copies.copies(docs, block_bytes=64).collect()
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows)
    assert found == [
        (0, 0, 1, True), (1, 1, 3, True), (2, 1, 3, False), (2, 1, 3, False), (3, 3, 2, True), (4, 3, 2, False),
        (5, 5, 2, True), (6, 6, 1, True), (7, 5, 2, False),
    ]
    assert exact_copies.copies(docs.limit(0)).count() == 0


def test_a_new_shard_only_takes_records(spark):
    df = spark.range(4000).selectExpr("id", "id % 3 as other", "'x' as slot")
    rows = shards.place(df, ["id"], [1.0, 1.0, 2.0], ["other"], grown=1.0).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    for shard, share in ((0, 1000), (1, 1000), (2, 2000)):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) - share) < 150


def test_benchmark_windows_are_found_across_blocks(spark):
    item = " ".join(f"q{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, item), (2, "Short one"), (3, None), (None, "x"), (1, item)], "item_id long, text string")
    texts = [(1, f"so {item.upper()} end"), (2, "a short, one!"), (3, None), (4, " ".join(item.split()[:12]))]
    df = spark.createDataFrame([(i, t, "old") for i, t in texts], "doc_id long, text string, items string")
    for size in (1 << 20, 64):
        found = contamination.find_benchmark(df, benchmark, block_bytes=size)
        rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
        assert rows == {1: (22, 20, [1]), 2: (3, 2, [2]), 3: (0, 0, []), 4: (12, 0, [])}
        cut = {r.doc_id: r.text for r in contamination.without_hits(found).collect()}
        assert cut == {1: "so  end", 2: "a !", 3: None, 4: texts[3][1]}


def test_tokens_equal_the_library_and_decode(spark, vocabulary, tmp_path):
    rng = random.Random(5)
    bits = ["the", " cat", "  ", "\n", "é", "日本", "'s", "42", "<|endoftext|>", "\t ", "!?", "aaaa", " ", "🙂"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 30))) for _ in range(300)] + [LONG, None, ""]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    library = Tokenizer.from_file(vocabulary)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    coded = bpe.decode(bpe.encode(df, vocabulary), vocabulary, text="back").collect()
    for r in coded:
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids[r.doc_id]
        assert r.back == (r.text or "")
    for r in bpe.encode_checked(df, vocabulary).collect():
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids[r.doc_id] and r.decodes
    cache = f"{tmp_path}/counts"
    for _ in range(2):
        counted = token_counts.count_tokens(df, vocabulary, cache).collect()
        assert {r.doc_id: r.n_tokens for r in counted} == dict(enumerate(map(len, ids)))
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})


def test_lines_on_many_sites_stay_once(spark):
    line = "all rights are reserved here"
    rows = [(i, f"own text of document {i}\n {line}\nyes", f"s{i % 4}") for i in range(8)]
    rows += [(20, None, "s1"), (21, line, None), (22, "two sites have this line", "s1"), (23, "two sites have this line", "s2")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_cut) for r in boilerplate.cut_boilerplate(df).collect()}
    assert got[0] == (rows[0][1], 0) and got[20] == (None, 0) and got[21] == ("", 1)
    assert all(got[i] == (f"own text of document {i}\nyes", 1) for i in range(1, 8))
    assert got[22] == got[23] == ("two sites have this line", 0)


def test_a_missing_site_is_a_site_of_its_own(spark):
    line = "all rights are reserved here"
    rows = [(i, f"own {i}\n{line}", s) for i, s in enumerate(["a", "b", None, None])]
    rows += [(i, f"own {i}\n{line} too", s) for i, s in enumerate(["", "", None, "a"], 10)]
    rows += [(i, f"own {i}\nthis line has two sites only", s) for i, s in enumerate(["a", None, None], 20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.n_cut for r in boilerplate.cut_boilerplate(df).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 10: 0, 11: 1, 12: 1, 13: 1, 20: 0, 21: 0, 22: 0}


def test_columns_of_any_name_pass_through(spark, vocabulary, tmp_path):
    names = ["id", "row", "cut", "host", "nodes", "cell", "start", "content", "_n", "_cut", "_nodes", "_host", "_start", "_cell"]
    df = spark.range(3).selectExpr("id as doc_id", "'x' as text", "'http://a.example/' as url", "'s' as source", *[f"id + {i} as `{n}`" for i, n in enumerate(names)])
    found = [
        boilerplate.cut_boilerplate(df),
        site_style.extract_text(df, html="text", column="article"),
        shards.place(df, ["doc_id"], [1.0, 1.0], ["text"]),
        token_counts.count_tokens(df, vocabulary, f"{tmp_path}/counts"),
    ]
    for result in found:
        rows = result.collect()
        assert len(rows) == 3 and all(r[n] == r.doc_id + i for r in rows for i, n in enumerate(names))
        assert len(set(result.columns)) == len(result.columns)


def test_long_lines_of_two_sites_stay_once(spark):
    line = " ".join(f"w{i}" for i in range(50))
    rows = [(1, line, "s1"), (2, f"own\n{line}", "s2"), (3, f"{line} x", "s1"), (4, f"{line} x", "s1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in boilerplate.cut_boilerplate(df).collect()}
    assert got == {1: line, 2: "own", 3: f"{line} x", 4: f"{line} x"}


def test_short_lines_need_more_sites_and_unspaced_scripts_count_letters(spark):
    wide, few = "版权所有未经许可不得转载", "All rights reserved."
    rows = [(i, f"own {i}\n{few}\n\n}}" + (f"\n{wide}\nhello" if i < 4 else ""), f"s{i}") for i in range(12)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in boilerplate.cut_boilerplate(df).collect()}
    assert got == {i: t if i == 0 else f"own {i}\n\n}}" + ("\nhello" if i < 4 else "") for i, t, _ in rows}


def test_similar_documents_are_grouped_as_by_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = [f"v{rng.randrange(400)}" for _ in range(rng.choice([3, 40, 120]))]
        for _ in range(6):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"v{rng.randrange(400)}"
            texts.append(" ".join(words))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "  ")]
    sets = {i: frozenset(zip(*[(t or "").split()[k:] for k in range(3)], strict=False)) or frozenset([t.split()[0]] if (t or "").split() else []) for i, t in rows}
    group = {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(df, n=3, percent=80).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(40).selectExpr("id as u", "id + 1 as v").union(spark.createDataFrame([(90, 80), (80, 80)], "u long, v long"))
    got = {r.id: r.component for r in components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("one two three four five six".split(), k=30)) + (" scum" if i % 3 == 0 else "")) for i in range(900)]
    df = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(df, toxicity.fit(df, labels)).collect()}
    assert all((found[i] >= 0.7) == (i % 3 == 0) for i in range(600, 900))
    assert found[1000] == found[1001] < 0.7
    assert toxicity.score(df, toxicity.fit(df, labels.limit(0))).first().score == 0.5


def test_site_template_is_cut_from_pages(spark):
    def page(i):
        shared = "<div><p>Read this on every page</p></div>"
        return f"<body><div class=menu>Home</div>{shared}<div><p>Story {i} &amp; more</p><p>Part\n two {i}</p></div>"

    rows = [(i, "http://a.example/x", page(i)) for i in range(30)]
    rows += [(50, "http://b.example", "<nav>n</nav><article><h1>T</h1>x<br>y<footer>f</footer></article><p>z"), (51, None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_style.extract_text(df).collect()}
    assert got == {**{i: f"Story {i} & more Part two {i}" for i in range(30)}, 50: "T x y", 51: ""}


def test_texts_of_a_wrapper_with_many_rare_layouts_stay(spark):
    def page(i):
        rare = "".join(f"<{'hr' if i >> k & 1 else 'p'}>Note {i} {k}</p>" for k in range(6)) if i < 40 else ""
        return f"<body><div><section>Read this everywhere</section><h2>Story {i}</h2>{rare}</div>"

    df = spark.createDataFrame([(i, "http://a.example/x", page(i)) for i in range(800)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_style.extract_text(df).collect()}
    assert got == {i: " ".join([f"Story {i}", *(f"Note {i} {k}" for k in range(6) if i < 40)]) for i in range(800)}


def test_small_hosts_lose_their_notice_but_no_article_in_two_versions(spark):
    notice, story = "<div>We moved to a new office</div>", " ".join(f"word{i}" for i in range(60))
    rows = [(10 * n + i, f"http://h{n}.example/", f"{notice}<p>{i} {story}</p>") for n in (2, 3, 9) for i in range(n)]
    rows += [(i, "http://twice.example/", f"<p>{story}</p><div>Read {i} times</div>") for i in (1, 2)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_style.extract_text(df).collect()}
    want = {10 * n + i: f"{i} {story}" for n in (2, 3, 9) for i in range(n)}
    assert got == want | {i: f"{story} Read {i} times" for i in (1, 2)}


@pytest.mark.parametrize("versions", [12, 100])
def test_any_number_of_versions_keeps_the_article(spark, versions):
    story = " ".join(f"word{i}" for i in range(60))
    pages = [(i, "http://a.example/", f"<p>Title</p><p>{story}</p><div>Read {i} times</div>") for i in range(versions)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in site_style.extract_text(df).collect()} == {
        i: f"Title {story} Read {i} times" for i in range(versions)
    }


def test_only_a_form_around_the_whole_page_is_kept():
    story = " ".join(f"word{i}" for i in range(60))
    assert site_style.main_text(f"<form><nav>x</nav><h1>T</h1><p>{story}</p></form>", set()) == f"T {story}"
    assert site_style.main_text(f"<p>{story}</p><form>Your name <p>and address</p></form>", set()) == story
    assert site_style.main_text("<form>Your name</form>", set()) == ""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<body class='showing-comments'><p>a</p>", "a"),
        ("<article class='post comments-open'><header class='entry-header'><h1>t</h1></header>a</article>", "t a"),
        ("<main><header class=header>t</header><div class=ad>x</div>a</main>", "t a"),
        ("<div class='content with-sidebar'>a</div><div class='site-footer'>x</div><div id=main-nav>x</div>", "a"),
        ("<article>a<div class='post-comments'><article>x</article></div><article class=comment>x</article></article>", "a"),
    ],
)
def test_only_names_of_whole_parts_drop_them(html, text):
    assert site_style.main_text(html, set()) == text


def test_chats_fit_the_budget_and_read_back(spark):
    rng = random.Random(6)
    words = ["hi", "<|im_end|>", "[INST]", "<\\|im_start|>", "ok", "</s>", "<<SYS>>", "\\", "\n"]
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], " ".join(rng.choices(words, k=rng.randint(0, 12)))) for c in range(6) for t in range(25)]
    rows += [(9, 0, None, None), (None, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_chats(df, budget=200, history=40).collect()
    assert max(w.n_tokens for w in windows) <= 200 and max(w.n_repeated for w in windows) > 1
    for r in chat.chat_digests(df).collect():
        turns = [x for x in rows if x[0] == r.conv_id]
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_long_conversations_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 1)  # so that a block has four turns for each token of history
    for system in (True, False):
        # Made-up turns of eight tokens each.
        rows = [(1, t, "system" if system and t == 0 else ("user", "assistant")[t % 2], f"a b c {t % 10}") for t in range(150)]
        df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
        windows = sorted(chat.format_chats(df, budget=80, history=16).collect(), key=lambda w: w.window)
        at = 0
        for w in windows:
            read = [tuple(x) for x in spark.range(1).select(chat.read_turns(F.lit(w.text)).alias("t")).first().t]
            assert w.window == at * 8 and w.n_tokens == 8 * len(read) <= 80
            expected = [x[2:] for x in rows[max(at - 2, int(system)) : at]]
            if system and at:
                expected = [rows[0][2:], *expected]
            assert read[: w.n_repeated] == expected
            own = read[w.n_repeated :]
            assert own == [x[2:] for x in rows[at : at + len(own)]]
            assert [w.text[s : s + n] for s, n in w.loss] == [text for role, text in own if role == "assistant"]
            at += len(own)
        assert at == len(rows)


def test_rough_tokens_hold_for_long_runs(spark, vocabulary):
    rng = random.Random(7)
    # Made-up texts: encoded bytes, digits, white space, other scripts.
    texts = [
        base64.b64encode(rng.randbytes(75_000)).decode(), rng.randbytes(2000).hex(), "1234567890" * 50, " \n\t" * 200, " " * 600,
        "今天天气很好，我们去公园散步吧。" * 5, "Сегодня хорошая погода. " * 5, "🙂🎉🚀" * 30, "It is an ordinary sentence of words. " * 5,
    ]
    library = Tokenizer.from_file(vocabulary)
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in df.select("i", chat.rough_tokens(df["text"]).alias("n")).collect():
        assert len(library.encode(texts[r.i], add_special_tokens=False).ids) <= 1.3 * r.n, r.i
