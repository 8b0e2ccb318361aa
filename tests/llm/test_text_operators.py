"""The text operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import contamination, inner_products, language, main_text, repeated_passages, sampled_pieces, secrets, similar_texts, token_counts, toxicity
from tidemark.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, n int"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "re", "tu", "sa") for b in ("n", "rim", "dol", "ve", "", "sto")]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Copies, edits, shared passages, repeated ids and rows, nulls, empty and long texts."""
    rng = random.Random(5)
    texts = [_text(rng, rng.choice((3, 20, 60, 200))) for _ in range(60)]
    passage = _text(rng, 40)
    texts += [t.replace("ka", "KA", 1) for t in texts[:10]] + [f"{t} {passage} {t[::-1]}" for t in texts[10:20]]
    texts += [" ".join(w if i % 40 else "changed" for i, w in enumerate(t.split())) for t in texts[20:40]]
    texts += [None, "", "   ", "é" * 70, "one", "one", passage * 30, "\u0000 x  "]
    rows = [(i, t, "en", 1) for i, t in enumerate(texts)]
    return rows + [(5, texts[5], "en", 1), (5, texts[6], None, None), (None, texts[7], "en", 1), (None, None, None, None)]


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def _groups_by_all_pairs(corpus) -> list[tuple]:
    sets = []
    for _, text, *_ in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [r[0] for r in corpus]
    smallest = [min((ids[j] for j, h in enumerate(group) if h == g and ids[j] is not None), default=None) for g in group]
    return _sorted((ids[i], len(s), smallest[i] if s else ids[i]) for i, s in enumerate(sets))


def test_similar_texts_equal_a_comparison_of_all_pairs(spark, corpus):
    assert _sorted(similar_texts.similar_texts(spark.createDataFrame(corpus, DOCS)).collect()) == _groups_by_all_pairs(corpus)


@pytest.mark.parametrize("block_tokens", [1 << 19, 2000])
def test_variants_of_one_text_are_compared_in_blocks(spark, monkeypatch, block_tokens):
    """Most variants are too far from most others, so they stay in many components."""
    monkeypatch.setattr(similar_texts, "FREQUENT", 6)
    monkeypatch.setattr(similar_texts, "BLOCK_TOKENS", block_tokens)
    rng = random.Random(3)
    words = _text(rng, 150).split()
    variants = []
    for i in range(90):
        changed = set(rng.sample(range(150), rng.choice((2, 3, 4, 5))))
        variants.append((i, " ".join(f"{w}{i}" if k in changed else w for k, w in enumerate(words)), "en", 1))
    expected = _groups_by_all_pairs(variants)
    assert 5 < len({component for *_, component in expected}) < 85
    assert _sorted(similar_texts.similar_texts(spark.createDataFrame(variants, DOCS)).collect()) == expected


def test_prefixes_of_similar_sets_share_enough_tokens():
    rng = np.random.default_rng(1)
    for _ in range(300):
        n = int(rng.integers(1, 80))
        a = np.unique(rng.integers(0, 1 << 62, n, dtype=np.uint64))
        b = np.unique(np.append(a[: max(1, math.ceil(len(a) * 0.9))], rng.integers(0, 1 << 62, len(a) // 12, dtype=np.uint64)))
        both = len(np.intersect1d(a, b))
        if both * 4 >= 3 * (len(a) + len(b) - both):
            frequency = lambda x: (x % np.uint64(7)).astype(np.float32) ** 3
            (x, k), (y, m) = (similar_texts.choose_prefix(s, frequency(s)) for s in (a, b))
            assert len(np.intersect1d(x, y)) >= min(k, m)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repeated_passages_equal_a_comparison_of_all_windows(spark, corpus):
    data = [(i, (1 << 63) if i is None else i, (t or "").encode()) for i, t, *_ in corpus]
    first: dict[bytes, int] = {}
    for _, order, text in data:
        for at in range(len(text) - 49):
            first[text[at : at + 50]] = min(order, first.get(text[at : at + 50], order))
    expected = []
    for doc, order, text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < order:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        expected.append((doc, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    assert sum(r[2] for r in expected)
    found = repeated_passages.remove_repeats(spark.createDataFrame(corpus, DOCS)).withColumn("kept", F.sha2("kept", 256))
    assert _sorted(found.collect()) == _sorted(expected)


def test_anchors_cover_all_windows_and_fill_the_filter_evenly():
    data = np.random.default_rng(4).integers(97, 123, 40_000, dtype=np.uint8)
    bounds = np.array([0, 0, 30, 79, 129, 20_000, 39_990, 40_000])
    first, last, anchors = repeated_passages.anchored_windows(data, bounds)
    covered = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
    assert covered.tolist() == repeated_passages.window_starts(bounds).tolist()
    assert np.bincount((anchors >> np.uint64(62)).astype(int), minlength=4).min() > len(anchors) / 5


def test_merged_runs_are_sorted_and_know_their_shared_prefixes():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=6)) for _ in range(rng.randrange(12))) for _ in range(5)]
    shared = lambda a, b: next((i for i in range(6) if a[i : i + 1] != b[i : i + 1]), 6)
    coded = [iter([(shared(r[i - 1], x) if i else 0, x) for i, x in enumerate(r)]) for r in runs]
    merged = list(repeated_passages.merge_runs(coded, 6))
    assert [r for _, r in merged] == sorted(sum(runs, []))
    assert all(n == shared(a, b) for (_, a), (n, b) in zip(merged, merged[1:]))


def test_secrets_equal_plain_searches(spark):
    # Made up for the test; none of these is a real credential.
    body = "a1B2" * 7 + "zz"
    number, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        check = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"[digit] + check
    texts = [
        "İ Password = 'hunter22' token:abc secret=token=abcdefgh", "AKIA" + "Q" * 16 + " " + "0f" * 12 + " AKIAQ", None, "",
        f"use ghp_{body}{check} not ghp_{body}000000", "card 4111 1111 1111 1111, card 4111 1111 1111 1112", "api_key: ſecret=abcdefg",
    ]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    for r in rows:
        found = [(s.kind, s.start, s.end) for s in r.secrets]
        text = r.text or ""
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 6]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(f for f in found if f[0] in secrets.BASE_KINDS) == sorted(expected)
    kinds = [[s.kind for s in r.secrets if s.kind not in secrets.BASE_KINDS] for r in rows]
    assert kinds == [[], [], [], [], ["checked_token"], ["card"], []]
    clean = secrets.redact(spark.createDataFrame([(1, texts[0], "x"), (2, None, None)], "doc_id long, text string, secrets string")).collect()
    assert clean[0].text.startswith("İ [assign]' token:abc [assign]") and clean[1].text is None and clean[0].secrets == "x"


def test_languages_and_spans_of_mixed_texts(spark):
    rng = random.Random(3)
    make = {"aa": lambda n: " ".join(rng.choices(["thing", "other", "with", "ship"], k=n)), "bb": lambda n: " ".join(rng.choices(["queux", "eau", "liex", "chou"], k=n))}
    rows = [(i, make[lang](30), lang, 1) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = language.train(spark.createDataFrame(rows, DOCS))
    texts = [make["aa"](50), f"{make['aa'](60)} {make['bb'](40)}", None, "12 %%", "Ж"]
    found = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in found[:4]] == ["aa", "aa", "und", "und"] and found[4].lang_pred in ("aa", "bb")
    assert [s.lang for s in found[1].lang_spans] == ["aa", "bb"]
    empty = language.train(spark.createDataFrame([], DOCS))
    assert language.identify(spark.createDataFrame(rows[:2], DOCS), empty).first().lang_pred == "und"


def test_best_labels_equal_a_search_of_all_paths():
    rng = np.random.default_rng(4)
    import itertools

    for _ in range(60):
        scores = rng.normal(size=(6, 3)) * 3
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(value, itertools.product(range(3), repeat=6)))
        assert value(language.label_words(scores, 2.0).tolist()) == pytest.approx(best)


def test_toxicity_learns_stems_and_spares_exceptions(spark):
    rng = random.Random(6)
    rows = [(f"{_text(rng, 30)} {'grumbler' if i % 4 == 0 else 'calm'} {_text(rng, 30)} {i}", int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert "grum" in lexicon.weights
    lexicon.exceptions = ["grumbler fish"]
    texts = ["you Grumb1ing one", "you grumbler", "a grumbler fish", "calm", "", None, "you grumblеr"]  # the last has a Cyrillic letter
    found = [r.toxicity for r in toxicity.score(spark.createDataFrame([(t,) for t in texts], "text string"), lexicon).collect()]
    assert min(found[0], found[1], found[6]) > 0.7 > 0.5 > max(found[2:6])
    assert not toxicity.learn(spark.createDataFrame([], "text string, toxic int")).weights


def test_benchmark_items_are_found_with_new_figures(spark):
    item = "A train leaves the old station with 120 people and reaches the coast after 35 minutes while 12 of them sleep near Anna all day"
    changed = item.replace("120", "77").replace("35", "48").replace("Anna", "Boris")
    texts = [f"words before. {item}. and after", f"words before. {changed}.", "nothing of the kind is said here at all today", None, ""]
    docs, items = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame([(9, item), (None, None)], "item_id long, text string")
    found = [r.leaks for r in contamination.mark_leaks(docs, items).orderBy("doc_id").collect()]
    assert [len(x) for x in found] == [1, 1, 0, 0, 0]
    assert found[0][0].kept_values == 1 > found[1][0].kept_values
    assert contamination.mark_leaks(docs, items.limit(0)).where(F.size("leaks") > 0).isEmpty()


def _leaks(item: str, text: str) -> list[tuple]:
    return contamination.match(text, contamination.Templates(), contamination.Items([(1, item)], 8))


def test_several_versions_of_an_item_in_one_text_are_found():
    item = "A farmer called Anna sells 12 eggs and 30 apples to Boris for 45 coins and then gives 7 pears to Carla at noon"
    versions = [item]
    for old, new in (("Anna Boris Carla 12 30 45 7", "Dora Emil Fritz 13 31 46 8"), ("Anna Boris Carla 12 30 45 7", "Gina Hans Ida 14 32 47 9")):
        text = item
        for a, b in zip(old.split(), new.split()):
            text = text.replace(a, b)
        versions.append(text)
    assert _leaks(item, ". ".join(versions)) == [(1, 1.0, 1.0)]
    assert _leaks(item, ". ".join(versions[1:])) == [(1, 1.0, 0.0)]


def test_short_items_and_lists_of_figures_are_found():
    capital = "What is the capital of France?"
    for text in (f"Question: {capital}", f"They asked “{capital}”", f'so "{capital}" was next', f"Task {capital}"):
        assert _leaks(capital, text) == [(1, 1.0, 1.0)]
    assert _leaks(capital, "Question: What is the capital of Spain?") == [(1, 1.0, 0.0)]
    assert _leaks(capital, "I know that Paris is the capital of France") == []
    figures = "Please add up all of these numbers for me: 3 14 15 92 65 35 89 79 32 38 46 26 43 38 32 79"
    other = re.sub(r"\d+", lambda m: str(int(m[0]) + 100), figures)
    assert _leaks(figures, f"First this. {figures}. Then that") == [(1, 1.0, 1.0)]
    assert _leaks(figures, f"First this. {other}. Then that") == [(1, 1.0, 0.0)]
    assert _leaks(figures, "Results: 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17") == []
    names = "Anna Boris Carla Dora Emil Fritz Gina Hans Ida Jan Karl Lena"
    assert _leaks(names, f"Present were {names}.") == [(1, 1.0, 1.0)]


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<!DOCTYPE html><body><header>Site</header><nav><a href=/>Home</a></nav><script>var a = "<p>no</p>"</script>
    <div class="content"><h1>Title</h1><p>First, with   some words &amp; signs, and more<br>text.<p>Second<ul><li>a<li>b</ul></div>
    <div id="comments"><p>Nice, very nice, really, thanks</p></div><aside>x</aside><footer>y</footer>"""
    assert main_text.extract(page) == "Title\nFirst, with some words & signs, and more text.\nSecond\na\nb"
    assert main_text.extract(None) == main_text.extract("") == main_text.extract("<p> </p>") == ""
    assert main_text.extract("just text < here") == "just text < here"


def test_main_text_is_found_in_ordinary_layouts():
    story = "The river rose in the night, and by the morning, as many had feared, the lower road was under water."
    site = "<header>Site</header><nav><a href=/>Home</a></nav>"
    for wrapper in ("<div class='layout has-sidebar'>", "<div class=comments-open>", "<form id=page>", "<div class=widget><div class=sidebar>"):
        for inner in (f"<article><p>{story}</article>", f"<div class=text><p>{story}</div>"):
            assert main_text.extract(f"<body>{site}{wrapper}{inner}<div class='site-footer'>Imprint</div>") == story, (wrapper, inner)
    text = f"<div class=text>{f'<p>{story}' * 9}</div>"
    page = f"<body>{site}<div><p>{story}</p>{text}<p>Short</p><p><a href=/>{story}</a></p></div>"
    assert main_text.extract(page) == "\n".join([story] * 10)
    long_thread = f"<body>{site}<div class=post><p>{story}</div><div id=comments>{f'<p>{story}' * 5}</div>"
    assert main_text.extract(long_thread) == story
    assert main_text.extract(f"<p>{story}</p><div hidden><article>{story * 3}</article></div>") == story


def test_token_counts_equal_the_library_and_are_stored(spark, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, signs = random.Random(1), ["a", " ", "  ", "\n", "é", "<|endoftext|>", "'s", "1", "中", "　", ".", " b"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(300)] + [None]
    docs, library = spark.createDataFrame([(i % 9 or None, t) for i, t in enumerate(texts)], "doc_id long, text string"), Tokenizer.from_file(path)
    expected = _sorted((i % 9 or None, t, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
    for _ in range(2):
        assert _sorted(token_counts.count_tokens(docs, path, f"{scratch_dir}/counts").collect()) == expected
    stored = spark.read.parquet(f"{scratch_dir}/counts")
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in texts})


def test_inner_products_equal_a_full_product(spark):
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(300, 12)) * 4)
    vectors[50:60] = vectors[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 12), (902, [None] * 12)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = inner_products.top_inner_products(table.where("id % 20 = 0"), table, 7).collect()
    expected = []
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:7]
        expected += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert _sorted(found) == _sorted(expected)


def test_repeated_queries_each_get_all_their_neighbours(spark):
    vectors = np.floor(np.random.default_rng(3).normal(size=(80, 6)) * 9)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    asked = [(0, vectors[0]), (0, vectors[0]), (0, vectors[1]), (5, vectors[5])]
    expected = []
    for q, vector in asked:
        scores = vectors @ vector
        best = [i for i in np.lexsort((np.arange(80), -scores)).tolist() if i != q][:7]
        expected += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    queries = spark.createDataFrame([(q, v.tolist()) for q, v in asked], table.schema)
    assert _sorted(inner_products.top_inner_products(queries, table, 7).collect()) == _sorted(expected)


def test_sampled_pieces_are_distinct_restored_and_unbiased(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["the cat  sat", "", None, "中𓀀 é\n", "a", _text(random.Random(1), 300)]
    rows = sampled_pieces.sample_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, 3, verify=True)
    found = rows.collect()
    assert all(r.restored for r in found) and len({(r.doc_id, bytes(r.pieces)) for r in found}) == len(found)
    assert {r.doc_id for r in found} == set(range(6)) and found == rows.collect()
    assert all(r.decoded == (r.text or "") for r in sampled_pieces.join_pieces(rows, path).collect())
    with open(path, "rb") as f:
        pieces = sampled_pieces.Pieces(f.read(), 0.3)
    drawn = sampled_pieces._sample_slice(pa.array(["the ab"] * 4000), np.arange(4000) * 7919, 2, pieces)
    # Dividing by the chance of inclusion makes the sampled probabilities add up to one on average.
    assert sum(math.exp(p) / included for _, _, p, included, _ in drawn) / 4000 == pytest.approx(1, abs=0.05)


def test_samples_equal_a_search_over_all_segmentations():
    """Samples without replacement from a short text come as often as theory says, in this order."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        pieces = sampled_pieces.Pieces(f.read(), 0.2)
    runs, text = 20_000, "on a b"
    drawn = sampled_pieces._sample_slice(pa.array([text] * runs), np.arange(runs) * 104_729, 3, pieces)
    ways: dict[bytes, float] = {p: math.exp(log_p) for _, _, log_p, _, p in drawn}
    assert sum(ways.values()) == pytest.approx(1, abs=0.01)  # all ways turned up
    orders: dict[tuple, int] = {}
    for i in range(0, len(drawn), 3):
        assert [d[1] for d in drawn[i : i + 3]] == [1, 2, 3]
        found = tuple(d[4] for d in drawn[i : i + 3])
        assert len(set(found)) == 3
        orders[found] = orders.get(found, 0) + 1
    for (a, b, c), times in orders.items():
        p, q, r = ways[a], ways[b], ways[c]
        expected = runs * p * q / (1 - p) * r / (1 - p - q)
        assert abs(times - expected) < 6 * math.sqrt(expected) + 6
    few = sampled_pieces._sample_slice(pa.array(["a"] * 9), np.arange(9), 50, pieces)
    assert len({d[4] for d in few}) == len(few) / 9 and all(d[3] == 1.0 for d in few)


def test_runs_of_spaces_are_sampled_with_all_pieces():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    runs = {i for i in range(library.get_piece_size()) if set(library.id_to_piece(i)) == {sampled_pieces.SPACE} and len(library.id_to_piece(i)) > 1}
    with open(path, "rb") as f:
        model = f.read()
    text, seen = "if x:" + " " * 8 + "y" + " " * 3, []
    for sharpness in (1.0, 0.05):  # with the lower one, rare pieces turn up as well
        pieces = sampled_pieces.Pieces(model, sharpness)
        drawn = sampled_pieces._sample_slice(pa.array([text] * 3000), np.arange(3000) * 7919, 1, pieces)
        assert all(pieces.decode(p) == text for *_, p in drawn)
        seen += [np.frombuffer(p, np.uint16).tolist() for *_, p in drawn]
    assert library.encode(text) in seen
    assert runs and {i for i in runs if len(library.id_to_piece(i)) <= 8} <= set().union(*seen)


def test_texts_with_letters_stay_when_no_language_can_be_learned(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some words"), (2, "Ж"), (3, "12 %"), (4, ""), (5, None)], "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2]


def test_pipeline_keeps_columns_and_handles_an_empty_table(spark, corpus):
    import corpus_pipeline

    docs = spark.createDataFrame([(i, t, lang, "s", n) for i, t, lang, n in corpus], "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in [s for s in corpus_pipeline.STAGES if s[0] != "benchmark_leaks"][:-1]:
            table = stage(spark, table, "")
            assert table.columns == docs.columns
            table.count()


def test_pages_of_unclosed_elements_take_linear_time():
    import time

    start = time.process_time()
    for page in ("<span><p>One, two. ", "<div>One, two. ", "<p>One, two.</b></i></div>"):
        # Of nested containers the best one is kept, so a little around it may be missing.
        assert main_text.extract(page * 20_000).count("One") > 19_000
    assert time.process_time() - start < 30
    deep = "<article>" + "<div>" * 1000 + "<p>One, two.</p>" + "</div>" * 1000 + "<p>Three, four.</p></article><footer>Five</footer>"
    assert main_text.extract(deep) == "One, two.\nThree, four."


def test_signs_for_numbers_are_no_letters(spark):
    model = language.LanguageModel(["en"], {"^a": np.zeros(1)}, np.zeros(1), {"latin": np.ones(1, bool)})
    rows = spark.createDataFrame([(1, "½ ²"), (2, "a ½"), (3, "①"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(rows, model).collect()}
    assert found == {1: "und", 2: "en", 3: "und", 4: "und"}


def test_columns_with_clashing_names_pass_through(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = spark.createDataFrame([(1, "a b", 5, 6)], "doc_id long, text string, _key int, key int")
    found = sampled_pieces.sample_pieces(rows, path, 1).first()
    assert (found._key, found.key) == (5, 6)
