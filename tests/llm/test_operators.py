"""Every operator against a brute-force version, on small rows with odd ones among them."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_history.llm import (language, licenses, mixing, near_duplicates, neighbours, packing, personal_data, quality,
                                 token_counts, toxicity)
from catalog_history.llm.queries import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed=1, n=60):
    """Invented texts: plain ones, near and exact copies, empty, null and long ones."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdeéß") for _ in range(pick.randint(1, 6))) for _ in range(300)]
    base = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 120))) for _ in range(n)]
    near = []
    for text in base[:20]:
        split = text.split()
        split[pick.randrange(len(split))] = "changed"
        near.append(" ".join(split))
    return base + near + base[:5] + [None, "", " \n\t", "***", "One", "one", (base[0] + "\n") * 60, base[3].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string").cache()


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_packing_keeps_every_token_and_fills_sequences(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = packing.pack_documents(docs, tokenizer_path(), capacity=64).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length <= 64
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in texts(docs).items()}
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 64 and len(by_sequence) <= 1.1 * sum(by_sequence.values()) / 64 + 1


def test_best_fit_takes_the_tightest_sequence():
    pick = np.random.default_rng(4)
    lengths = pick.integers(1, 50, 400)
    sequence, offset = packing.best_fit_decreasing(lengths, 50)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        room.remove(min(fits)) if fits else None
        room.append((min(fits) if fits else 50) - lengths[i])
    assert sequence.max() + 1 == len(room)


def test_fixed_formats_match_plain_patterns():
    pick = random.Random(2)
    for _ in range(3000):
        text = "".join(pick.choice("0123456789.. -+()@a%") for _ in range(pick.randint(1, 60)))
        plain = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(s, e) for s, e, kind in personal_data.base_spans(text) if kind == "email"] == plain
        plain = [(m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(s, e) for s, e, kind in personal_data.base_spans(text) if kind == "ip"] == plain


def test_masking_hides_looser_formats_and_leaves_numbers(spark):
    # Made-up personal data and harmless numbers.
    rows = [(1, "call me: phone (030) 555-1234 now"), (2, "mail a.b@example.com or 10.0.0.1"),
            (3, "version 2024-05-06 12 of the order"), (4, None), (5, "")]
    out = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: "call me: phone <local_phone> now", 2: "mail <email> or <ip>", 3: rows[2][1], 4: None, 5: ""}


def hidden(text):
    return personal_data.masked(text, personal_data.masks(personal_data.find_spans(text, *personal_data.trained())))


def test_credentials_that_hold_a_card_number_are_masked_whole():
    # Made-up tokens around a number that passes the check of payment cards.
    for token in ("9fae03bd1a4111111111111111b7c0ffee12ab34", "4111111111111111fae03bd1a9b7c0ffee12ab34"):
        out = hidden(f"token = {token} and more")
        assert out.startswith("token = <") and out.endswith("> and more") and out.count("<") == 1


def test_long_dotted_and_padded_credentials_are_masked_whole():
    pick = random.Random(6)
    made_up = lambda n: "".join(pick.choice("abcdefghijkXYZ0123456789_-") for _ in range(n))  # no real keys
    for token in (f"{made_up(36)}.{made_up(150)}.{made_up(43)}", made_up(700), made_up(42) + "=="):
        assert hidden(f"token = {token} and more") == "token = <credential> and more"
    for harmless in ("value = com.example.catalogue.PageReader", "site: www.example.com", "see https://www.example.com/a1B2c3D4e5F6"):
        assert hidden(harmless) == harmless


def test_license_templates_need_their_mandatory_wording(spark):
    rows = [(1, "Permission is hereby GRANTED, free of charge"), (2, "Released under the\nMIT License."),
            (3, "All rights -- reserved; cc-by"), (4, None)]
    out = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [n.label for n in out[2].notices] == ["mit"] and not out[1].notices and out[4].n_words == 0
    assert [(p.label, p.word) for p in out[3].places] == [("cc-by", 3), ("reserved", 0)]


def random_edits(pick, text):
    """Invented edits of a text that don't overlap."""
    cuts = sorted(pick.randint(0, len(text)) for _ in range(2 * pick.randint(0, 3)))
    return [(a, b, pick.choice(["", "x", " ", "new word", " y"])) for a, b in zip(cuts[::2], cuts[1::2])]


def test_edited_counts_equal_a_fresh_count():
    tokenizer, pick = token_counts.ChunkTokenizer(tokenizer_path()), random.Random(3)
    for _ in range(600):
        text = "".join(pick.choice("ab  .é1\n") for _ in range(pick.randint(0, 40)))
        tree = token_counts.TokenTree(text, tokenizer)
        assert tree.total == tokenizer.count(text)
        for _ in range(10):
            edits = random_edits(pick, text)
            tree.edit(edits)
            before, text = text, personal_data.masked(text, edits)
            assert tree.text == text and tree.total == tokenizer.count(text), (before, edits)
            assert tree.counts.tolist() == token_counts.TokenTree(text, tokenizer).counts.tolist(), (before, edits)


def test_edits_encode_only_the_chunks_they_touch():
    tokenizer = token_counts.ChunkTokenizer(tokenizer_path())
    text = " ".join(f"word{i}" for i in range(1000))
    counts = token_counts.TokenTree(text, tokenizer).counts
    tokenizer.chunks.clear()
    tree = token_counts.TokenTree(text, tokenizer, counts)
    assert tree.edit([(6, 11, "other"), (len(text), len(text), "th")]) == 2
    assert set(tokenizer.chunks) == {"other", "word999th"} and tree.total == tokenizer.count(tree.text)


def test_stored_counts_follow_rounds_of_edits(spark, tmp_path):
    pick = random.Random(8)
    texts = {0: None, 1: "", 2: " \n", 3: "one two, three", 4: "x" * 5000 + " é" * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    counted = token_counts.count_chunks(docs, tokenizer_path())
    for turn in range(3):
        counted.write.parquet(f"{tmp_path}/{turn}")
        stored = spark.read.parquet(f"{tmp_path}/{turn}")
        edits = {k: random_edits(pick, t or "") for k, t in texts.items()}
        rows = spark.createDataFrame(list(edits.items()), "doc_id long, edits array<struct<start: long, end: long, new: string>>")
        counted = token_counts.edit_counted(stored.join(rows, "doc_id"), tokenizer_path())
        texts = {k: personal_data.masked(t or "", edits[k]) for k, t in texts.items()}
        fresh = token_counts.count_chunks(spark.createDataFrame(list(texts.items()), docs.schema), tokenizer_path())
        assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, fresh.collect()))
    assert token_counts.count_chunks(docs.limit(0), tokenizer_path()).count() == 0


def test_neighbours_find_copies_and_skip_unusable_vectors(spark):
    pick = np.random.default_rng(5)
    x = pick.normal(size=(600, 8))
    x[200:400] = x[0]  # a third of the vectors are equal
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (650, [0.0] * 8), (700, [float("nan")] * 8), (750, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                          F.col("vec_id") % 50 == 0, leaf_rows=32).collect()
    unit, hits = x / np.linalg.norm(x, axis=1)[:, None], 0
    by_query = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    assert set(by_query) == set(range(0, 600, 50))
    for q, got in by_query.items():
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(got) & set(np.lexsort((np.arange(600), -near.round(12)))[:5].tolist()))
    assert by_query[0] == [200, 201, 202, 203, 204] and hits >= 0.9 * 5 * len(by_query)


def test_mix_meets_targets_and_repeats_itself(spark, docs):
    first, again = ({r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()} for _ in range(2))
    rows = mixing.mix_sources(docs).collect()
    assert first == again and len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
        assert sum(r.size for r in own) == own[0].source_size and max(r.copies for r in own) <= 2
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))


def test_quality_measures_match_brute_force(docs):
    found, base = {}, quality.mask(quality.POLICIES["base"])
    for r in quality.ledger(quality.measure(docs)).collect():
        found[r.doc_id] = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.failed & base != 0)
    expected = {}
    for i, text in texts(docs).items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)})
        expected[i] = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated,
                       len(words) < 20 or 100 * repeated > 30 * len(words))
    assert found == expected
    long = next(r for r in quality.measure(docs).collect() if r.doc_id == docs.count() - 2)
    assert long.n_dup_lines == 59 and long.n_repeat_words == long.n_words


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text in texts(docs).items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 2).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_misspelled_terms_and_quotations():
    lexicon = toxicity.Lexicon({"worthless": 0.95, "vequ*": 0.9})
    assert lexicon.misspelled("worthles") == lexicon.misspelled("wworthless") == lexicon.misspelled("worthlass") == "worthless"
    assert lexicon.misspelled("worthy") is None and lexicon.score("all fine") == 0
    assert lexicon.score("you are worthles") > 0.5 > lexicon.score('she said "worthless" was the word') > 0
    assert lexicon.score("un vequance") > 0.5


def test_unseen_words_are_told_by_their_letters(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the thing that this", "en"), ("der die das nicht", "de")] * 5)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [model.predict(t)[0] for t in ("the", "nichts", "thinging", "123", "", None)] == ["en", "de", "en", "und", "und", "und"]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty, tokenizer_path()).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert language.identify_languages(empty, language.fit(empty)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).count() == 0
