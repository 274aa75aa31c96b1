"""License notices against regular expressions, and whole license texts."""

import random
import re
import time

from catalog_history.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def found(spark, texts, **options):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in licenses.find_licenses(frame, **options).collect()}


def whole_text(label):
    """The plain wording of a template, with its first alternatives and a made-up name in its free parts."""
    template = re.sub(r"\[|\]", " ", licenses.TEMPLATES[label][-1])
    return re.sub(r"\((\w+)[^)]*\)", r"\1", re.sub(r"\{\d+\}", "Example Works", template))


def test_phrases_are_found_wherever_their_words_stand_together(spark):
    pick = random.Random(4)
    texts = [pick.choice((" ", "\n", "--")).join(pick.choice(("CC", "by", "all", "rights", "reserved", "é", "x1")) for _ in range(pick.randint(0, 60)))
             for _ in range(300)] + [None, "", "!!"]
    for i, r in found(spark, texts).items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[i] or ""))
        expected = {(label, k) for label, phrase in licenses.PHRASES.items() for k in range(len(words))
                    if words[k : k + len(phrase.split())] == phrase.split()}
        assert {(p.label, p.word) for p in r.places} == expected and len(r.places) == len(expected) and r.n_words == len(words)


def test_templates_equal_regular_expressions(spark):
    pick = random.Random(5)
    templates = {"own": ["a [b] (c|d) {2} e"], "free": ["{1} b c"]}  # a caller's own, without any license word
    plain = {"own": r"a( b)? (c|d)( \w+){1,2}? e\b", "free": r"\w+ b c\b"}
    texts = [" ".join(pick.choice("abcde") for _ in range(pick.randint(0, 25))) for _ in range(400)]
    for i, r in found(spark, texts, templates=templates, phrases={}).items():
        expected = {(label, k // 2) for label, pattern in plain.items() for k in range(0, len(texts[i]), 2) if re.compile(pattern).match(texts[i], k)}
        assert {(n.label, n.word) for n in r.notices} == expected


def test_a_license_with_a_changed_condition_gets_no_label(spark):
    texts, labels = [], ("bsd", "isc", "mit")
    for label in labels:
        text = whole_text(label)
        texts += ["Preface. " + text.upper().replace(" THE ", ", the\n") + " End.", text.replace("software", "hardware", 3), text[: len(text) // 2]]
    result = found(spark, texts)
    for i, label in enumerate(labels):
        assert [n.label for n in result[3 * i].notices] == [label]
        assert not result[3 * i + 1].notices and not result[3 * i + 2].notices


def test_long_texts_take_time_by_their_length(spark):
    found(spark, ["warm up"])
    start = time.monotonic()
    assert len(found(spark, ["cc by " * 1_000_000])[0].places) == 1_000_000
    assert time.monotonic() - start < 60


def test_empty_table(spark):
    assert found(spark, []) == {}
