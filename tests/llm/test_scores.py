"""Classifiers, rules and personal data."""

import random
import re

import numpy as np
import pytest

from quipu.llm import personal_data, quality_classifier, quality_rules, toxicity
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def reviewed(spark):
    """Half of the texts are junk full of signs; a quarter hold an insult made up for the test."""
    rows = []
    for i in range(240):
        words = prose(i, 80).split()
        if i % 2:
            words = [w + " %%%" for w in words]
        if i % 4 < 1:
            words[i % 70] = "blorgface"
        rows.append((i, " ".join(words), "en", "s", i % 2 == 0, i % 4 < 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good boolean, rude boolean")
    return docs.drop("good", "rude"), docs.selectExpr("doc_id", "cast(good as int) quality", "cast(rude as int) toxic")


def test_quality_on_unseen_texts(reviewed):
    docs, labels = reviewed
    weights = quality_classifier.fit(docs, labels.where("doc_id < 160"))
    scored = quality_classifier.score(docs, weights).where("doc_id >= 160").join(labels, "doc_id").collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in scored]) > 0.95


def test_disguised_words_are_restored(reviewed):
    docs, labels = reviewed
    model = toxicity.character_model(docs)
    evidence, base = toxicity.word_evidence(docs, labels, model)
    assert set(evidence) == {"blorgface"}
    # Disguises of the insult, made up for the test.
    texts = ["you Blorgface!", "you bl0rgf4ce", "b l o r g f a c e", "b.l.o.r.g.f.a.c.e", "blorgfaaaace",
             "bloorgface", "bblloorrggffaaccee!", f"bl{'o' * 60}rgface", f"bl0rgf{'a' * 60}ce",
             "you b l o r g f a c e.", "“b l o r g f a c e”, they said", "b  l  o  r  g  f  a  c  e", "b\tl o r\ng f a c e", "a b c  b l o r g f a c e",
             *(form.format(word) for word in ("b.l.o.r.g.f.a.c.e", "b l o r g f a c e", "bl0rgf4ce", "blorgfaaaace") for form in ("{}.", "{}, you", '"{}"', "({})!")),
             "you are kind", "", None]
    rows = docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r.score for r in toxicity.score(rows, model, evidence, base).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [True] * 30 + [False] * 3


def plain_measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated)


@pytest.mark.parametrize("text", ["", "a", "a b c", "a b c a b c", "x x x x", "one\ntwo\n\n \none\none", "a#$ b|| c d\n", "a b c d a b c e b c e"])
def test_measures(text):
    assert quality_rules.measure(text)[:5] == plain_measure(text)


def test_rules_follow_the_source(spark):
    """One source writes prices all the time; there a sign is no defect."""
    rows = [(i, prose(i, 100), "en", "news") for i in range(300)]
    rows += [(1000 + i, " ".join(f"{w}$" for w in prose(i, 100).split()), "en", "prices") for i in range(300)]
    rows += [(5000, rows[300][1], "en", "news"), (5001, prose(1, 30), "en", "news"), (5002, prose(2, 100), None, None)]
    kept = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept.pop(5000) == (False, False) and kept.pop(5001) == (True, False)
    assert set(kept.values()) == {(False, True)}


def test_limits_of_a_group_change_gradually_with_its_size(spark):
    """No size at which a source's limits suddenly become its own."""
    rows = [(i, prose(i, 100), "en", "news") for i in range(300)] + [(1000 + i, " ".join(f"{w}$" for w in prose(i, 100).split()), "en", "prices") for i in range(60)]
    measures = quality_rules.with_shares(quality_rules.measured(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))).cache()
    limit = [quality_rules.adaptive_limits(measures.where(f"doc_id < {1000 + n}")).where("source = 'prices'").first().symbol_share_limit for n in (5, 20, 40, 60)]
    assert limit == sorted(limit) and limit[0] < 0.1 < limit[-1]


PATTERNS = [re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")]


def plain_spans(text):
    digits = lambda m: re.sub(r"\D", "", m[0])
    checks = [lambda m: True, lambda m: all(int(p) <= 255 for p in m[0].split(".")),
              lambda m: 14 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m)), lambda m: 10 <= len(digits(m)) <= 15]
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in p.finditer(text) if checks[k](m))


def test_pattern_spans_match_the_plain_patterns():
    r = random.Random(3)
    # Card and phone numbers made up for the test.
    pieces = ["a", "@", ".", "b-", "1", "12", "256", "4539148803436467", " ", "-", "+", "(", "@c.d", "é", "+1 555 123 4567", "00000255"]
    for _ in range(20_000):
        text = "".join(r.choice(pieces) for _ in range(r.randint(1, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_luhn():
    assert personal_data.luhn("4539148803436467") and not personal_data.luhn("4539148803436468")


def test_a_name_that_gives_an_address_away(spark):
    """People and addresses made up for the test."""
    rows = [(i, f"{prose(i, 30)} Zebulon wrote from zeb@mail.example {prose(50 + i, 30)}") for i in range(5)]
    rows += [(10, "Later Zebulon went home"), (11, "the card 4539148803436467"), (12, None), (13, "nothing here")]
    rows += [(20 + i, f"copied text with Quentin and q@mail.example in it") for i in range(9)]
    # The nearest word counts however far away it stands.
    rows += [(30 + i, f"{prose(i + 70, 20)} Melchior {'-' * 900} mel@mail.example") for i in range(4)] + [(40, "Melchior again")]
    found = {r.doc_id: r for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[10].text == "Later <NAME> went home" and found[10].spans == "term:6:13"
    assert found[11].text == "the card <CARD>" and found[11].spans == "card:9:25"
    assert found[40].text == "<NAME> again"
    assert found[12].text is None and found[13].text == "nothing here" and found[13].spans == ""
    assert found[20].text == "copied text with Quentin and <EMAIL> in it"
    assert "Zebulon" not in found[0].text and "<EMAIL>" in found[0].text and found[0].n_email == 1
