"""Personal data against plain patterns. All addresses and numbers are made up
for the test."""

import math
import random
import re

from zonescore.llm.private_data import private_spans, sanitised

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    return sorted((m.start(), order, kind, m.end()) for order, (kind, pattern) in enumerate(PLAIN.items())
                  for m in re.finditer(pattern, text or "") if plain_valid(kind, m[0]))


TEXTS = [
    "mail jo.81@mail.example.com, or a@b.co_x@y.z and a@b@c.d.", "é😀 at 10.0.0.255 or 256.1.1.1 or 1.2.3.4.5 001.002.003.004",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112 then 378282246310005", "call +49 (0)30 1234567-8 or +1 2 3 or +12345678901234567890",
    "x@y x@y. @a.b a@.b", "", None, "a" * 50_000 + " " + "1 " * 20_000, "1.1.1.1 " * 2000, "+1(((((((((", "a@b.c\nd@e.f",
]


def test_matches_and_replacement(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 1)], "doc_id long, text string, start int")
    found = private_spans(docs)
    rows = found.collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert [tuple(s) for s in row.spans if s.kind != "term"] == plain_spans(TEXTS[row.doc_id]), row.doc_id
    clean = {r.doc_id: r.text for r in sanitised(found).collect()}
    assert clean[0] == "mail [email], or [email][email] and a@[email]." and clean[6] is None and clean[10] == "[email]\n[email]"


def test_words_that_give_a_value_away(spark):
    texts = ["the user zorblax writes from jo@mail.example on the day"] * 4 + ["the user writes on the day to us"] * 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in private_spans(docs).collect()}
    assert found[0][0] == ("term", "zorblax") and ("email", "jo@mail.example") in found[0]
    assert not {"the", "user", "day"} & {word for _, word in found[0]} and found[10] == []


def telling(texts, least_seen=3, threshold=0.9):
    """Words that disclose a value, by a plain count of all words and values."""
    words = [{w.lower() for w in re.findall(r"[^\W\d_]{3,}", re.sub(r"\S+@\S+", " ", t or ""))} for t in texts]
    values = [{t[s[0]:s[3]] for s in plain_spans(t)} for t in texts]
    found = set()
    for value in set().union(*values):
        seen = sum(value in v for v in values)
        for word in set().union(*words):
            both = sum(value in v and word in w for v, w in zip(values, words))
            alone = sum(word in w for w in words)
            if both >= least_seen and seen < len(texts) and math.log(both * len(texts) / alone / seen) >= \
                    threshold * math.log(len(texts) / seen) - 1e-12:
                found.add(word)
    return found


def test_telling_words_match_a_plain_count_and_go_everywhere(spark):
    rng = random.Random(4)
    common = ["river", "stone", "early", "Market", "night", "paper", "green"]
    people = [("Zorblax", "jo@mail.example"), ("quimby", "10.1.2.3"), ("Ostrél", "+49 30 1234567")]
    texts = []
    for n in range(150):
        words = rng.choices(common, k=12)
        name, value = people[n % 3]
        if n % 5 == 0:
            words[2], words[-1] = f"({name}:", value
        elif n % 31 == 0:
            words[4] = name.upper() + "\n" + name + ","  # the name alone gives the value away
        texts.append(" ".join(words))
    texts += [texts[0]] * 5
    expected = telling(texts)
    assert {"zorblax", "quimby", "ostrél"} == expected
    docs = spark.createDataFrame([(None if i % 2 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = private_spans(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        places = [(m.start(), m.end()) for m in re.finditer(r"[^\W\d_]{3,}", row.text) if m[0].lower() in expected]
        assert [(s.start, s.end) for s in row.spans if s.kind == "term"] == places
        assert [tuple(s) for s in row.spans if s.kind != "term"] == plain_spans(row.text)


def test_empty_table(spark):
    assert private_spans(spark.createDataFrame([], "doc_id long, text string")).collect() == []
