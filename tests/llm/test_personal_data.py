"""Personal data: patterns, the random field against all labellings, held-out examples. All data is made up."""

from __future__ import annotations

import itertools
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import personal_data as pd_


def plain_patterns(text):
    """The patterns as they read, tried at every character."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and pd_._luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (rule, right) in rules.items() for m in re.finditer(rule, text) if right(m[0])]


CARD = "4111 1111 1111 1111"
PIECES = ["a", "@", ".", "-", " ", "_x@y.com", "b.co", "1", "25", "256.1", "+", "+49 170 1234567", CARD, "4111111111111111", "(", ")", "é", "٣", "0001"]


@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_patterns_match_their_plain_form(text):
    assert [tuple(span)[:3] for span in pd_.pattern_spans(text)] == plain_patterns(text)


def test_best_labels_and_sums_match_all_labellings():
    draw = np.random.default_rng(3)
    for _ in range(30):
        n, spans = 5, [(i, j) for i in range(5) for j in range(i + 1, 6) if draw.random() < 0.4]
        scores = draw.normal(0, 2, (len(spans), 2))
        totals = {}
        for size in range(len(spans) + 1):
            for chosen in itertools.combinations(range(len(spans)), size):
                ends = sorted(spans[k] for k in chosen)
                if all(a[1] <= b[0] for a, b in itertools.pairwise(ends)):
                    for kinds in itertools.product(range(2), repeat=size):
                        labels = tuple(zip(chosen, kinds, strict=True))
                        totals[labels] = sum(scores[k][kind] for k, kind in labels)
        best = pd_.best_labels(n, spans, scores)
        assert np.isclose(sum(scores[k][kind] for k, kind in best), max(totals.values()))
        assert np.isclose(pd_._log_sums(n, spans, scores)[-1], np.logaddexp.reduce(list(totals.values())))


def test_held_out_examples():
    weights, right, wrong = pd_.trained_weights(), 0, 0
    examples = pd_.made_up_examples(600, seed=99)
    for text, label in examples:
        found = [(s.start, s.end, s.kind) for s in pd_.field_spans(text, weights)]
        right += found == ([label] if label else [])
        wrong += bool(found) and not label
    assert right / len(examples) > 0.93 and wrong / len(examples) < 0.03


def test_spaced_addresses_are_found_whole():
    weights = pd_.trained_weights()
    addresses = [
        "john.doe @ mail.example.com",
        "christopher.robin-smith_jones @ mail.example.com",
        "jane.q.doe@ students.informatics.some-university.example.ac.uk",
        "jane.doe @mail7.example.org",
        "jane @ mail . example . com",
        "jane@mail . example . com",
    ]
    for address in addresses:
        for before, after in (("", ""), ("write to ", " today"), ("", ". Then wait"), ("(", "), 12 times")):
            assert pd_.masked(before + address + after, weights) == f"{before}[EMAIL]{after}"


def test_values_of_secret_words_are_masked_whole():
    weights = pd_.trained_weights()
    # All passwords and keys here are made up for the test.
    for text, masked in {
        "password=Summer2024! and more": "password=[SECRET] and more",
        "password: correct-horse-battery": "password: [SECRET]",
        "pwd: 7, then": "pwd: [SECRET], then",
        "api_key=AbC+/12==; next": "api_key=[SECRET]; next",
        '{"password": "a b c!", "token":12345678,"user":"x"}': '{"password": "[SECRET]", "token":[SECRET],"user":"x"}',
        "password: p4ss@word.com!x it is": "password: [SECRET] it is",
        "passwd=" + "a!b@c#d$" * 9: "passwd=[SECRET]",
        "the key is to wait for the token": "the key is to wait for the token",
        "sorted(rows, key=lambda row: row[1])": "sorted(rows, key=lambda row: row[1])",
    }.items():
        assert pd_.masked(text, weights) == masked


def test_short_spaced_addresses_are_found():
    assert pd_.masked("ping 8 . 8 . 8 . 8 now", pd_.trained_weights()) == "ping [IP] now"


def test_columns(spark):
    texts = [None, "", "mail a.b@mail.example.com, tel. (555) 123-4567!", f"é {CARD} and password=36fdea71d793cf922e", "x " * 40_000 + "1.2.3.4"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, kind int").repartition(2)
    rows = {r.kind: r for r in df.select("kind", pd_.personal_data("text").alias("spans"), pd_.without_personal_data("text").alias("masked")).collect()}
    assert [rows[i].spans for i in (0, 1)] == [[], []] and [rows[i].masked for i in (0, 1)] == [None, ""]
    assert rows[2].masked == "mail [EMAIL], tel. [PHONE]!"
    assert rows[3].masked == "é [CARD] and password=[SECRET]"
    assert [tuple(s) for s in rows[3].spans] == [("card", 2, 21, True), ("secret", 35, 53, False)]
    assert rows[4].masked == "x " * 40_000 + "[IP]"
    assert df.where("false").select(pd_.personal_data("text")).collect() == []


def test_very_long_words_are_searched_whole():
    """Words of up to a million characters, made up, with and without something to find at their end."""
    weights = pd_.trained_weights()
    long = "ab+/" * 50_000
    assert pd_.all_spans(long + "12", weights) == pd_.all_spans("é" * 1_000_000 + "1", weights) == []
    found = pd_.all_spans(f"{'a.' * 400}b@example.com {long}1 password=Summer2024!", weights)
    assert [(span.kind, span.end - span.start) for span in found] == [("email", 813), ("secret", 11)]
