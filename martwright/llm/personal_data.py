"""Personal data in texts: fixed patterns, and a semi-Markov random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. The random field scores spans of up to ``MAX_TOKENS`` tokens, and whole
addresses and secrets of any length, by what they look like and what stands before them, and picks the best set of
spans and kinds together by dynamic programming. It finds numbers written in
other ways, and secrets such as passwords and access tokens: long mixes of
letters and digits, and whatever is given as the value of a secret word. Such
a value ends with its quotation marks, or else at white space. Spans that a
pattern found always stay; the field adds spans that touch none of them, and
secrets that hold more than what a pattern found in them.
"""

from __future__ import annotations

import itertools
import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: All kinds, in the order in which spans are returned; patterns exist for the first four.
KINDS = ("email", "ip", "card", "phone", "secret")
MAX_TOKENS = 12


class Span(NamedTuple):
    """A piece of personal data: characters from ``start`` to before ``end``."""

    kind: str
    start: int
    end: int
    by_pattern: bool


# Fixed patterns

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @, searched from the @ so that long texts without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost first and without overlap within a kind."""
    found = [Span("email", *span, True) for span in _emails(text)]
    if not re.search("[0-9]", text):
        return found
    found += [Span("ip", *m.span(), True) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    found += [Span("card", *m.span(), True) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [Span("phone", *m.span(), True) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


# Semi-Markov conditional random field

_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_EVIDENCE = re.compile(r"[0-9@]\S*")
#: A domain with white space around all of its dots or around none, so that the next sentence is not taken for a part of it.
_SPACED_DOMAIN = r"\s?(?:[\w-]+(?:\.[\w-]+)+|[\w-]+(?:\s\.\s?[\w-]+)+)"
_AFTER_AT = re.compile(_SPACED_DOMAIN)
_ADDRESS = re.compile(r"(?<![\w.%+-])[\w.%+-]++\s?@" + _SPACED_DOMAIN)
#: Digits and what may stand between them.
_NUMBERS = re.compile(r"[0-9\s().+/-]*")
_SPACED_IP = re.compile(r"[0-9]{1,3}(\s?\.\s?[0-9]{1,3}){3}")
#: One of these is in every secret word; looking for them first spares most texts the slower search.
_SECRET_HINTS = ("pass", "pwd", "secret", "token", "key")
#: A secret word, what links it to its value, and the value; without quotation marks it ends at a comma or bracket after a quoted key.
_SECRET = re.compile(
    r"(?:(?P<password>password|passwd|pass.?phrase|passcode|pwd|secret)|token|(?:(?<![^\W_])|api|access|private|secret)key)s?"
    r"""(?:(?P<key>["'](?=\s?:))?["'\])]{0,2}\s{0,3}(?P<given>[:=]=?>?|->|>)[\s*`]{0,4}|["'\])]{0,2}\s{1,3}(?:(?:is|was)\s{1,3})?`?)"""
    r"""(?=(?P<quote>["'])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])+)(?P=quote)|["'(]?(?P<plain>(?(key)[^\s"',}\]]+|[^\s"'(，。、；：！？（）「」][^\s，。、；：！？（）「」]*)))""",
    re.IGNORECASE,
)
_CODE = re.compile(r"[A-Za-z_][\w.]*[(\[{]")
_PHONE_CUE = re.compile(r"(phone|tel|mobile|call|fax)\W{0,4}$", re.IGNORECASE)
_CARD_CUE = re.compile(r"(card|visa|mastercard)\W{0,4}$", re.IGNORECASE)
#: Properties of a span that could be personal data; a span with none of the first eight is never considered.
FEATURES = (
    "address with @",
    "four small numbers",
    "13 to 19 digits with a valid check digit",
    "plus and 8 to 15 digits",
    "grouped 8 to 15 digits",
    "plain 8 to 15 digits",
    "long mix of letters and digits",
    "value of a secret word",
    "value of a password word",
    "value after a colon or the like",
    "value of six characters or more with digits or signs",
    "value that reads as code",
    "phone word before",
    "card word before",
    "goes on outside",
    "ends in punctuation",
    "spaces inside",
    "any",
)


class _Value(NamedTuple):
    """What a secret word is followed by, up to ``end``."""

    end: int
    of_password: bool
    given: bool


def _secret_values(text: str) -> dict[int, _Value]:
    """The values of all secret words by where they start, without quotation marks and the punctuation after them."""
    values = {}
    lowered = text.lower()
    if any(word in lowered for word in _SECRET_HINTS):
        for found in _SECRET.finditer(text):
            group = "quoted" if found["quoted"] else "plain"
            start, value = found.start(group), found[group]
            value = value.rstrip() if found["quoted"] else value.rstrip(".,;:)]}>\"'`")
            if value and not value[0].isspace():
                values[start] = _Value(start + len(value), bool(found["password"]), bool(found["given"]))
    return values


def span_features(text: str, start: int, end: int, address: bool = False, value: _Value | None = None) -> np.ndarray | None:
    """The properties of a span, or None if nothing about it looks like personal data.

    ``address`` marks a whole address with @, and ``value`` is given if the span is the whole value of a secret word.
    """
    span, before = text[start:end], text[max(0, start - 20) : start]
    digits = _digits(span)
    only_numbers = bool(_NUMBERS.fullmatch(span))
    parts = re.findall("[0-9]+", span)
    shapes = (
        address,
        bool(_SPACED_IP.fullmatch(span)) and all(int(part) < 256 for part in parts),
        only_numbers and 13 <= len(digits) <= 19 and _luhn(digits),
        only_numbers and span[0] == "+" and 8 <= len(digits) <= 15,
        only_numbers and span[0] != "+" and len(parts) > 1 and 8 <= len(digits) <= 15,
        len(parts) == 1 and parts[0] == span and 8 <= len(span) <= 15,
        len(span) >= 12 and span.isalnum() and bool(digits) and not span.isdigit(),
        value is not None,
    )
    if not any(shapes):
        return None
    outside = before[-1:].isalnum() or text[end : end + 1].isalnum() or bool(re.match(r"[.@-]\w", text[end : end + 2]))
    context = (
        value is not None and value.of_password,
        value is not None and value.given,
        value is not None and len(span) >= 6 and bool(re.search(r"[0-9]|[^\w\s.-]", span)),
        value is not None and bool(_CODE.match(span)),
        bool(_PHONE_CUE.search(before)),
        bool(_CARD_CUE.search(before)),
        outside,
        not span[-1].isalnum(),
        " " in span,
        True,
    )
    return np.array(shapes + context, float)


class _Candidates(NamedTuple):
    """Spans of a stretch of text that may be personal data, as token numbers, with their features."""

    tokens: list[tuple[int, int]]
    spans: list[tuple[int, int]]
    features: np.ndarray


def _candidates(text: str, start: int, end: int, values: dict[int, _Value]) -> _Candidates:
    tokens = [token.span() for token in _TOKEN.finditer(text, start, end)]
    addresses = dict(address.span() for address in _ADDRESS.finditer(text, start, end))
    ends = {token[1]: j for j, token in enumerate(tokens, 1)} if addresses or values else {}
    # Apart from addresses and values, a span is one long token or numbers throughout.
    numbers = [0] * (len(tokens) + 1)
    for i in range(len(tokens) - 1, -1, -1):
        if _NUMBERS.fullmatch(text, *tokens[i]):
            numbers[i] = min(numbers[i + 1] + 1, MAX_TOKENS)
    spans, features = [], []
    for i, (first, last) in enumerate(tokens):
        value = values.get(first)
        address_end, value_end = ends.get(addresses.get(first)), ends.get(value.end) if value else None
        for j in sorted({*range(i + 1, i + (numbers[i] or last - first >= 12) + 1), address_end, value_end} - {None}):
            found = span_features(text, first, tokens[j - 1][1], j == address_end, value if j == value_end else None)
            if found is not None:
                spans.append((i, j))
                features.append(found)
    return _Candidates(tokens, spans, np.array(features).reshape(-1, len(FEATURES)))


def _log_sums(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """For each number of tokens from the front, the log of the summed weights of all ways to label them."""
    sums = np.zeros(n + 1)
    ending: dict[int, list[int]] = {}
    for k, (_, j) in enumerate(spans):
        ending.setdefault(j, []).append(k)
    for j in range(1, n + 1):
        sums[j] = np.logaddexp.reduce([sums[j - 1], *(sums[spans[k][0]] + s for k in ending.get(j, ()) for s in scores[k])])
    return sums


def best_labels(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int]]:
    """The spans and kinds, as indices, with the highest total score; all other tokens are outside and score 0."""
    best, step = np.zeros(n + 1), [None] * (n + 1)
    order = sorted(range(len(spans)), key=lambda k: spans[k][1])
    at = 0
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        while at < len(order) and spans[order[at]][1] == j:
            k, kind = order[at], int(np.argmax(scores[order[at]]))
            if (total := best[spans[k][0]] + scores[k][kind]) > best[j]:
                best[j], step[j] = total, (k, kind)
            at += 1
    chosen, j = [], n
    while j:
        if step[j]:
            chosen.append(step[j])
        j = spans[step[j][0]][0] if step[j] else j - 1
    return chosen[::-1]


def made_up_examples(n: int, seed: int = 0) -> list[tuple[str, tuple[int, int, str] | None]]:
    """Invented sentences with one piece of personal data (start, end, kind), or with something that only looks like it."""
    draw = random.Random(seed)
    number = lambda form: "".join(draw.choice(string.digits) if c == "#" else c for c in form)
    word = lambda: "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9)))

    def card() -> str:
        digits = number("4" + "#" * 14)
        digits += next(d for d in string.digits if _luhn(digits + d))
        return draw.choice(["", " ", "-", " / "]).join(digits[i : i + 4] for i in range(0, 16, 4))

    def secret() -> tuple[str, str]:
        password = draw.choice(["password", "Password", "passwd", "db_pwd", "passphrase", "secret"])
        key = draw.choice(["token", "api key", "API_KEY", "access_token", "secretKey"])
        given = draw.choice(["=", ": ", " = ", "=\"", ": '", "\": \""])
        mixed = draw.choice([
            "".join(draw.choices("0123456789abcdef", k=draw.randint(14, 40))) + "a7",
            "".join(draw.choices(string.ascii_letters + string.digits + "+/_-", k=draw.randint(8, 40))) + "4=",
            f"{word().title()}{number('####')}{draw.choice('!?$%#')}",
            f"{word()}{draw.choice('$&!#@')}{word()}{number('##')}",
            f"{draw.choice(['sk', 'pk'])}-{word()}-{number('########')}",
        ])
        plain = draw.choice([word(), f"{word()}-{word()}-{word()}", number("####")])
        return draw.choice([(password + given, mixed), (key + given, mixed), (password + given, plain), (password + draw.choice([" ", " is "]), mixed)])

    makers = {
        "email": lambda: ("", f"{word()}.{word()}{draw.choice(['@', ' @ '])}{word()}.{draw.choice(['com', 'example.org'])}"),
        "ip": lambda: ("", draw.choice([".", ".", " . "]).join(str(draw.randrange(256)) for _ in range(4))),
        "card": lambda: (draw.choice(["", "card ", "Visa: "]), card()),
        "phone": lambda: (draw.choice(["", "tel. ", "phone: "]), number(draw.choice(["+## ### ######", "+1 (###) ###-####", "+##########"]))),
        "phone by its word": lambda: (draw.choice(["tel. ", "phone: ", "call "]), number(draw.choice(["(###) ###-####", "### ### ####", "0##########"]))),
        "secret": secret,
    }
    others = ("##########", "####-##-## ##:##", "#### #### ##", "###.#", "order ############", "#,###,###", "## ## ####", "10.##.##", "x########y######")
    harmless = ("key {}", "token {}", "secret {}", "password {}", "password is {}", "key: {}", "token = {}", "key={}({})", "token = {}.{}(#)")
    examples = []
    for i in range(n):
        before, after = " ".join(word() for _ in range(3)) + " ", draw.choice([" ", ", ", ". "]) + word()
        if i % 3 == 0:
            looks = draw.choice(harmless).replace("{}", "%s") if i % 2 else draw.choice(others)
            examples.append((before + number(looks % tuple(word() for _ in range(looks.count("%s")))) + after, None))
            continue
        kind = draw.choice(list(makers))
        cue, value = makers[kind]()
        start = len(before + cue)
        closing = cue[-1] if cue[-1:] in ("'", '"') else ""
        examples.append((before + cue + value + closing + after, (start, start + len(value), kind.split()[0])))
    return examples


@lru_cache(maxsize=1)
def trained_weights(examples: int = 400, steps: int = 150, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray:
    """Weights of every kind and feature that make the labels of the made-up examples likeliest."""
    weights = np.zeros((len(KINDS), len(FEATURES)))
    weights[:, -1] = -1
    data = []
    for text, label in made_up_examples(examples):
        found = _candidates(text, 0, len(text), _secret_values(text))
        if found.spans:
            where = [(found.tokens[i][0], found.tokens[j - 1][1]) for i, j in found.spans]
            data.append((found, (where.index(label[:2]), KINDS.index(label[2])) if label and label[:2] in where else None))
    squares = np.full_like(weights, 1e-8)
    for _ in range(steps):
        slope = -decay * len(data) * weights
        for found, label in data:
            n, scores = len(found.tokens), found.features @ weights.T
            front = _log_sums(n, found.spans, scores)
            back = _log_sums(n, [(n - j, n - i) for i, j in found.spans], scores)
            outside = np.array([front[i] + back[n - j] for i, j in found.spans]) - front[-1]
            slope -= np.exp(scores + outside[:, None]).T @ found.features
            if label:
                slope[label[1]] += found.features[label[0]]
        squares += slope**2
        weights = weights + rate * slope / np.sqrt(squares)
    return weights


def _evident_stretches(text: str) -> Iterator[tuple[int, int]]:
    """Neighbouring words with digits or @ that together could be personal data, with a word on either side."""
    start = end = -1
    for found in itertools.chain(_EVIDENCE.finditer(text), [None]):
        if found and start >= 0 and not text[end : found.start()].strip(" ()+-/.\t"):
            end = found.end()
            continue
        if start >= 0:
            stretch = text[start:end]
            if "@" in stretch or len(_digits(stretch)) >= 7 or re.search(r"[^\W_]{12}", stretch) or _SPACED_IP.search(stretch):
                yield start, end
        if found:
            start, end = found.span()
            while start and not text[start - 1].isspace():
                start -= 1


def _stretches(text: str, values: dict[int, _Value]) -> Iterator[tuple[int, int]]:
    """The stretches with digits or @ and the values of secret words, those that overlap as one."""
    start = end = -1
    for first, last in sorted([*_evident_stretches(text), *((first, value.end) for first, value in values.items())]):
        if first >= end:
            if end >= 0:
                yield start, end
            start = first
        end = max(end, last)
    if end >= 0:
        yield start, end


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The spans that the random field finds."""
    spans, done, values = [], 0, _secret_values(text)
    for start, end in _stretches(text, values):
        lo = max(done, start - 12)
        at = text.rfind("@", start, end)
        while lo > done and (text[lo - 1].isalnum() or at >= 0 and text[lo - 1] in _LOCAL):
            lo -= 1
        domain = _AFTER_AT.match(text, at + 1) if at >= 0 else None
        hi = max(end, domain.end()) if domain else end
        found = _candidates(text, lo, hi, values)
        if found.spans:
            for k, kind in best_labels(len(found.tokens), found.spans, found.features @ weights.T):
                i, j = found.spans[k]
                spans.append(Span(KINDS[kind], found.tokens[i][0], found.tokens[j - 1][1], False))
        done = max(done, hi)
    return spans


def all_spans(text: str | None, weights: np.ndarray) -> list[Span]:
    """Spans of the patterns and, where these found nothing or a part of a secret, of the random field, by kind and start."""
    if not text:
        return []
    fixed = pattern_spans(text)
    added = []
    for s in field_spans(text, weights):
        touched = [(span.start, span.end) for span in fixed if span.start < s.end and s.start < span.end]
        if not touched or s.kind == "secret" and (s.start, s.end) not in touched and all(s.start <= a and b <= s.end for a, b in touched):
            added.append(s)
    return sorted(fixed + added, key=lambda span: (KINDS.index(span.kind), span.start))


def masked(text: str | None, weights: np.ndarray) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for span in sorted(all_spans(text, weights), key=lambda span: (span.start, -span.end)):
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]]) if parts else text


_SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"


def personal_data(text: Column | str) -> Column:
    """All spans of personal data in a text column, by kind and start; NULL and empty texts have none."""
    weights = trained_weights()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[span._asdict() for span in all_spans(text.as_py(), weights)] for text in texts], kind)

    return F.arrow_udf(found, _SPANS)(text)


def without_personal_data(text: Column | str) -> Column:
    """A text column with its personal data replaced by ``[EMAIL]``, ``[PHONE]`` and so on; NULL stays NULL."""
    weights = trained_weights()
    return F.arrow_udf(lambda texts: pa.array([masked(text.as_py(), weights) for text in texts], pa.string()), "string")(text)
