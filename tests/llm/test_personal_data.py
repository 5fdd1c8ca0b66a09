"""Personal data by pattern against plain regular expressions, and the tagger on spellings it has not seen. All data is made up."""

import hashlib
import re

import numpy as np
import pytest

from tidemark.llm import personal_data
from tidemark.llm.span_tagger import Tagger

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def check_digit(digits):
    return next(d for d in "0123456789" if plain_luhn(digits + d))


def plain_luhn(digits):
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = "".join(re.findall("[0-9]", m[0]))
            good = {"email": True, "ip": kind != "ip" or max(map(int, m[0].split("."))) <= 255,
                    "card": 13 <= len(digits) <= 19 and plain_luhn(digits or "1"), "phone": 9 <= len(digits) <= 15}[kind]
            found += [(kind, *m.span())] * good
    return found


def test_patterns_match_plain_expressions():
    rng = np.random.default_rng(1)
    parts = ["a", "b.c", "@", "@d.e", ".", "-", "+", "%", " ", "é", "1", "25", "256", "1.2.3.4", "4111 1111 1111 1111", "(", ")", "+49 30 1234",
             "\n", "_x", "0000000000000", "@@", "+1-2"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 14))) for _ in range(20_000)]
    for text in texts:
        assert [(personal_data.KINDS[k], a, b) for k, a, b in personal_data.well_formed(text)] == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 1_000_000, "1" * 1_000_000, "@" * 1_000_000, "1.1.1-" * 200_000, "+1 " + " " * 1_000_000, "a@" * 300_000])
def test_long_unbroken_texts_are_read_once(text):
    assert personal_data.well_formed(text) == []


def test_tagger_slopes():
    tagger, rng = Tagger(3, 4), np.random.default_rng(0)
    tagger.weights = {name: value.astype(np.float64) for name, value in tagger.weights.items()}
    windows, truth = rng.integers(0, 130, (6, 5)).astype(np.uint8), rng.integers(0, 3, (6, 5))

    def loss():
        scores, _ = tagger.run(windows)
        move, total = tagger.weights["move"], scores[0].astype(float)
        for score in scores[1:]:
            total = np.logaddexp.reduce(total[:, :, None] + move, axis=1) + score
        own = np.take_along_axis(scores, truth[..., None], 2).sum() + move[truth[:-1], truth[1:]].sum()
        return (np.logaddexp.reduce(total, axis=1).sum() - own) / 5

    slopes = tagger.gradients(windows, truth)
    for name, weights in tagger.weights.items():
        at = (int(windows[2, 1]), 5) if name == "symbol" else (0,) * weights.ndim
        before, values = weights[at], []
        for step in (0.01, -0.01):
            weights[at] = before + step
            values.append(loss())
        weights[at] = before
        assert slopes[name][at] == pytest.approx((values[0] - values[1]) / 0.02, abs=1e-4)


def made_up(rng, words, disguise):
    """A sentence with one piece of made-up personal data, and that piece."""
    numbers = [str(n) for n in rng.integers(100, 255, 8)]
    at, dot = (" at ", " dot ") if disguise else ("@", ".")
    digits = "".join(numbers)[:15]
    card = digits + check_digit(digits)
    mark = "." if disguise else " "
    data = [f"{rng.choice(words)}.{rng.choice(words)}{at}{rng.choice(words)}{dot}org", ("[.]" if disguise else ".").join(numbers[:4]),
            mark.join(card[i:i + 4] for i in range(0, 16, 4)),
            f"({numbers[0]}) {numbers[1]}-{numbers[2]}7" if disguise else f"+1 ({numbers[0]}) {numbers[1]}-{numbers[2]}7"][rng.integers(4)]
    before, after = (" ".join(rng.choice(words, rng.integers(5, 60))) for _ in range(2))
    return f"{before} {data} {after}", data


def test_disguised_data_is_found_and_plain_text_left_alone(spark):
    rng = np.random.default_rng(3)
    words = [w for w in re.findall("[a-z]{3,}", """the quick brown fox jumps over lazy dogs while seven wizards quietly judge boxing matches and
        nobody explains why data about weather travels slowly across mountains during winter evenings at home""")]
    known = [made_up(rng, words, False)[0] for _ in range(300)]
    hidden = [made_up(rng, words, True) for _ in range(60)]
    plain = [" ".join(rng.choice(words, 200)) + " 12 of 345 in 2024." for _ in range(60)]
    texts = [None, "", *plain, *(t for t, _ in hidden), *known, "word " * 60_000 + known[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    got = {r["id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert not any(got[i] for i in range(62))
    found = sum(any(texts[i][s["start"]:s["end"]] == data for s in got[i]) for i, (_, data) in enumerate(hidden, 62))
    assert found >= 45
    for i in (*range(122, 422), 422):
        assert [(s["kind"], s["start"], s["end"]) for s in got[i] if s["by_pattern"]] == plain_spans(texts[i])


def test_report_digests(spark, tmp_path):
    texts = ["a.b@c.de and 1.2.3.4, 4111 1111 1111 1111 or +1 (017) 555-7713", None, "nothing"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(2, "nothing")], "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = personal_data.personal_data_report(spark, str(tmp_path)).collect()
    assert len(got) == 4
    for row in got:
        spans = plain_spans(texts[row["doc_id"]] or "")
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in spans) for k in PATTERNS]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
