"""Periodic runs against a brute-force search over every period."""

import hashlib

import numpy as np
import pytest

from tidemark.llm import periodic_runs

LONG = "again " * 60_000


def brute_runs(words, min_length, min_periods):
    found = []
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            stretch = words[start:i + q]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, q))
            if not smaller and len(stretch) >= max(min_length, min_periods * q):
                found.append((start, len(stretch), q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def brute_collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def sample_texts(seed):
    """Random words over few letters, many of them looping from some word on."""
    rng = np.random.default_rng(seed)
    texts = []
    for _ in range(120):
        words = rng.choice(list("abc")[:rng.integers(1, 4)], rng.integers(1, 90)).tolist()
        for _ in range(rng.integers(0, 3)):
            at, q = rng.integers(0, len(words)), rng.integers(1, 12)
            words[at:at] = (words[at:at + q] * 9)[:rng.integers(1, 60)]
        texts.append(words)
    return texts


@pytest.mark.parametrize("min_length, min_periods", [(24, 3), (4, 2), (1, 3), (9, 4)])
def test_runs_match_brute_force(min_length, min_periods):
    texts = sample_texts(min_length)
    got = periodic_runs.find_runs([[w.encode() for w in words] for words in texts], min_length, min_periods)
    assert got == [brute_runs(words, min_length, min_periods) for words in texts]
    assert sum(map(len, got)) > 50


def test_report_digests_and_odd_rows(spark):
    texts = [None, "", " \n\t", "one", LONG, "x  y\n" * 12 + "é", "A b c d e f g h i j k l m " * 3, *map(" ".join, sample_texts(5)[:20])]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (4, LONG, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = periodic_runs.run_report(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]]
        words = (text or "").split()
        runs = [(0, 60_000, 1)] if text == LONG else brute_runs(words, 24, 3)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(brute_collapsed(words, runs).encode()).hexdigest()
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_text_that_is_not_utf8_keeps_its_bytes(spark):
    # Deliberately corrupted text, made up for the test: 0xFF and a lone surrogate are in no valid UTF-8.
    raw = b"\xff a \xed\xa0\x80 " * 10
    docs = spark.createDataFrame([(1, bytearray(raw))], "doc_id bigint, raw binary").selectExpr("doc_id", "cast(raw as string) text")
    row = periodic_runs.run_report(docs).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (1, 0, 30, 3)
    assert row["collapsed_sha256"] == hashlib.sha256(b"\xff a \xed\xa0\x80").hexdigest()
