"""Token alignment against a byte-by-byte version that uses the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import token_alignment

TEXTS = [None, "", " ", "The cat sat on the mat.", "the cat, the cat!", "Überraschung für Élodie: 12.345 Schilder 🦊🦊", "▁marked",
         "</s><|endoftext|> <unk>", "tab\t\ttab\n\n\nnew   lines  \r\n", "\x00\x07 odd", "naïve café, é", "x" * 5000,
         "internationalization unbelievably hyperparameterized " * 400, "The cat sat on the mat."]


def brute_tokens(text):
    """(id, bytes) in both vocabularies, or nothing where a tokenizer changes the text."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    if not text:
        return [], []
    spelled = f" {text}"
    first = one.encode(spelled, add_special_tokens=False)
    # A character of several bytes can be divided among tokens, so each token's bytes come from its written form.
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(first.ids, first.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode())
         for i in two.encode(text) for p in [two.id_to_piece(i)]]
    whole = spelled.encode()
    return (a, b) if b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole else ([], [])


def brute_rows(texts):
    rows, docs = [], Counter()
    for text in texts:
        a, b = brute_tokens(text)
        owners = [[n for n, (_, spelled) in enumerate(side) for _ in spelled] for side in (a, b)]
        linked = sorted(set(zip(*owners)))
        ends = [{sum(len(s) for _, s in side[:n + 1]) for n in range(len(side))} for side in (a, b)] if len(a) < 500 else None
        rows.append((a, b, linked, ends))
        docs.update({(a[i][0], b[j][0]) for i, j in linked})
    highest = defaultdict(int)
    for (i, _), n in docs.items():
        highest[i] = max(highest[i], n)
    for a, b, linked, ends in rows:
        counts = [(a[i][0], docs[a[i][0], b[j][0]]) for i, j in linked]
        groups = None
        if ends is not None:
            at, parts = [0, 0], []
            for cut in sorted(ends[0] & ends[1]):
                part = []
                for k, side in enumerate((a, b)):
                    start, size = at[k], 0
                    while sum(len(s) for _, s in side[:at[k]]) < cut:
                        at[k] += 1
                    part.append(",".join(str(i) for i, _ in side[start:at[k]]))
                parts.append("|".join(part))
            groups = ";".join(parts)
        yield len(a), len(b), len(linked), sum(n == highest[i] for i, n in counts), sum(n for _, n in counts), groups


@pytest.mark.parametrize("block_pairs", [8_000_000, 40])
def test_alignment_matches_bytes(spark, block_pairs):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_best string")
    got = {r["id"]: r for r in token_alignment.align(docs, block_pairs=block_pairs).collect()}
    for i, (n_first, n_second, n_links, n_best, count_sum, groups) in enumerate(brute_rows(TEXTS)):
        row = got[i]
        assert (row["n_first"], row["n_second"], row["n_links"], row["n_best"], row["count_sum"]) == (
            n_first, n_second, n_links, n_best, count_sum)
        if groups is not None:
            assert row["groups"] == groups and row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        else:
            assert row["n_groups"] == row["groups"].count(";") + 1
    assert got[6]["n_first"] == 0 and got[7]["n_first"] > 0
    assert token_alignment.align(docs.limit(0)).count() == 0


def test_report_digests(spark, tmp_path):
    docs = spark.createDataFrame([(1, "The cat sat."), (1, "The cat sat."), (None, None)], "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    groups = token_alignment.align(docs).filter(F.col("id") == 1).first()["groups"]
    got = token_alignment.alignment_report(spark, str(tmp_path)).collect()
    assert sorted(r["groups_sha256"] for r in got) == sorted(["", *[hashlib.sha256(groups.encode()).hexdigest()] * 2])
