"""Finds personal data in texts: well-formed addresses and numbers by pattern, disguised ones by a trained tagger.

The patterns label a bounded sample of the texts themselves. Each labelled span
is also shown in disguised spellings, such as ``name (at) host (dot) org``, and
a character-level tagger learns from both. It then reads every text in
overlapping windows. A character takes its label from the window in which it
lies deepest, so spans continue from one window to the next. What the tagger
adds must still hold the right digits or parts for its kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.span_tagger import PAD, Tagger, symbols
from tidemark.llm.storage import materialize, table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Other spellings of ``@`` and of dots, and what may stand between the digits of a disguised number.
AT, DOT = r"(?:@|\s?[\[(]at[\])]\s?|\sat\s)", r"(?:\.|\s?[\[(](?:dot|\.)[\])]\s?|\sdot\s)"
LOOSE = {"email": re.compile(rf"[\w.%+-]+{AT}[A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)+"),
         "ip": re.compile(rf"[0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}}"),
         "card": re.compile(r"[0-9](?:[\x20./_-]{0,3}[0-9])+"),
         "phone": re.compile(r"\+?\(?[0-9](?:[\x20()./-]{0,3}[0-9])+")}
#: Characters in a window, and by how many the next one overlaps it; windows read at a time; characters read at a time.
WINDOW, OVERLAP, BATCH, CHUNK = 192, 32, 1024, 1 << 20


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def holds(kind: str, found: str) -> bool:
    """Whether numbers of this kind have the right digits."""
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in re.findall("[0-9]+", found))
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, looked for from each ``@`` so that a long unbroken text is read once."""
    free = 0
    for host in HOST.finditer(text):
        before = text[free:host.start()].rpartition("@")[2]
        size = len(before) - len(before.rstrip(LOCAL))
        if size:
            yield host.start() - size, host.end()
        free = host.end() if size else host.start() + 1


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """``(kind number, start, end)`` of all spans that match a pattern, by kind and start."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    for number, kind in enumerate(KINDS[1:], 1):
        found += [(number, *m.span()) for m in NUMBERS[kind].finditer(text) if holds(kind, m[0])]
    return found


# ---------------------------------------------------------------- training
def labelled_windows(docs: DataFrame, per_kind: int) -> list[tuple[str, str, int, int]]:
    """``(text, kind, start, end)`` of about ``per_kind`` different windows for each kind, and as many without a span.

    Every window is drawn by its own hash with the same chance, so no task has to rank them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                text = text.as_py()
                spans = [s for s in well_formed(text) if s[2] - s[1] < WINDOW // 2]
                middle = len(text) // 2
                for kind, start, end in spans or [(-1, middle, middle)]:
                    at = max(0, start - WINDOW // 2)
                    rows.append((text[at:at + 2 * WINDOW], kind, start - at, end - at))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], kinds)

    names = ["text", "kind", "start", "end"]
    kinds = pa.schema(zip(names, [pa.string(), *[pa.int32()] * 3]))
    windows = materialize(docs.filter("text <> ''").mapInArrow(cut, "text string, kind int, start int, end int").distinct(), "windows")
    share = windows.groupBy("kind").agg((F.lit(float(per_kind)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("text", "start"), F.lit(1_000_000)) / 1_000_000
    drawn = windows.join(share, "kind").filter(draw < F.col("share")).select(names)
    return sorted(tuple(row) for row in drawn.collect())


def disguised(kind: int, found: str, rng: np.random.Generator, words: list[str]) -> str:
    """Another spelling of a span: other words in an address, and other marks between its parts."""

    def one(*choices: str) -> str:
        return choices[rng.integers(len(choices))]

    if kind == 0:
        name, _, host = found.partition("@")
        name, host = (re.sub("[A-Za-z]{3,}", lambda m: words[rng.integers(len(words))] if rng.random() < 0.7 else m[0], part)
                      for part in (name, host))
        if rng.random() < 0.5:
            return f"{name}@{host}"
        return name + one(" at ", " (at) ", "[at]", " [at] ", "(at)") + host.replace(".", one(".", " dot ", " (dot) ", "[dot]", "[.]"))
    if kind == 1:
        return found.replace(".", one(".", "[.]", " dot ", "(.)", "[dot]"))
    digits = re.sub("[^0-9]", "", found)
    if kind == 2:
        return one(" ", "-", ".", "", "/", " - ").join(digits[i:i + 4] for i in range(0, len(digits), 4))
    rest = digits[-10:]
    mark = one(" ", "-", ".", "/")
    return one("", "+1 ", "+49", "0", "001 ") + mark.join(one("({})", "{}").format(p) if not i else p for i, p in enumerate((rest[:3], rest[3:6], rest[6:])))


def trained(samples: list[tuple[str, str, int, int]], steps: int, seed: int = 9) -> Tagger | None:
    """A tagger that has learned from labelled windows, or None without any span to learn from."""
    if not any(kind >= 0 for _, kind, _, _ in samples):
        return None
    rng = np.random.default_rng(seed)
    words = sorted({w.lower() for text, *_ in samples[:2000] for w in re.findall(r"\b[A-Za-z]{3,12}\b", text)}) or ["name"]
    by_kind = [[s for s in samples if s[1] == kind] for kind in range(-1, len(KINDS))]
    by_kind = [group for group in by_kind if group]
    count = 6000
    windows, truth = np.full((WINDOW // 2, count), PAD, np.uint8), np.zeros((WINDOW // 2, count), np.int64)
    for column in range(count):
        group = by_kind[column % len(by_kind)]
        text, kind, start, end = group[rng.integers(len(group))]
        found = text[start:end]
        if kind >= 0 and rng.random() < 0.6:
            found = disguised(kind, found, rng, words)
        whole = text[:start] + found + text[end:]
        labels = np.zeros(len(whole), np.int64)
        for other, a, b in well_formed(whole):
            labels[a:b] = other + 1
        labels[start:start + len(found)] = kind + 1
        # Sixteen-digit numbers look alike whether or not their check digit is right, which is tested afterwards.
        for m in re.finditer(r"(?<![0-9])[0-9]{13,19}(?![0-9])", whole):
            labels[m.start():m.end()] = KINDS.index("card") + 1
        at = max(0, start - int(rng.integers(0, WINDOW // 2)))
        part = symbols(whole[at:at + WINDOW // 2])
        windows[:len(part), column], truth[:len(part), column] = part, labels[at:at + len(part)]
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(windows, truth, steps)
    return tagger


# ---------------------------------------------------------------- reading
def labels_of(texts: list[str], tagger: Tagger) -> list[np.ndarray]:
    """The kind of every character, counted from 1; 0 for plain text."""
    step, margin = WINDOW - OVERLAP, OVERLAP // 2
    counts = [max(1, -(-(len(text) - OVERLAP) // step)) for text in texts]
    windows = np.full((sum(counts), WINDOW), PAD, np.uint8)
    first = np.cumsum([0, *counts])
    for text, start, count in zip(texts, first, counts):
        padded = np.full(count * step + OVERLAP, PAD, np.uint8)
        padded[:len(text)] = symbols(text)
        windows[start:start + count] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]
    found = np.concatenate([tagger.decode(np.ascontiguousarray(windows[i:i + BATCH].T)).T for i in range(0, len(windows), BATCH)])
    # Each window speaks for its middle; the first and the last one also for the text's ends.
    return [np.concatenate([own[0, :margin], own[:, margin:-margin].ravel(), own[-1, -margin:]])[:len(text)]
            for text, own in ((text, found[start:start + count]) for text, start, count in zip(texts, first, counts))]


def added(text: str, labels: np.ndarray, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans that the tagger marks, apart from known ones, if they hold what their kind needs."""
    marked = np.flatnonzero(labels)
    spans: list[tuple[int, int, int]] = []
    for part in np.split(marked, np.flatnonzero(np.diff(marked) > 1) + 1) if len(marked) else ():
        kind = int(np.bincount(labels[part]).argmax()) - 1
        # The tagger may miss either end of a long span; its parts tell where it begins and ends.
        first, last = int(part[0]), int(part[-1])
        for m in LOOSE[KINDS[kind]].finditer(text, max(0, first - OVERLAP), last + OVERLAP):
            if m.end() <= first or last < m.start():
                continue
            apart = all(b <= m.start() or m.end() <= a for _, a, b in known + spans[-1:])
            if apart and holds(KINDS[kind], m[0]) and not text[m.start() - 1:m.start()].isalnum() and not text[m.end():m.end() + 1].isalnum():
                spans.append((kind, *m.span()))
    return spans


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_kind: int = 500, steps: int = 500) -> DataFrame:
    """``(id, spans)`` per row: an array of ``(kind, start, end, by_pattern)`` in code points, end exclusive.

    Kinds are ``email``, ``ip``, ``card`` and ``phone``; spans come by kind in
    this order, then by start. Those not ``by_pattern`` were found by the tagger
    and overlap none of the others.

    Args:
        per_kind: about how many windows of each kind that the tagger learns from, drawn
            evenly from the different ones of all texts.
        steps: training steps.

    A null or empty text has no spans. Rows that repeat an id each get a row;
    other columns are left out. If no text holds a span by pattern, there is
    nothing to learn from and nothing is added.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tagger = trained(labelled_windows(rows.select("text"), per_kind), steps)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def spans_of(texts: list[str]) -> pa.Array:
        result = []
        for text, labels in zip(texts, labels_of(texts, tagger) if tagger else [None] * len(texts)):
            known = well_formed(text)
            more = added(text, labels, known) if tagger else []
            result.append([(KINDS[kind], start, end, pattern) for kind, start, end, pattern in
                           sorted([(*s, True) for s in known] + [(*s, False) for s in more])])
        return pa.array(result, pa.list_(span))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, size = 0, [], 0
            for i, text in enumerate(batch.column(1), 1):
                held.append(text.as_py() or "")
                size += len(held[-1])
                if size >= CHUNK or i == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(held)), spans_of(held)], ["id", "spans"])
                    first, held, size = i, [], 0

    return rows.mapInArrow(found, "id long, spans array<struct<kind string, start int, end int, by_pattern boolean>>")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with counts and a digest of what the patterns find."""
    found = find_personal_data(table(spark, tables_dir, "documents"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.expr(f"cast(size(filter(spans, s -> s.by_pattern and s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS],
        F.expr(f"sha2({joined.format('filter(spans, s -> s.by_pattern)')}, 256)").alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"))
