"""Finds secrets in texts: known forms by pattern, others because they look random.

A key or password is drawn evenly from some alphabet, a word is not. For every
long unbroken token the encoding is inferred, and three tests ask whether its
characters are even (chi-squared), change sides of the alphabet's middle as
often as chance would (runs) and do not follow from the one before (serial
correlation). How surprising that would be for an ordinary word depends on the
token's length, and on how seldom such words keep to the encoding's letters or
hold digits. The p-values of all tokens of one encoding and
length band are judged together, so that only a chosen share of the tokens
reported are false discoveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize, table

#: Known forms: pattern and least length, for assignments that of the value.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
LEAST_VALUE = 6
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
#: Encodings, the narrowest first: characters, and the alphabet in the order of their values.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {
    "hex": ("^(?=.*[A-Fa-f])([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    "base32": ("^[A-Z2-7]+$", UPPER + "234567"),
    "base36": ("^([0-9a-z]+|[0-9A-Z]+)$", DIGITS + LOWER),
    "base64": ("", UPPER + LOWER + DIGITS + "+/"),
}
#: Sum of squared letter frequencies in running text, which an even alphabet does not reach.
WORD_EVENNESS = 0.066
#: Share of the letters of running text that are hexadecimal digits, and of digits among the characters of long ordinary tokens.
HEX_LETTERS, TOKEN_DIGITS = 0.32, 0.1
#: Matches of a text whose places are added up together.
RUN_OF_MATCHES = 256
#: Standard deviations from chance at which each test fails (about one random token in a hundred).
FAR_OUT = 2.58
#: Characters in a length band; steps to a decade of p-values, and decades told apart.
BAND, STEPS, MOST_DECADES = 16, 20, 30


def spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, as ``(start, end, found)`` in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["found"])
        one = F.struct(start.alias("start"), end.alias("end"), item["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(one)).alias("out"))

    def run(state: Column, number: Column) -> Column:
        own = F.slice(state["pairs"], number * RUN_OF_MATCHES + 1, F.lit(RUN_OF_MATCHES))
        some = F.aggregate(own, F.struct(state["at"].alias("at"), none.alias("out")), step)
        return F.struct(state["pairs"].alias("pairs"), some["at"].alias("at"), F.concat(state["runs"], F.array(some["out"])).alias("runs"))

    # Every match copies the list it is added to, so lists are kept short and joined at the end.
    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda f, g: F.struct(g.alias("gap"), f.alias("found")))
    begin = F.struct(pairs.alias("pairs"), F.lit(0).alias("at"), F.array().cast(
        "array<array<struct<start:int,end:int,found:string>>>").alias("runs"))
    runs = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / RUN_OF_MATCHES).cast("int"))
    return F.when(text.rlike(pattern), F.aggregate(runs, begin, run, lambda state: F.flatten(state["runs"]))).otherwise(none)


def normal_tail(z: Column) -> Column:
    """Chance that a standard normal value lies below ``z``."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / 2.5066282746310002 * series
    return F.when(z < 0, tail).otherwise(1 - tail)


def randomness(tokens: DataFrame) -> DataFrame:
    """Add ``encoding``, ``band`` (of length) and ``p``, the chance that an ordinary word would look as even.

    Tokens that fail the runs or the serial-correlation test get ``p`` = 1.
    """
    encoding = F.lit("base64")
    for name in list(ENCODINGS)[-2::-1]:
        encoding = F.when(F.col("bare").rlike(ENCODINGS[name][0]), name).otherwise(encoding)
    alphabet = F.create_map(*[F.lit(x) for name, (_, letters) in ENCODINGS.items() for x in (name, letters)])
    folded = (F.when(F.col("encoding") == "base32", F.col("bare"))
              .when(F.col("encoding") == "base64", F.translate("bare", "-_", "+/")).otherwise(F.lower("bare")))
    steps = [
        {"bare": F.rtrim(F.col("found"), F.lit("="))},
        {"encoding": encoding},
        {"alphabet": alphabet[F.col("encoding")], "folded": folded},
        {"n": F.length("folded"), "size": F.length("alphabet"),
         "at": F.expr("transform(split(folded, ''), c -> locate(c, alphabet) - 1)")},
        {"squares": F.expr("aggregate(array_distinct(at), 0D, (s, v) -> s + power(size(filter(at, x -> x = v)), 2))"),
         "high": F.expr("transform(at, v -> int(2 * v >= size))"),
         "mean": F.expr("aggregate(at, 0D, (s, v) -> s + v) / greatest(n, 1)")},
        {"chi": F.expr("size * squares / greatest(n, 1) - n"), "excess": F.expr(f"n * (size * {WORD_EVENNESS} - 1)"),
         "above": F.expr("aggregate(high, 0D, (s, v) -> s + v)"),
         "letters": F.expr("n - length(regexp_replace(folded, '[^0-9]', ''))"),
         "turns": F.expr("aggregate(zip_with(high, slice(high, 2, greatest(n - 1, 0)), (a, b) -> int(a <> b)), 1D, (s, v) -> s + coalesce(v, 0))"),
         "varied": F.expr("aggregate(at, 0D, (s, v) -> s + power(v - mean, 2))"),
         "together": F.expr("aggregate(zip_with(at, slice(at, 2, greatest(n - 1, 0)), (a, b) -> (a - mean) * (b - mean)), 0D, (s, v) -> s + coalesce(v, 0))")},
        {"pairs": F.expr("2 * above * (n - above)")},
        {"runs_z": F.expr("(turns - pairs / n - 1) / nullif(sqrt(pairs * (pairs - n) / (1D * n * n * (n - 1))), 0)"),
         "serial_z": F.expr("sqrt(n) * together / nullif(varied, 0)")},
    ]
    for columns in steps:
        tokens = tokens.withColumns(columns)
    z = F.expr("(chi - (size - 1) - excess) / sqrt(2 * (size - 1) + 4 * excess)")
    chance = F.expr(f"abs(runs_z) < {FAR_OUT} and abs(serial_z) < {FAR_OUT} and (chi - size + 1) / sqrt(2 * (size - 1)) < {FAR_OUT}")
    seldom = F.expr(f"if(encoding = 'hex', power({HEX_LETTERS}D, letters), power({TOKEN_DIGITS}D, n - letters))")
    return tokens.withColumns({"p": F.when(chance, normal_tail(z) * seldom).otherwise(1.0), "band": F.expr(f"least(n div {BAND}, 8)")})


def thresholds(tokens: DataFrame, false_share: float) -> DataFrame:
    """Greatest p-value to report per encoding and length band, by the Benjamini-Hochberg rule.

    P-values are counted in steps of a twentieth of a decade, rounded up, so
    the table to rank has a fixed size however many tokens there are.
    """
    step = F.least(F.floor(-F.log10(F.greatest("p", F.lit(10.0 ** -MOST_DECADES))) * STEPS), F.lit(STEPS * MOST_DECADES))
    counts = tokens.groupBy("encoding", "band", step.alias("step")).count()
    group = Window.partitionBy("encoding", "band")
    ranked = counts.withColumns({"rank": F.sum("count").over(group.orderBy(F.desc("step"))), "all": F.sum("count").over(group)})
    level = F.pow(F.lit(10.0), -F.col("step") / STEPS)
    return ranked.filter(level <= false_share * F.col("rank") / F.col("all")).groupBy("encoding", "band").agg(
        F.max(level).alias("most"))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """``(id, secrets)`` per row: an array of ``(start, kind, end)`` in code points, by start.

    Kinds are ``assign`` (a value given to a password, secret, token or API
    key), ``access`` (access key ids), ``hex`` (long hexadecimal strings) and
    ``random`` (other tokens that pass the randomness tests and overlap none of
    the former). ``false_share`` bounds the expected share of ordinary words
    among the latter.

    A null or empty text has no secrets. Rows that repeat an id each get a row.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = {kind: spans(F.col("text"), pattern) for kind, pattern in PATTERNS.items()}
    columns = texts.withColumns({**found, "tokens": spans(F.col("text"), TOKEN), "row": F.xxhash64("text")}).withColumn(
        "assign", F.filter("assign", lambda m: F.length(F.regexp_extract(m["found"], PATTERNS["assign"], 2)) >= LEAST_VALUE))
    known = F.concat(*[F.expr(f"transform({kind}, m -> named_struct('start', m.start, 'order', {order}, 'kind', '{kind}', 'end', m.end))")
                       for order, kind in enumerate(PATTERNS)])
    rows = materialize(columns.select("id", "row", F.array_sort(known).alias("known"), "tokens"), "secrets")
    apart = "filter(tokens, t -> not exists(known, k -> k.start < t.end and t.start < k.end))"
    # Written before it is filtered by ``p``: Spark would otherwise work out the tests once for every use of that column.
    tokens = materialize(randomness(rows.select("id", "row", F.explode(F.expr(apart)).alias("token")).distinct().select("id", "row", "token.*"))
                         .select("id", "row", "start", "end", "encoding", "band", "p"), "random-tokens")
    random = tokens.join(F.broadcast(thresholds(tokens, false_share)), ["encoding", "band"]).filter("p <= most")
    added = random.groupBy(F.col("id").alias("for_id"), F.col("row").alias("for_row")).agg(F.collect_list(F.struct(
        "start", F.lit(len(PATTERNS)).alias("order"), F.lit("random").alias("kind"), "end")).alias("added"))
    joined = rows.join(added, F.col("id").eqNullSafe(F.col("for_id")) & (F.col("row") == F.col("for_row")), "left")
    every = F.when(F.col("added").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", "added")))
    return joined.select("id", F.transform(every, lambda s: F.struct(s["start"], s["kind"], s["end"])).alias("secrets"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, by kind, with a digest of those of known forms."""
    found = scan(table(spark, tables_dir, "documents"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in PATTERNS],
        F.expr(f"sha2({joined.format("filter(secrets, s -> s.kind <> 'random')")}, 256)").alias("base_sha256"),
        F.expr(joined.format("secrets")).alias("spans"))
