import math
from collections import Counter

import pytest

from tidemark.plans import posts
from tests.conftest import tables_dir
from tests.oracle import norm
from tests import posts_reference as ref

SCALES = ["sf0.01", "odd"]


def spark_rows(df, cols):
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    d = tables_dir(request.param)
    files = ref.load_files(d)
    return d, ref.records(files), files


def test_file_audit(spark, case):
    d, recs, files = case
    got = {r.file_id: r for r in posts.file_audit_report(spark, d).collect()}
    assert set(got) == {f["file_id"] for f in files}
    for f in files:
        mine = [r for r in recs if r.file_id == f["file_id"]]
        mal = sum(r.malformed for r in mine)
        nul = sum(1 for r in mine if not r.malformed and ref.long_field(r, "id") is None)
        ids = {ref.long_field(r, "id") for r in mine if not r.malformed} - {None}
        g = got[f["file_id"]]
        assert (g.records, g.malformed, g.null_ids, g.loadable, g.distinct_ids) == (
            len(mine), mal, nul, len(mine) - mal - nul, len(ids)
        )


def test_validate(spark, case):
    d, recs, _ = case
    got = {r.check: (r.failed, r.passed) for r in posts.validate_posts_report(spark, d).collect()}
    ok = [r for r in recs if not r.malformed]
    keyed = [ref.long_field(r, "id") for r in ok if ref.long_field(r, "id") is not None]
    exp = {
        "parse": sum(r.malformed for r in recs),
        "id_not_null": sum(1 for r in ok if ref.long_field(r, "id") is None),
        "id_int_range": sum(1 for k in keyed if not ref.INT_MIN <= k <= ref.INT_MAX),
        "id_unique": len(keyed) - len(set(keyed)),
        "userId_not_null": sum(1 for r in ok if ref.long_field(r, "userId") is None),
        "title_not_null": sum(1 for r in ok if r.field("title") is None),
        "body_not_null": sum(1 for r in ok if r.field("body") is None),
    }
    assert got == {k: (v, v == 0) for k, v in exp.items()}


def test_quarantine(spark, case, tmp_path):
    d, recs, _ = case
    out = posts.quarantine_malformed(spark, d, name=f"q_{abs(hash(d))}", workdir=str(tmp_path))
    got = Counter((r.file_id, r.position, r.reason) for r in out.collect())
    exp = Counter()
    for r in recs:
        k = ref.long_field(r, "id")
        reason = "malformed" if r.malformed else "null_id" if k is None else (
            "id_out_of_range" if not ref.INT_MIN <= k <= ref.INT_MAX else None)
        if reason:
            exp[(r.file_id, r.position, reason)] += 1
    assert got == exp
    raws = {(r.file_id, r.position): r.raw for r in out.collect() if r.reason == "malformed"}
    for r in recs:
        if r.malformed:
            assert raws[(r.file_id, r.position)] == r.raw


def test_insert_typed(spark, case, tmp_path):
    d, recs, _ = case
    out = posts.insert_typed(spark, d, name=f"typed_{abs(hash(d))}", workdir=str(tmp_path))
    got = Counter(spark_rows(out, ["userId", "id", "title", "body"]))
    exp = Counter(
        (ref.int_field(r, "userId"), ref.int_field(r, "id"), ref.text_field(r, "title"), ref.text_field(r, "body"))
        for r in recs if not r.malformed and ref.int_field(r, "id") is not None
    )
    assert got == exp
    assert out.select("ingest_time").distinct().count() == 1
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "int", "string", "string", "timestamp"]


def test_upsert_cow_keeps_one_whole_record_per_id(spark, case, tmp_path):
    d, recs, _ = case
    out = posts.upsert_cow(spark, d, name=f"cow_{abs(hash(d))}", workdir=str(tmp_path))
    rows = spark_rows(out, ["id", "userId", "title", "body", "tags", "meta"])
    by_id = {}
    for r in ref.valid_with_id(recs):
        by_id.setdefault(ref.long_field(r, "id"), []).append(ref.post_row(r))
    assert len(rows) == len(by_id)
    for row in rows:
        assert list(row) in [list(x) for x in by_id[row[0]]]
    assert out.select("created_at").distinct().count() == 1
    assert {r.partition_col for r in out.select("partition_col").distinct().collect()} == {"default_partition"}


def test_upsert_incremental_and_per_user_model(spark, case, tmp_path):
    d, recs, _ = case
    cur = ref.current(recs)
    out = posts.upsert_incremental(spark, d, name=f"inc_{abs(hash(d))}", workdir=str(tmp_path))
    got = sorted(spark_rows(out, ["id", "userId", "title", "body", "tags", "meta", "file_id"]), key=lambda r: r[0])
    exp = sorted([ref.post_row(r) + (r.file_id,) for r in cur.values()], key=lambda r: r[0])
    assert [list(x) for x in got] == [list(x) for x in exp]

    model = {r.userId: r for r in posts.per_user_model_report(spark, d).collect()}
    users = {}
    for r in cur.values():
        u = ref.long_field(r, "userId")
        if u is not None:
            users.setdefault(u, []).append(r)
    assert set(model) == set(users)
    for u, rs in users.items():
        titled = sum(1 for r in rs if isinstance(r.field("title"), str) and r.field("title").strip() != "")
        bodies = [len(r.field("body")) for r in rs if isinstance(r.field("body"), str)]
        m = model[u]
        assert (m.posts, m.titled) == (len(rs), titled)
        if bodies:
            assert math.isclose(m.avg_body_chars, sum(bodies) / len(bodies), rel_tol=1e-12)
        else:
            assert m.avg_body_chars is None


def test_top_users(spark, case):
    d, recs, _ = case
    per = {}
    for r in ref.valid_with_id(recs):
        u = ref.long_field(r, "userId")
        if u is not None:
            per.setdefault(u, set()).add(ref.long_field(r, "id"))
    exp = sorted(((-len(v), u) for u, v in per.items()))[:10]
    got = [(r["rank"], r.userId, r.posts) for r in posts.top_users_report(spark, d).orderBy("rank").collect()]
    assert got == [(i + 1, u, -n) for i, (n, u) in enumerate(exp)]


def test_schema_evolution(spark, case, tmp_path):
    import datetime as dt

    d, recs, _ = case
    out = posts.schema_evolution(spark, d, name=f"evo_{abs(hash(d))}", workdir=str(tmp_path))
    got = sorted(spark_rows(out, ["file_id", "position", "id", "userId", "title", "body", "tags", "meta"]),
                 key=lambda r: (r[0], r[1]))
    cut = dt.datetime(2024, 3, 13, tzinfo=dt.timezone.utc)
    exp = []
    for r in ref.valid_with_id(recs):
        row = (r.file_id, r.position) + ref.post_row(r)
        landed = r.landed_at if r.landed_at.tzinfo else r.landed_at.replace(tzinfo=dt.timezone.utc)
        if landed < cut:
            assert row[6] is None and row[7] is None
        exp.append(row)
    exp.sort(key=lambda r: (r[0], r[1]))
    assert [list(x) for x in got] == [list(x) for x in exp]
    assert {"tags", "meta"} <= set(spark.table(f"evo_{abs(hash(d))}").columns)


def test_resend_delays(spark, case):
    d, recs, _ = case
    got = {r.id: (r.versions, r.files, r.delay_seconds) for r in posts.resend_delays_report(spark, d).collect()}
    per = {}
    for r in ref.valid_with_id(recs):
        per.setdefault(ref.long_field(r, "id"), []).append(r)
    exp = {}
    for k, rs in per.items():
        if len(rs) >= 2:
            times = [r.landed_at for r in rs]
            exp[k] = (len(rs), len({r.file_id for r in rs}), (max(times) - min(times)).total_seconds())
    assert set(got) == set(exp)
    for k in exp:
        assert got[k][:2] == exp[k][:2] and math.isclose(got[k][2], exp[k][2], abs_tol=1e-6)


SQL_CASES = [
    (posts.file_audit_report, posts.FILE_AUDIT_SQL),
    (posts.validate_posts_report, posts.VALIDATE_POSTS_SQL),
    (posts.top_users_report, posts.TOP_USERS_SQL),
    (posts.per_user_model_report, posts.PER_USER_MODEL_SQL),
    (posts.resend_delays_report, posts.RESEND_DELAYS_SQL),
    (posts.upsert_incremental, posts.CURRENT_POSTS_SQL),
    (posts.schema_evolution, posts.SCHEMA_EVOLUTION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("scale", SCALES)
def test_matches_sql(spark, job, sql, scale):
    from tests.oracle import assert_same

    d = tables_dir(scale)
    assert_same(job(spark, d), sql, d)
