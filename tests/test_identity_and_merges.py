import datetime as dt
import random

from pyspark.sql import functions as F

from tillstar.plans import identity, upserts


def brute_force_groups(rows):
    """Union-find over rows linked by equal non-null keys."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for index, uuid, email in rows:
        for key in ((f"u:{uuid.strip().lower()}" if uuid else None), (f"e:{email.strip().lower()}" if email else None)):
            if key:
                by_key.setdefault(key, []).append(index)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_identity_groups_match_brute_force(spark):
    rng = random.Random(7)
    uuids = [f"00000000-0000-4000-8000-{n:012d}" for n in range(12)]
    emails = [f"p{n}@mail.example" for n in range(12)]  # made-up addresses
    rows = []
    for index in range(60):
        uuid = rng.choice(uuids + [None, "not-a-uuid"])
        email = rng.choice(emails + [None])
        if uuid and rng.random() < 0.3:
            uuid = f" {uuid.upper()} "
        if email and rng.random() < 0.3:
            email = email.upper()
        rows.append((index, uuid, email))
    # A long chain: each row shares its id with the next and its e-mail with the previous.
    for k in range(8):
        rows.append((100 + k, f"00000000-0000-4000-8000-{1000 + k // 2:012d}", f"chain{(k + 1) // 2}@mail.example"))
    users = spark.createDataFrame(rows, "index long, user_uuid string, email_address string")
    got = {r["index"]: (r.identity_index, r.group_size) for r in identity.user_identity_groups(users).collect()}
    expected = brute_force_groups([(i, u if u and "-" in u and len(u.strip()) == 36 else None, e) for i, u, e in rows])
    assert got == expected


def test_merge_latest_updates_inserts_and_is_idempotent(spark, scratch_dir):
    t1, t2 = dt.datetime(2023, 3, 1), dt.datetime(2023, 3, 2)
    first = spark.createDataFrame([("A-1", t1, "old"), ("B-2", t1, "keep")], "store_code string, received_at timestamp_ntz, locality string")
    second = spark.createDataFrame([("A-1", t2, "new"), ("C-3", t2, "added")], "store_code string, received_at timestamp_ntz, locality string")
    table = upserts.MergeTable(spark, f"{scratch_dir}/stores", "store_code", "received_at")
    table.merge(first)
    table.merge(second)
    after = {r.store_code: r.locality for r in table.current().collect()}
    assert after == {"A-1": "new", "B-2": "keep", "C-3": "added"}
    table.merge(second)
    assert {r.store_code: r.locality for r in table.current().collect()} == after
    reordered = upserts.merge_latest(upserts.merge_latest(None, second, "store_code", "received_at"), first, "store_code", "received_at")
    assert {r.store_code: r.locality for r in reordered.collect()} == after


def test_upsert_users_on_sources(spark, data_dir):
    from tillstar import jobs

    merged = jobs.upsert_users(spark, f"{data_dir}/sf0.001")
    rows = merged.collect()
    assert len(rows) == len({r.user_uuid for r in rows})
    cleaned = jobs.load_legacy_users(spark, f"{data_dir}/sf0.001")
    best = (
        cleaned.withColumn("user_uuid", F.lower(F.trim("user_uuid")))
        .groupBy("user_uuid").agg(F.max("index").alias("index"))
    )
    assert {(r.user_uuid, r["index"]) for r in best.collect() if r.user_uuid and len(r.user_uuid) == 36} == {
        (r.user_uuid, r["index"]) for r in rows
    }


def test_components_of_a_long_chain(spark):
    from tillstar.operators.components import connected_components

    links = [(k, k + 1) for k in range(500)] + [(900, 800), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(501)} | {800: 800, 900: 800}
