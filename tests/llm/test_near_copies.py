"""Near copies found in groups that hold very many of them, and the whole pipeline. All texts are made up for the tests."""

import random

import corpus_pipeline
import pytest
from tillstar.llm import quality, similar_sets


def components(sets, percent):
    """Smallest member that links lead to, by comparing all pairs."""
    root = list(range(len(sets)))
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root, links


def edited(words, rng, share):
    return [f"{w}{rng.randrange(9)}" if rng.random() < share else w for w in words]


@pytest.mark.parametrize(("length", "percent", "words"), [(4, 85, 120), (5, 80, 120), (4, 85, 1500), (1, 60, 30)])
def test_links_between_documents_that_miss_the_hub(spark, length, percent, words):
    rng = random.Random(words)
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    far = 0.9 * (100 - percent) / 100 / length
    texts = [base] + [edited(base, rng, far * rng.choice([0.1, 0.5, 1, 1.5, 2])) for _ in range(100)]
    # Copies of edited texts are no nearer to the first one, but link with each other.
    texts += [edited(rng.choice(texts[50:]), rng, far * rng.choice([0, 0.2, 0.5])) for _ in range(60)]
    sets = [{tuple(t[i : i + length]) for i in range(len(t) - length + 1)} for t in texts]
    expected, links = components(sets, percent)
    assert len(set(expected)) > 1 and any(0 not in link for link in links)
    frame = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.component_id for r in similar_sets.similar_documents(frame, length, percent).collect()}
    assert [found[k] for k in range(len(texts))] == expected


def test_pairs_that_meet_in_very_many_groups(spark):
    # Documents 0 to 5 have four of five groups each, 6 and 7 only meet in the last one, and 8 is too short to link with any.
    rng = random.Random(7)
    groups = {(key, doc) for key in range(1000) for doc in range(6) if rng.random() < 0.8} | {(999, doc) for doc in (6, 7, 8)}
    component = [0, 0, 2, 3, 4, 5, 6, 7, 8]
    members = spark.createDataFrame([(k, d, component[d], 0) for k, d in groups], "key long, doc_id long, component long, most long")
    bits = ", ".join(f"0L AS {name}" for name in similar_sets._BITS)
    sketches = spark.sql(f"SELECT id AS doc_id, if(id = 8, 10L, 1000L) AS n, {bits} FROM range(9)")
    found = [(r.a, r.b) for r in similar_sets._apart(members, sketches, 85).collect()]
    met = {(a, b) for b in range(8) for a in range(b) if component[a] != component[b] and any((k, a) in groups and (k, b) in groups for k in range(1000))}
    assert set(found) == met and len(found) < 3 * len(met)


def test_rows_that_share_an_id(spark):
    rows = [(5, "a b c d e"), (5, "v w x y z"), (7, "v w x y z"), (3, "a b c d e"), (9, "other words stand in here"), (None, "a b c d e")]
    found = similar_sets.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 3), (5, 3), (7, 3), (9, 9)]


def test_short_clean_text_without_spaces_stays(spark):
    texts = ["这本书介绍了如何在家里种植蔬菜和照顾小型花园。", "太短了。", "Too short a text."]
    kept = quality.keep_good_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.doc_id for r in kept] == [0]


def article(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randrange(2, 9))) for _ in range(words))


def test_pipeline(spark, tmp_path):
    item = article(1, 40)
    texts = [article(k) for k in range(2, 8)]
    texts += [texts[0], f"{texts[1]} again", f"{article(50)} {item} {article(51)}", "short", None, "", f"Write to ann.lee@mail.example. {article(60)}"]
    spark.createDataFrame([(k, t, "xx", "made up", 0) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 5, 12]
    plain = {k: r.decoded.replace("</w>", "").replace(" ", "") for k, r in found.items()}
    assert plain[0] == texts[0].replace(" ", "") and "mail.example" not in plain[12]


def test_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
