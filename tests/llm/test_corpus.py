"""Corpus operators against plain versions, on small made-up documents with odd rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm import decontamination, encoding, language_model, licences, personal_data, quality, repeats, resharding, similar_sets, token_files
from tillstar.llm.scratch import scratch_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"word{k}" for k in range(40))
TEXTS = [
    PASSAGE,
    PASSAGE,
    f"Another start, {PASSAGE} and an end é.",
    " ".join(f"word{k}" for k in range(39)) + " changed",
    None,
    "",
    " \n\t",
    "one",
    "Mail a.b@c-d.org from 10.0.0.1 or 10.0.0.999, card 4111 1111 1111 1111, call +1 (017) 555-7713.",
    "the the the the",
    "日本語 と emoji 🎉 <|endoftext|>",
    "Released under the MIT License.\nrest",
    "x" * 5000 + " " + "ab " * 3000,
]
SCHEMA = "doc_id long, text string, ids string, spans string"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k, t, "extra", None) for k, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def words(text):
    return WORD.findall(text or "")


def test_encoding_equals_the_library(documents, empty):
    definition = encoding.tokenizer_definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    found = rows(encoding.encode_texts(documents, definition))
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (found[k]["ids"], found[k].decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert encoding.encode_texts(empty, definition).count() == 0


def test_exact_merging_equals_proposals_that_pass():
    encoder = encoding.word_encoder(encoding.tokenizer_definition("word_bpe_49k.json"))
    samples = ["unbelievable", "aaaaaaa", "thththereingtion", "a", "zzxqj"]
    assert encoder.encode_words(samples) == [encoder.merge_exactly(w) for w in samples]


def test_token_files_round_trip(spark, documents, empty):
    definition = encoding.tokenizer_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    path = scratch_folder(spark)
    token_files.write_token_files(documents, path, definition, 0, partitions=3)
    found, start = rows(token_files.read_token_files(spark, path)), 0
    for k, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[k].start, bytes(found[k]["ids"])) == (start, b"".join(x.to_bytes(4, "little") for x in ids))
        start += len(ids)
    path = scratch_folder(spark)
    token_files.write_token_files(empty, path, definition, 0)
    assert token_files.read_token_files(spark, path).count() == 0


def test_repeats_equal_a_scan_in_order(documents, empty):
    seen, found = set(), rows(repeats.remove_repeats(documents))
    for k, text in enumerate(TEXTS):
        own, gone = words(text), set()
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        assert (found[k].n_removed, found[k].text) == (len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeats_of_a_passage_in_a_third_of_all_documents(spark, partitions):
    rng = random.Random(partitions)
    texts = [" ".join([f"own{k}", *(PASSAGE.split()[rng.randrange(5) :] if k % 3 == 0 else []), *rng.choices("abc", k=rng.randrange(60))]) for k in range(120)]
    order = rng.sample(list(enumerate(texts)), len(texts))
    # A document given twice isn't its own copy, and one without an id keeps its text.
    found = repeats.remove_repeats(spark.createDataFrame([*order, (0, texts[0]), (None, PASSAGE)], "doc_id long, text string").repartition(partitions)).collect()
    seen, expected = {}, {None: (0, PASSAGE)}
    for k, text in enumerate(texts):
        own, gone = words(text), set()
        for i in range(len(own) - 19):
            gone |= set(range(i, i + 20)) if seen.setdefault(tuple(own[i : i + 20]), (k, i)) != (k, i) else set()
        expected[k] = (len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    assert len(found) == 122 and all((r.n_removed, r.text) == expected[r.doc_id] for r in found)


def test_similar_documents_equal_all_pairs(documents, empty):
    sets = []
    for text in TEXTS:
        own = words((text or "").lower())
        sets.append({tuple(own[i : i + 4]) for i in range(len(own) - 3)} or ({tuple(own)} if own else set()))
    group = list(range(len(sets)))
    for _ in sets:
        for a in group:
            for b, other in enumerate(sets):
                if sets[a] and 100 * len(sets[a] & other) >= 85 * len(sets[a] | other):
                    group[a] = group[b] = min(group[a], group[b])
    found = rows(similar_sets.similar_documents(documents))
    assert [(found[k].n_shingles, found[k].component_id) for k in range(len(sets))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]
    assert similar_sets.similar_documents(empty).count() == 0


def test_quality_counts(documents, empty):
    found = rows(quality.score_quality(documents))
    for k, text in enumerate(TEXTS):
        own = words(text)
        windows = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        often = {j for i in range(len(own) - 4) if windows[tuple(own[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (found[k].n_words, found[k].word_chars, found[k].n_repeat_words) == (len(own), sum(map(len, own)), len(often))
    assert found[0].kept and not found[7].kept
    assert quality.keep_good_documents(documents).columns == documents.columns
    assert quality.keep_good_documents(empty).count() == 0


def test_quality_keeps_clean_text_of_any_script(spark):
    texts = [
        "Вчера министры стран НАТО (NATO) встретились в Брюсселе и обсудили новый план помощи на следующий год.",
        "Η συσκευή συνδέεται με καλώδιο USB στον υπολογιστή και φορτίζει πλήρως μέσα σε δύο ώρες περίπου.",
        "يمكن توصيل الجهاز بالحاسوب عبر منفذ USB ثم نقل الصور والملفات إلى القرص خلال دقائق قليلة فقط.",
        "\n".join(f"第{k}章介绍如何通过USB接口把相机里的照片传输到电脑并整理成相册。" for k in "一二三四五六七八九十"),
        "\n".join(f"บทที่ {k} อธิบายวิธีถ่ายโอนรูปภาพจากกล้องไปยังคอมพิวเตอร์และจัดเก็บเป็นอัลบั้มอย่างเป็นระเบียบ" for k in range(10)),
        "BUY NOW AND SAVE MORE THAN EVER BEFORE — ONLY TODAY IN “ALL” OF OUR SHOPS",
        " ".join(f"{k}averyveryverylongwordwithoutanyspace" for k in range(12)),
    ]
    found = rows(quality.score_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[k].kept for k in range(len(texts))] == [True] * 5 + [False] * 2


def test_personal_data(documents, empty):
    found = rows(personal_data.find_personal_data(documents))[8]
    text = TEXTS[8]
    assert [(s.kind, text[s.start : s.end]) for s in found.base_spans] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713"),
    ]
    clean = rows(personal_data.redact(documents))
    assert clean[8].text == "Mail [email] from [ip] or 10.0.0.999, card [card], call [phone]." and clean[8]["ids"] == "extra"
    assert clean[0].text == PASSAGE and clean[4].text is None
    assert personal_data.redact(empty).count() == 0


def test_rarer_personal_data(spark):
    # All numbers, passwords and addresses are made up for the test.
    texts = {
        "Pay to IBAN DE89 3704 0044 0532 0130 00 today.": "Pay to IBAN [iban] today.",
        "Her social security number is 123-45-6789.": "Her social security number is [identity].",
        "Call (212) 555-0147 or 020 7946 0958 now.": "Call [local_phone] or [local_phone] now.",
        "Login with password: hunter22 please.": "Login with password: [password] please.",
        "They live at 12 Garden Street, Springfield, IL 62704 since May.": "They live at [address] since May.",
        "The password is required. In 2019 Main Street had 300 400 500 visitors on 2020-01-15.": None,
    }
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows(personal_data.redact(documents))
    assert [found[k].text for k in range(len(texts))] == [clean or text for text, clean in texts.items()]


def test_licences(spark, documents, empty):
    known = spark.createDataFrame([*licences.KNOWN, ("none", "")], "licence string, text string")
    assert [(r.doc_id, r.licence, r.line) for r in licences.scan_licences(documents, known).collect()] == [(11, "MIT", 1)]
    shouted = spark.createDataFrame([(1, "Copyright (c) 2020 A. Body\n" + licences.KNOWN[-1][1].upper())], "doc_id long, text string")
    assert [(r.licence, r.line) for r in licences.scan_licences(shouted, known).collect()] == [("ISC", 0)]
    assert licences.scan_licences(empty, known).count() == 0


def test_complete_licence_files(spark):
    longest = dict(sorted(licences.published_licences(), key=lambda known: len(known[1])))
    mit, isc, apache, gpl, mpl = (longest[name] for name in ["MIT", "ISC", "Apache-2.0", "GPL-3.0", "MPL-2.0"])
    bsd = next(text for name, text in licences.published_licences() if name == "BSD-3-Clause" and "the copyright holder nor" in text)
    # Owners are made up for the test.
    files = [
        ("MIT", f"MIT License\n\nCopyright (c) 2021 A. Body\n\n{mit}\n"),
        ("MIT", f"The MIT License (MIT)\n\nCopyright A. Body and others\n\n{mit.replace('COPYRIGHT HOLDERS', 'COPYRIGHT\nHOLDERS')}"),
        ("ISC", f"ISC License\n\nCopyright (c) A. Body\n\n{isc}"),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2019 A. Body").replace("http:", "https:")),
        ("Apache-2.0", apache.split("APPENDIX")[0]),
        ("BSD-3-Clause", f"BSD 3-Clause License\n\nCopyright (c) 2020, A. Body\nAll rights reserved.\n\n{bsd.replace('the copyright holder nor', 'A. Body nor')}"),
        ("GPL-3.0", gpl),
        ("MPL-2.0", mpl),
        (None, f"MIT License\n\nCopyright (c) 2021 A. Body\n\n{mit}\nBut not on Sundays."),
        (None, "MIT License\n\nCopyright (c) 2021 A. Body\n"),
    ]
    known = spark.createDataFrame(licences.published_licences(), "licence string, text string")
    documents = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(files)], "doc_id long, text string")
    found = {r.doc_id: r.licence for r in licences.scan_licences(documents, known).where("line = 0").collect()}
    assert found == {k: name for k, (name, _) in enumerate(files) if name}


def test_resharding(spark, documents, empty):
    assert resharding.cheapest_flow([5, 7, 0], [4, 4, 4], [[0, 1, 1], [1, 0, 1], [1, 1, 0]]) == [[4, 0, 1], [0, 4, 3], [0, 0, 0]]
    many = spark.range(4000).selectExpr("id doc_id", "repeat('a', cast(id % 97 as int)) text")
    sizes = resharding.reshard(many, F.col("doc_id") % 5, scratch_folder(spark), 4).groupBy("shard").agg(F.sum(F.length("text") + 1).alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r.rows for r in sizes) == 4000 and max(r.n for r in sizes) - min(r.n for r in sizes) < 100
    placed = resharding.reshard(documents, F.lit(None), scratch_folder(spark), 4)
    assert sorted(r.doc_id for r in placed.collect()) == list(range(len(TEXTS)))
    assert resharding.reshard(empty, F.lit(0), scratch_folder(spark)).count() == 0


def test_resharding_keeps_a_full_shard_while_rows_without_one_fill_another(spark):
    many = spark.range(400).selectExpr("id doc_id", "'text' text")
    old = F.when(F.col("doc_id") < 200, 0).when(F.col("doc_id") < 300, 1)
    placed = resharding.reshard(many, old, scratch_folder(spark), 2).collect()
    assert sorted((r.doc_id, r.shard) for r in placed) == [(k, int(k >= 200)) for k in range(400)]


def test_scores_beat_single_words_on_held_out_text(spark, empty):
    texts = [(k, " ".join(f"w{(k * 7 + j) % 50}" for j in range(60)), k % 5 != 1) for k in range(200)] + [(900, None, False), (901, "unseen words", None)]
    found = rows(language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string, training boolean")))
    held = [r for k, r in found.items() if k % 5 == 1 and k < 200]
    assert len(found) == 202 and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert (found[900].n_tokens, found[901].n_tokens, found[901].n_known) == (1, 3, 1)
    assert language_model.score_texts(empty.withColumn("training", F.lit(True))).count() == 0


@pytest.mark.parametrize("at_once", [1, 1 << 18])
def test_word_scores_equal_plain_counts(spark, documents, monkeypatch, at_once):
    monkeypatch.setattr(language_model, "SCORED_TOKENS", at_once)
    learned = [k for k in range(len(TEXTS)) if k % 3]
    tokens = {k: [*words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None] for k, text in enumerate(TEXTS)}
    counts = Counter(t for k in learned for t in tokens[k])
    found = rows(language_model.score_texts(documents.withColumn("training", F.col("doc_id") % 3 != 0)))
    for k, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for t in own)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(own), sum(t in counts for t in own), counts.total())
        assert found[k].base_score == pytest.approx(base) and found[k].score < 0


def test_decontamination_in_several_passes(spark, documents, monkeypatch):
    items = [(k, " ".join(f"word{j}" for j in range(k, k + 12))) for k in range(0, 25, 5)] + [(99, "nowhere to be found in these texts")]
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    whole = sorted(map(tuple, decontamination.find_items(documents, benchmark).collect()))
    kept = rows(decontamination.drop_contaminated(documents, benchmark)).keys()
    monkeypatch.setattr(decontamination, "ITEMS_A_PASS", 2)
    assert sorted(map(tuple, decontamination.find_items(documents, benchmark).collect())) == whole and len(whole) == 20
    assert rows(decontamination.drop_contaminated(documents, benchmark)).keys() == kept == set(range(4, len(TEXTS)))


def test_decontamination(spark, documents, empty):
    item = " ".join(f"word{k}" for k in range(5, 30))
    benchmark = spark.createDataFrame([(1, item.upper()), (2, None), (3, "other words that no document has at all"), (4, "emoji 🎉")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(documents, benchmark).collect()}
    assert found == {(0, 1), (1, 1), (2, 1), (3, 1), (10, 4)}
    assert rows(decontamination.drop_contaminated(documents, benchmark)).keys() == set(range(4, len(TEXTS))) - {10}
    assert decontamination.find_items(empty, benchmark).count() == 0


def test_checksums_find_damage(spark, documents):
    path = scratch_folder(spark)
    token_files.write_token_files(documents, path, encoding.tokenizer_definition("byte_bpe_50k.json"), 0, partitions=1)
    damaged = scratch_folder(spark)
    spark.read.parquet(path).withColumn("crc32", F.col("crc32") + 1).write.parquet(damaged)
    with pytest.raises(Exception, match="is damaged"):
        token_files.read_token_files(spark, damaged).collect()

