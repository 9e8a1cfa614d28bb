"""Near duplicates, private data, languages, quality and source mixing, on rows made up for the tests."""

import re

from pyspark.sql import functions as F

from tabular_insights.config import read_table
from tabular_insights.llm.language_id import fit_languages, identify_languages, keep_identified
from tabular_insights.llm import source_mix
from tabular_insights.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tabular_insights.llm.private_data import private_spans, sanitise
from tabular_insights.llm.quality import score_quality
from tabular_insights.llm.source_mix import block_quotas, mix_sources, sainte_lague, take_mix, target_sizes

DOCS = "doc_id bigint, text string, source string, component_id int, nodes string"


def documents(spark, *texts):
    """Rows with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "s", 0, "x") for i, t in enumerate(texts)], DOCS)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_classes(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[j] < root[i]:
                    root[i], changed = root[j], True
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_classes_agree_with_all_pairs(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(docs).collect()}
    assert found == expected_classes({r.doc_id: r.text for r in docs.collect()})


def test_classes_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    texts = [None, "", " \n", "one two", "ONE\ttwo", "one", long, f"{long} end", None]
    rows = near_duplicate_classes(documents(spark, *texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [0, 1, 2, 3, 3, 5, 6, 6, 8]
    assert [r.kept for r in rows] == [True, True, True, True, False, True, True, False, True]
    assert near_duplicate_classes(documents(spark, "x").limit(0)).count() == 0


def test_dense_groups_keep_every_link(spark, monkeypatch):
    """A chain of edits, in nodes far too large to compare at once."""
    from tabular_insights.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "NODE_SETS", 16)
    monkeypatch.setattr(near_duplicates, "OUTSIDE_SETS", 8)
    words = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        words[(i * 37) % 120] = f"new{i}"
        texts.append(" ".join(words))
    rows = near_duplicate_classes(documents(spark, *texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected_classes(dict(enumerate(texts)))


def test_one_document_of_each_class_stays(spark):
    docs = documents(spark, "a b c", "A b  c", "d")
    docs = docs.unionByName(docs).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint")))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, 0, 2]


def test_private_data_by_pattern(spark):
    # All addresses and numbers are made up; the card number only passes the checksum.
    texts = [
        "é mail a.b@x.example.com, 10.0.0.256 and 10.0.0.1", "4111 1111 1111 1111 or 4111 1111 1111 1112",
        "call +1 (212) 555-0100.", None, "", "a@b c@d.e_x@y.z 1.2.3.4.5.6.7.8", "9" * 50_000 + "a" * 50_000,
    ]
    rows = private_spans(documents(spark, *texts)).orderBy("doc_id").collect()
    found = [[(s.kind_no, texts[r.doc_id][s.start : s.end]) for s in r.base] for r in rows]
    assert found == [
        [(0, "a.b@x.example.com"), (1, "10.0.0.1")], [(2, "4111 1111 1111 1111")], [(3, "+1 (212) 555-0100")],
        [], [], [(0, "c@d.e"), (0, "_x@y.z"), (1, "1.2.3.4"), (1, "5.6.7.8")], [],
    ]
    clean = sanitise(documents(spark, *texts)).orderBy("doc_id").collect()
    assert clean[0].text == "é mail [EMAIL], 10.0.0.256 and [IP]" and clean[3].text is None
    assert clean[2].text == "call [PHONE]." and clean[6].text == texts[6]


def test_overlapping_private_data_is_masked_as_a_whole(spark):
    # All addresses and numbers are made up.
    texts = ["to max+491701234567@mail.example, é user@10.0.0.1 or +491701234567.", "a@b.example c@d.e_x@y.z", "none", None]
    clean = sanitise(documents(spark, *texts)).orderBy("doc_id").collect()
    assert [r.text for r in clean] == ["to [EMAIL], é [EMAIL] or [PHONE].", "[EMAIL] [EMAIL][EMAIL]", "none", None]


def test_terms_that_reveal_an_entity(spark):
    # A made-up person whose name stands next to one made-up address only.
    about = [f"note {i} from Zebulon: z@mail.example" for i in range(6)]
    other = [f"note {i} from anyone, number {i * 7}" for i in range(200)]
    rows = {r.doc_id: r for r in private_spans(documents(spark, *about, *other)).collect()}
    assert [about[0][t.start : t.end] for t in rows[0].terms] == ["Zebulon"]
    assert all(not rows[i].terms for i in range(6, 206))
    assert "Zebulon" not in " ".join(r.text for r in sanitise(documents(spark, *about, *other)).collect())


def test_terms_that_reveal_an_entity_of_few_texts(spark):
    # Made-up people, each beside an address that one to four texts hold, and one in exact copies.
    names = {1: "Anselma", 2: "Bertrada", 3: "Clothilde", 4: "Dagobert"}
    about = [f"note {i} from {name}: p{n}@mail.example" for n, name in names.items() for i in range(n)]
    about += ["note 1 from Ermentrud: e@mail.example"] * 3
    docs = documents(spark, *about, *[f"note {i % 20} from anyone, number {i % 9}" for i in range(400)])
    rows = {r.doc_id: r for r in private_spans(docs).collect()}
    hidden = [[text[t.start : t.end] for t in rows[i].terms] for i, text in enumerate(about)]
    assert hidden == [[name] for n, name in names.items() for _ in range(n)] + [["Ermentrud"]] * 3
    assert not any(rows[i].terms for i in range(len(about), len(rows)))
    # Where every document holds the address, no term can reveal it.
    assert [r.terms for r in private_spans(documents(spark, "Anselma a@mail.example")).collect()] == [[]]


def test_rare_words_far_from_an_entity_stay(spark):
    # Made-up names: one beside the address, one elsewhere in the same text.
    text = "Adelgund, a@mail.example, wrote. " + "word " * 40 + "Of Walburga nothing more is said."
    docs = documents(spark, text, *["word wrote of more nothing"] * 300)
    assert [text[t.start : t.end] for t in private_spans(docs).where("doc_id = 0").first().terms] == ["Adelgund"]


def test_sanitising_keeps_any_column(spark):
    names = ["doc_id", "text", "base_spans", "of_doc", "of_text", "hidden_terms", "text_pieces", "doc_", "spans", "term", "base"]
    # Long, with many rare words near made-up addresses.
    long = " ".join(f"rare{i} r{i}@mail.example" if i % 100 == 0 else f"rare{i}" for i in range(100_000))
    rows = [(1, "é at a@mail.example", *names[2:]), (2, None, *names[2:]), (1, "é at a@mail.example", *names[2:]), (3, long, *names[2:])]
    clean = sanitise(spark.createDataFrame(rows, "doc_id bigint, " + ", ".join(f"{n} string" for n in names[1:]))).collect()
    assert len(clean) == 4 and all(tuple(r)[2:] == tuple(names[2:]) for r in clean)
    texts = {r.doc_id: r.text for r in clean}
    assert texts[2] is None and "@" not in texts[1] + texts[3] and texts[3].count("[EMAIL]") == 1000


def test_languages_of_held_out_documents(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out), per_language=60)
    rows = identify_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    odd = documents(spark, None, "", "12 %", "the of and")
    assert [r.lang_pred for r in identify_languages(odd, model).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    assert [r.doc_id for r in keep_identified(odd, model).collect()] == [3]
    nothing = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(odd, nothing).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_dir):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = score_quality(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id").collect()
    assert sum((r.score >= 0.3) == r.quality for r in rows) > 0.93 * len(rows)
    assert [r.score for r in score_quality(documents(spark, None, ""), labels.limit(0)).collect()] == [0.5, 0.5]


def test_mix_meets_targets(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    mix = mix_sources(docs)
    for r in mix.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) < 0.01 * r.target
    assert mix.where("taken > 3 * size or taken < 0").isEmpty()
    assert sorted(mix.collect()) == sorted(mix_sources(docs).collect())


def test_mix_keeps_a_small_source_beside_a_large_one(spark):
    large = spark.range(200).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 50_000).alias("text"), F.lit("large").alias("source"))
    docs = large.union(spark.createDataFrame([(1000 + i, "a b c d", "small") for i in range(3)], large.schema))
    mix = mix_sources(docs)
    assert [r.taken for r in mix.where("doc_id >= 1000").collect()] == [12, 12, 12]
    assert mix.agg(F.sum("taken")).first()[0] == 200 * 50_000 + 12
    assert take_mix(docs, mix).where("source = 'small'").count() == 9


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d", None), (1, "a b c d", None), (2, None, "x"), (None, "e f", "y")], "doc_id bigint, text string, source string")
    mix = mix_sources(docs)
    assert mix.count() == 4 and mix.where("taken > 3 * size").isEmpty()
    assert take_mix(docs, mix).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def test_apportionment():
    assert block_quotas({"a": 1_000_003}, {"a": [400_000, 100_000]}, 3) == {"a": [800_003, 200_000]}
    assert block_quotas({"a": 14}, {"a": [4, 1, 0]}, 3) == {"a": [11, 3, 0]} and block_quotas({"a": 0}, {"a": [4]}, 3) == {"a": [0]}
    assert sainte_lague([53, 24, 23], 7, [9, 9, 9]) == [3, 2, 2]
    assert sainte_lague([53, 24, 23], 7, [1, 9, 9]) == [1, 3, 3]
    assert target_sizes({"a": 10, "b": 100}, {"a": 5, "b": 1}, 110, 3) == {"a": 30.0, "b": 80.0}


def test_blocks_are_dealt_between_sources(monkeypatch):
    """One shard per source: without the apportionment, no source comes near its target."""
    targets = {"large": 700_001, "middle": 250_000, "tiny": 3, None: 40}
    shards = {"large": [900_000], "middle": [100_000], "tiny": [1], None: [400]}
    assert block_quotas(targets, shards, 3) == {s: [t] for s, t in targets.items()}
    monkeypatch.setattr(source_mix, "sainte_lague", lambda votes, seats, limits: [0] * len(votes))
    assert block_quotas(targets, shards, 3)["large"][0] < 10_000
