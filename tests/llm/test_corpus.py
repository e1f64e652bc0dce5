"""Corpus jobs on small made-up rows: against brute force, round trips and odd inputs."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from poolcast.llm import attribution, bpe, chat, decontam, langid, neardup, quality, surrogates, toxicity
from poolcast.llm import fingerprint as fp

DOCS = "doc_id long, text string, lang string"
# Made-up texts: null, empty, blank, very long, repeated and ordinary ones.
ODD = [(1, None, None), (2, "", "en"), (3, " \n\t", "en"), (4, "word " * 50_000, "en"), (5, "one two", None),
       (5, "one two", None), (6, "one two", "en"), (None, "one two", "en")]


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_components(rows: list[tuple]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    best = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


def test_near_duplicates_match_brute_force(spark):
    base = [f"w{i}" for i in range(90)]
    rows = list(ODD)
    for k in range(120):  # copies of one text, each with one to four words changed
        words = list(base)
        for j in range(1 + k % 4):
            words[(k * 7 + j * 23) % 90] = f"x{k}-{j}"
        rows.append((100 + k, " ".join(words), "en"))
    got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    want = brute_components(rows)
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert all(r.kept == (r.component_id == r.doc_id) for r in got if r.doc_id is not None)
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id}[4] == 1


def test_differences_from_a_hub_lose_no_link(spark):
    """Made-up sets that no earlier pass has linked: some near the hub, some near each other only."""
    rng = np.random.default_rng(5)
    hub = rng.integers(0, 2**62, 100)
    sets = {0: hub}
    for family in range(6):
        text = np.concatenate([hub[:100 - 11 * family], rng.integers(0, 2**62, 11 * family)])
        for i in range(8):
            kept = rng.permutation(text)[:100 - 2 * i]
            sets[1 + 8 * family + i] = np.concatenate([kept, rng.integers(0, 2**62, i)])
    rows = [(i, np.sort(s).tolist(), neardup._packed(neardup._minima(s.astype(np.uint64))[None])[0].tolist())
            for i, s in sets.items()]
    table = spark.createDataFrame(rows, "id long, shingles array<long>, packed array<long>")
    crowded = table.where("id > 0").selectExpr("0L as hub", "id as a", "id as component", "0L as hub_component")
    pairs = neardup._pairs_around_hubs(crowded, table, table.withColumnRenamed("id", "class_id"))
    links = neardup._confirmed(pairs, table).collect()

    def groups(linked: list[tuple]) -> dict[int, int]:
        best = {i: i for i in sets}
        for _ in sets:
            for a, b in linked:
                best[a] = best[b] = min(best[a], best[b])
        return best

    true = [(a, b) for a in sets for b in sets if a > b
            and 100 * len({*sets[a]} & {*sets[b]}) >= 75 * len({*sets[a]} | {*sets[b]})]
    assert len({*groups(true).values()}) > 1
    assert groups([(r.a, r.b) for r in links]) == groups(true)


def test_repeated_rows_and_copies_without_an_id_stay_once(spark):
    import corpus_pipeline

    # Made-up documents: one delivered twice, copies without an id, and one id with two texts.
    rows = [(1, "a b c d e f", "en"), (1, "a b c d e f", "en"), (None, "a b c d e f", "en"), (None, "g h i j k l", "en"),
            (None, "g h i j k l", "en"), (None, "g  h i j k l", "en"), (2, "m n o p q r", "en"), (2, "s t u v w x", "en")]
    got = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted((r.doc_id or 0, " ".join(r.text.split())) for r in got) == [
        (0, "g h i j k l"), (1, "a b c d e f"), (2, "m n o p q r"), (2, "s t u v w x")]


def test_near_duplicates_of_nothing(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_bpe_equals_tiktoken_and_decodes_to_the_text(spark):
    codec = bpe.Codec.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = [None, "", "  two  spaces \n\n next", "a" * 3000, "=-" * 400, "don't I'LL", "日本語 テキスト", " x \x1cy", "é" * 99]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = rows.select("i", bpe.encode_and_decode(spark, codec, "text").alias("t")).orderBy("i").collect()
    for text, row in zip(texts, got):
        assert row.t.ids == encoding.encode_ordinary(text or "")
        assert bytes(row.t.decoded) == (text or "").encode()


def test_the_last_stage_keeps_the_token_ids(spark):
    import corpus_pipeline

    codec = bpe.Codec.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    got = corpus_pipeline.STAGES[-1][1](spark, spark.createDataFrame([(1, "two words", "en"), (2, None, "en")], DOCS), "").collect()
    assert {r.doc_id: (r.ids, r.n_tokens) for r in got} == {1: (ids := encoding.encode_ordinary("two words"), len(ids)), 2: ([], 0)}


def test_chat_round_trip(spark):
    # Made-up turns with control strings, out of order, with a null text and neighbours of one role.
    rows = [(1, 2, "assistant", "b<|im_end|>\n"), (1, 1, "user", "</s>[INST] <\\|im_sep|> é"), (1, 3, "assistant", None),
            (2, 0, "a\nb", "x"), (3, None, None, "<|im_sep|>")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {r.conv_id: r for r in made.select("conv_id", chat.read_turns().alias("t"), chat.loss_texts().alias("l")).collect()}
    assert [tuple(t) for t in got[1].t] == [("user", rows[1][3]), ("assistant", rows[0][3]), ("assistant", "")]
    assert got[1].l == [rows[0][3], ""] and [tuple(t) for t in got[2].t] == [("a\nb", "x")]
    assert [tuple(t) for t in got[3].t] == [("", "<|im_sep|>")]


def test_fingerprints_add_up(spark):
    lanes = fp.fingerprint_lanes
    assert (lanes("a b\nlonger line") == lanes("longer line\na b")).all()
    assert (lanes("one\ntwo") - lanes("two") == lanes("one")).all() and not lanes(None).any()
    rows = spark.createDataFrame([("the same words here", "the same words there"), (None, ""), ("abcdefgh", "12345678")], "a string, b string")
    near = [r[0] for r in rows.select(fp.likeness(fp.fingerprint("a"), fp.fingerprint("b"))).collect()]
    assert 0.5 < near[0] < 1 and near[1] == 1 and near[2] < 0.5


def test_long_repetitive_texts_are_alike(spark):
    long = "word " * 40_000
    rows = spark.createDataFrame([(long, long[:130_000] + "other " * 11_000)], "a string, b string")
    assert rows.select(fp.likeness(fp.fingerprint("a"), fp.fingerprint("b"))).first()[0] > 0.5


def test_section_tokens_follow_the_rule(spark):
    import numpy as np

    spans, sections = np.array([3, 9, 10]), np.array([4, 10])
    assert attribution.attribute(spans, sections, "first")[0].tolist() == [2, 1]
    assert attribution.attribute(spans, sections, "most")[0].tolist() == [1, 2]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = spark.createDataFrame(ODD, DOCS).select(attribution.section_tokens(spark, ranks, "text").alias("c")).select("c.*")
    assert all(r.n_tokens == sum(r.section_tokens) for r in rows.collect())


def test_leaks_with_other_numbers_and_names(spark):
    # Made-up question and documents.
    item = "Alice bought 12 kg of apples and gave 3 kg to Bob before the market closed, how many kg does Alice have left"
    changed = item.replace("Alice", "Maria").replace("12", "40").replace("Bob", "Peter")
    docs = spark.createDataFrame([*ODD, (10, "before. Then " + changed + " and after", "en"), (11, item, "en"),
                                  (12, "Apples are sold by the kg at the market", "en")], DOCS)
    items = spark.createDataFrame([(1, item), (2, None), (3, "short one")], "item_id int, text string")
    got = {r.doc_id: r.changed for r in decontam.find_leaks(docs, items).collect()}
    assert got == {10: True, 11: False}


def test_leaks_do_not_depend_on_the_rest_of_the_document(spark):
    # Made-up item and document; the headings capitalise every word that starts a sentence of the item.
    item = "The dog ran home. Later it slept there. Then rain fell hard. Soon everyone woke up. Nobody went outside again"
    headings = "what The end and Later on and Then some and Soon enough and Nobody else"
    docs = spark.createDataFrame([(1, f"{headings}. {item}. {headings}", "en"), (2, headings, "en")], DOCS)
    got = decontam.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).collect()
    assert [(r.doc_id, r.coverage, r.changed) for r in got] == [(1, 1.0, False)]


def test_a_long_passage_of_an_item_is_a_leak(spark):
    # Made-up item of 300 words; one document quotes 200 of them, one a question at its end, one only a few words.
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    docs = spark.createDataFrame([(1, " ".join(words[50:250]), "en"), (2, "so " + " ".join(words[-15:]), "en"),
                                  (3, " ".join(words[20:30]), "en")], DOCS)
    got = decontam.find_leaks(docs, spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")).collect()
    assert {r.doc_id: round(r.coverage, 2) for r in got} == {1: 0.66, 2: 0.04}


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up personal data.
    text = "Mr. John Smith, Frau Anna Smith: j.s@mail.example.org, +1 (469) 555-3334 or +1-469-555-3334, 10.1.2.3"
    mails = " ".join(f"{c}@b.example.org" for c in "abcdefghijklmnopqrstuvwxyz")
    rows = spark.createDataFrame([*ODD, (7, text, "en"), (8, "again j.s@mail.example.org", "en"), (9, mails, "en")], DOCS)
    got = {r.doc_id: r for r in surrogates.replace_personal_data(rows, "key").collect()}
    assert got[1].text is None and got[4].text == ODD[3][1] and got[4].n_replaced == 0
    new = got[7].text
    assert not any(x in new for x in ("Smith", "469", "j.s@", "10.1.2.3")) and new.startswith("Mr. ") and "Frau " in new
    mail = next(w for w in new.split() if "@" in w).rstrip(",")
    assert got[8].text == f"again {mail}" and len(set(got[9].text.split())) == 26
    phones = [hashlib.md5("".join(c for c in p if c.isdigit()).encode()).digest() for p in
              (new[new.index("+1 ("):].split(" or ")[0], new.split(" or ")[1].split(",")[0])]
    assert phones[0] == phones[1]


def replaced(spark, texts: list[str]) -> list[str]:
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key")
    return [r.text for r in rows.orderBy("doc_id").collect()]


def test_whole_names_and_national_phone_numbers_are_replaced(spark):
    # Made-up names and numbers.
    names = ["Señor Juan García López", "Mr. John Paul Smith", "Señora García-López", "Herr Dr. Jan von der Heide", "Mr. J. R. O'Brien",
             "Mr. SMITH", "Господин Пётр Ильич Чайкин"]
    phones = ["(469) 555-3334", "469-555-3334", "0171 2345678", "030/1234567 89", "06 12 34 56 78", "8 (495) 123-45-67"]
    kept = ["on 01-02-2024 12 of 0.123456789 and 1 000 000", "see Lee (1999) 25 100-110", "10 200 300 4000 or 2024-01-02 10"]
    got = replaced(spark, [f"with {x}, then" for x in names + phones] + kept)
    for old, new in zip(names, got):
        words = [w for w in old.replace("-", " ").replace("'", " ").split()[1:] if w not in ("Dr.", "von", "der")]
        assert not set(words) & set(new.replace("-", " ").replace("'", " ").replace(",", "").split()), (old, new)
        assert new.startswith(f"with {old.split()[0]} ") and new.endswith(", then")
    assert "Herr Dr. " in got[3] and " von der " in got[3]
    assert got[1].split()[-2].lower() == got[5].split()[-2].lower()  # one surname in both
    for old, new in zip(phones, got[len(names):]):
        assert old not in new and [c.isdigit() for c in new] == [c.isdigit() for c in f"with {old}, then"]
    assert got[-len(kept):] == kept


def test_people_with_one_surname_stay_different(spark):
    # Made-up names.
    given = ["Al", "Bo", "Cy", "Ed", "Guy", "Ian", "Jim", "Ken", "Lee", "Max", "Ned", "Oz", "Pat", "Ray", "Sam", "Tom", "Ugo", "Vic", "Wes", "Zed"]
    got = replaced(spark, [f"Mr. {g} Smith" for g in given])
    assert len(set(got)) == len(given) and len({g.split()[-1] for g in got}) == 1


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up texts in two invented languages; toxic ones hold one bad word, poor ones repeat a word.
    rows = []
    for i in range(600):
        words = [("tra", "lom", "ven", "sil")[(i * k) % 4] + ("a", "o")[i % 2] + str("xyzw"[k % 4]) for k in range(1, 30)]
        toxic, good = int(i % 5 == 0), int(i % 3 > 0)
        if toxic:
            words[i % 20] = "vileword"
        text = " ".join(words if good else words[:1] * 30 + ["|", "###"] * 5)
        rows.append((i, text + (" vileword" if toxic else ""), ("aa", "oo")[i % 2], toxic, good))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int").cache()


@pytest.mark.parametrize("label, module, score", [("toxic", toxicity, toxicity.toxicity_score),
                                                  ("quality", quality, quality.quality_score)])
def test_classifiers_on_held_out_rows(spark, labelled, label, module, score):
    model = module.train(labelled, labelled.where("doc_id % 4 > 0").select("doc_id", label), label_col=label)
    right = labelled.where("doc_id % 4 = 0").select(((score(spark, model, "text") >= 0.3).cast("int") == F.col(label)).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.95
    odd = spark.createDataFrame(ODD, DOCS).select(score(spark, model, "text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)


def test_only_labelled_texts_are_shuffled_for_toxicity(spark):
    # Made-up texts, of which every tenth has a label; its id is of another integer type.
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('some text ', id) AS text", "'aa' AS lang")
    labels = spark.range(0, 400, 10).selectExpr("cast(id AS int) AS doc_id", "cast(id % 20 = 0 AS int) AS toxic")
    joined, write = [], toxicity.materialize
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "materialize", lambda df, purpose: joined.append(df) or write(df, purpose))
        toxicity.train(docs, labels)
    plan = joined[0]._jdf.queryExecution().executedPlan().toString()
    assert joined[0].count() == 40
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan and "may_have_label" in plan


def test_every_labelled_text_counts_for_toxicity(spark):
    # Made-up texts; every third holds one bad word and is toxic.
    rows = [(i, f"word{i % 50} plain text" + (" badword" if i % 3 == 0 else ""), "aa", int(i % 3 == 0)) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    seen = []
    taught, counted = toxicity._taught, toxicity._word_counts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_word_counts", lambda texts: seen.append(texts.count()) or counted(texts))
        patch.setattr(toxicity, "_taught", lambda texts, *rest: seen.append(texts.count()) or taught(texts, *rest))
        patch.setattr(toxicity.ToxicityModel, "calibrate", lambda self, counts: seen.append(sum(c[2] for c in counts)))
        model = toxicity.train(docs, docs.select("doc_id", "toxic"))
    words, texts, calibrated = seen
    assert words == texts and texts + calibrated == 9000 and texts > 6000
    got = docs.limit(300).select("toxic", toxicity.toxicity_score(spark, model, "text").alias("s")).collect()
    assert all((r.s >= 0.3) == (r.toxic == 1) for r in got)


def test_language_codes(spark, labelled):
    model = langid.train(labelled.where("doc_id % 4 > 0"))
    got = labelled.where("doc_id % 4 = 0 and quality = 1").select("lang", langid.identify(spark, model, "text").alias("l")).collect()
    assert sum(r.lang == r.l.lang_pred for r in got) > 0.95 * len(got)
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",)], "text string").select(langid.identify(spark, model, "text").alias("l"))
    assert {r.l.lang_pred for r in odd.collect()} == {"und"}
    codes = langid.codewords(30)
    assert min((codes[i] != codes[j]).sum() for i in range(30) for j in range(i)) >= 10


def test_classifiers_without_anything_to_learn(spark, tmp_path):
    from poolcast.llm import queries

    docs = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int, quality int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for job in (queries.document_toxicity, queries.document_quality, queries.document_languages):
        assert job(spark, str(tmp_path)).count() == 0
    rows = spark.createDataFrame(ODD, DOCS)
    none = docs.select("doc_id", "toxic")
    assert toxicity.train(rows, none) is None
    assert {r.l.lang_pred for r in rows.select(langid.identify(spark, None, "text").alias("l")).collect()} == {"und"}


def test_quality_votes_match_exact_cosines():
    import numpy as np

    rng = np.random.default_rng(1)
    rows, labels = rng.random((80, 90)).astype(np.float32), rng.integers(0, 2, 80)
    model = quality.QualityModel(rows, labels)
    for row, score in zip(rows[:20] + 0.1, model.scores(rows[:20] + np.float32(0.1))):
        own = model.project(row[None].astype(np.float32))[0].astype(float)
        cosines = sorted(((float(np.dot(own, v)), int(y)) for v, y in zip(model.vectors, labels)), reverse=True)[:quality.NEIGHBOURS]
        votes = [(max(c, 1e-6) ** 4, y) for c, y in cosines]
        assert abs(sum(w for w, y in votes if y) / sum(w for w, _ in votes) - score) < 1e-3


def test_columns_named_like_helpers_stay(spark):
    import corpus_pipeline

    rows = spark.createDataFrame([(1, "Mr. John Smith wrote", 5, 6, 7), (None, "one two three", 8, 9, 10)],
                                 "doc_id long, text string, _id int, _key int, _attempts int")
    got = surrogates.replace_personal_data(rows, "key").drop("text", "n_replaced").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 5, 6, 7), (None, 8, 9, 10)]
    assert corpus_pipeline.without_near_duplicates(spark, rows, "").columns == rows.columns


def test_a_benchmark_item_without_an_id_goes(spark, tmp_path):
    import corpus_pipeline

    # Made-up item.
    item = "the small grey cat sat on the old red mat while the rain fell on the quiet town below the hill"
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item, "en"), (None, "something else entirely", "en"), (3, item, "en")], DOCS)
    assert [r.text for r in corpus_pipeline.without_benchmark_items(spark, docs, str(tmp_path)).collect()] == ["something else entirely"]
