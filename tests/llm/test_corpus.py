import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from tidewater.llm import near_dedup
from tidewater.llm.language import count_grams, language_of, learn_languages
from tidewater.llm.lm_score import score_documents
from tidewater.llm.near_dedup import near_duplicates
from tidewater.llm.reply_trees import best_threads, format_threads, read_back
from tidewater.llm.toxicity import learn_toxicity, toxicity_of


def test_the_best_branch_becomes_one_conversation(spark):
    rows = [  # made-up replies; control strings in texts must come back as they were
        (1, None, "user", "hi <|end|> <\\|role|>", 0.0), (2, 1, "assistant", "low", 1.0), (3, 1, "assistant", "best <", 3.0),
        (4, 3, "user", None, 3.0), (5, None, "user", "alone", None), (6, 99, "user", "parent missing", 1.0), (7, 8, "u", "loop", 1.0),
        (8, 7, "u", "loop", 1.0), (None, 1, "u", "no id", 9.0), (3, 1, "assistant", "best <", 3.0),
    ]
    messages = spark.createDataFrame(rows, "message_id long, parent_id long, role string, text string, score double")
    found = {r.root_id: r for r in read_back(format_threads(best_threads(messages))).collect()}
    assert set(found) == {1, 5, 6}
    assert [tuple(t) for t in found[1].turns] == [("user", "hi <|end|> <\\|role|>"), ("assistant", "best <"), ("user", "")]
    assert found[1].loss_texts == ["best <"] and found[5].loss_texts == []
    assert best_threads(messages.limit(0)).count() == 0


def _copies(random, count):
    """Made-up texts: families of near copies, exact copies and unrelated ones."""
    words = [f"w{i}" for i in range(3000)]
    rows = []
    while len(rows) < count:
        base = list(random.choice(words, random.integers(20, 120)))
        for _ in range(int(random.choice([1, 1, 2, 12]))):
            text = list(base)
            for at in random.integers(0, len(text), random.integers(0, 4)):
                text[at] = str(random.choice(words))
            rows.append((len(rows), " ".join(text)))
    return rows


@pytest.mark.parametrize("block", [1000, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    monkeypatch.setattr(near_dedup, "PIVOTS", 2)
    rows = [*_copies(np.random.default_rng(8), 150), (1000, None), (1001, " "), (1002, "Two words"), (1003, "two WORDS")]
    sets = {}
    for key, text in rows:
        w = (text or "").lower().split()
        sets[key] = set(zip(*(w[i:] for i in range(4)))) if len(w) >= 4 else {tuple(w)} if w else set()
    group = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, mark string")
    found = near_duplicates(docs, shingle=4).collect()
    assert {tuple(row) for row in found} == {(k, len(sets[k]), g, g == k) for k, g in group.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_scores_add_up(spark, texts):
    test = F.coalesce(F.col("doc_id") == 5, F.lit(False))
    rows = {row.doc_id: row for row in score_documents(texts, test, bytes_per_shard=3000).collect()}
    assert len(rows) == texts.count()
    words = {r.doc_id: [*(r.text or "").lower().split(), "</s>"] for r in texts.collect()}
    counts = Counter(w for key, ws in words.items() if key != 5 for w in ws)
    total = sum(counts.values())
    for key, row in rows.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words[key])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words[key]), sum(counts[w] > 0 for w in words[key]), total)
        assert row.base_score == pytest.approx(base)
    assert rows[5].held_out and rows[5].score > rows[5].base_score  # a copy of it was learned
    assert score_documents(texts.limit(0), test).count() == 0


def test_languages_are_told_apart(spark):
    random = np.random.default_rng(2)
    parts = {"aa": ["ka", "to", "mi", "ne"], "bb": ["sch", "ein", "ung", "ver"]}
    rows = [(lang, " ".join("".join(random.choice(p, random.integers(1, 5))) for _ in range(30))) for lang, p in parts.items() for _ in range(60)]
    table = spark.createDataFrame([*rows, (None, "katomi"), ("aa", None)], "lang string, text string")
    model = learn_languages(table)
    tests = [("aa", "katomineka nemitoka"), ("bb", "verscheinung einung"), ("und", None), ("und", ""), ("und", "12 !?")]
    found = spark.createDataFrame(tests, "want string, text string").select("want", language_of(spark, model).alias("f")).collect()
    assert all(row.want == row.f.lang and 0 <= row.f.score <= 1 for row in found)
    nothing = learn_languages(table.limit(0))
    assert table.select(language_of(spark, nothing)["lang"].alias("l")).where("l != 'und'").count() == 0


def test_texts_in_languages_that_were_not_learned_are_dropped(spark):
    english = "the tide comes in twice a day and the boats wait for it in the harbour while people on the quay talk about weather and fish".split()
    german = "die flut kommt zweimal am tag und die boote warten im hafen auf sie während leute am kai über wetter und fische reden".split()
    random = np.random.default_rng(4)
    rows = [(lang, " ".join(random.choice(words, 20))) for lang, words in (("en", english), ("de", german)) for _ in range(60)]
    others = [  # no language is given for these, so they teach nothing
        (None, "la marea sube dos veces al día y los barcos esperan en el puerto mientras la gente habla del tiempo"),
        (None, "прилив приходит дважды в день и лодки ждут его в гавани"),
    ]
    docs = spark.createDataFrame([*rows, *others], "lang string, text string")
    kept = keep_known_languages(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == sorted(rows)


def test_a_small_language_keeps_its_words(spark):
    large = spark.createDataFrame([("aa", " ".join(f"{a}{b}" for a in ("ka", "to", "mi") for b in ("ne", "ro", "su")))], "lang string, text string")
    small = spark.createDataFrame([("bb", "schein verung schein verung")], "lang string, text string")
    model = learn_languages(large.withColumn("text", F.repeat(F.concat("text", F.lit(" ")), 1000)).union(small), least_share=0.01)
    assert {"schein", "verung", "kane"} <= set(model.words)


def test_toxic_texts_are_found_among_unseen_ones(spark):
    random = np.random.default_rng(6)
    words = [f"plain{i}" for i in range(200)]
    rows = []
    for i in range(900):
        toxic = i % 4 == 0
        text = list(random.choice(words, 40)) + ["vile" + str(random.choice(words))] * toxic  # a made-up insult with changing ends
        rows.append((i, " ".join(text), int(i % 3 > 0), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    chain = learn_toxicity(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "quality", "toxic"), ["quality", "toxic"])
    unseen = table.where("doc_id >= 600").withColumn("found", toxicity_of(spark, chain)["toxic"] >= 0.5)
    assert unseen.where("found != (toxic = 1)").count() <= 3
    blank = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity_of(spark, chain)["toxic"]).collect()
    assert blank[0] == blank[1] and blank[0][0] < 0.5


def test_counts_of_word_parts_equal_a_plain_count():
    words = ["tide", "é", "漢字", "aa", "tidewater"]
    counts = np.array([[1, 0], [2, 5], [0, 7], [3, 3], [1, 1]])
    expected = Counter()
    for word, row in zip(words, counts.tolist()):
        parts = [*word, *(f"<{word}>"[i : i + n] for n in (2, 3, 4, 5) for i in range(len(word) + 3 - n))]
        for part in parts:
            expected.update({(part, at): times for at, times in enumerate(row)})
    found = {(part, at): n for parts, rows in count_grams(words, counts) for part, row in zip(parts, rows) for at, n in enumerate(row)}
    assert found == dict(expected)


def test_number_signs_are_no_letters(spark):
    rows = [(i, "the house and the garden", "en") for i in range(20)] + [(20 + i, "das Haus und der Garten", "de") for i in range(20)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    signs = spark.createDataFrame([("½ ² ②",), ("½x the",), ("12",), (None,)], "text string")
    assert [r[0] == "und" for r in signs.select(language_of(spark, model)["lang"]).collect()] == [True, False, True, True]


def test_the_pipeline_keeps_clean_documents_and_encodes_them(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    found = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = found.collect()
    assert found.columns == ["doc_id", "ids", "ends"] and len(texts) / 3 < len(rows) < len(texts)
    assert len({r.doc_id for r in rows}) == len(rows)
    assert all(r.ends[-2] == len(texts[r.doc_id]) or r.ends[-1] == len(texts[r.doc_id]) for r in rows)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    chain = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    assert [r[0] for r in docs.select(toxicity_of(spark, chain)["toxic"]).collect()] == [0.5, 0.5]
    assert docs.limit(0).select(toxicity_of(spark, chain)).count() == 0
