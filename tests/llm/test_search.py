import numpy as np

from pyspark.sql import functions as F

from tidewater.llm import decontaminate, url_rules
from tidewater.llm.decontaminate import ItemIndex, leaked_items, whole_items
from tidewater.llm.url_rules import judge_urls
from tidewater.llm.vector_search import scaled, top_inner_products


def test_top_lists_equal_a_full_comparison(spark):
    random = np.random.default_rng(1)
    vectors = {i: random.integers(-3, 4, 6).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)}  # ties
    rows = spark.createDataFrame([*vectors.items(), (900, None), (None, [1] * 6), (901, [1, 2])], "vec_id long, vector array<long>")
    found = top_inner_products(rows.where("vec_id % 20 = 0"), rows, 5, query_block=7, row_block=11).collect()
    expected = set()
    for q in range(0, 340, 20):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])}
    assert {tuple(row) for row in found} == expected
    assert top_inner_products(rows.limit(0), rows, 5).count() == 0


def test_vectors_with_gaps_take_no_part(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.0001]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None)], "i int, v array<float>")
    assert [r[0] for r in rows.orderBy("i").select(scaled("v", 1024)).collect()] == [[512, -1], None, None, None]


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("shop.com", "/a/", "block"), ("x.shop.com", "/a/", "allow"), ("x.shop.com", "/a/b", "block"),
             ("org", "/", "block"), ("org", "/", "allow"), (None, "/", "block")]
    urls = {
        "http://shop.com/a/1": "shop.com/a/", "HTTP://WWW.Shop.COM/a/": "shop.com/a/", "http://shop.com/b?u=/a/": "com/",
        "http://y.x.shop.com/a/c": "x.shop.com/a/", "http://x.shop.com/a/b#c": "x.shop.com/a/b", "http://workshop.com/a/": "com/",
        "http://com": None, "http://shop.com.au/a/": None, "no address": None, None: None, "http://a.org/x": "org/",
    }
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)] * 2, "page_id int, url string, host string")
    rows = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), "allow").collect()
    assert len(rows) == 2 * len(urls)
    found = {row.page_id: row for row in rows}
    assert [found[i].rule for i in range(len(urls))] == list(urls.values())
    blocked = {"shop.com/a/", "x.shop.com/a/b", "org/"}
    assert all(row.verdict == ("block" if row.rule in blocked else "allow") for row in rows)


def test_rules_reach_all_hosts_however_the_runs_are_cut(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "RUN", 7)
    random = np.random.default_rng(6)
    # most hosts stand below one parent, and some names continue others without a dot between
    tail = ["users.example.com"] * 6 + ["example.com", "example-a.com", "com", "org"]
    hosts = [".".join([*random.choice(["a", "b", "a-", "ab", ""], random.integers(0, 4)), random.choice(tail)]) for _ in range(600)]
    rules = {(host, path) for host in [*hosts[:40], *tail] for path in random.choice(["/", "/x/", "/x/y"], 2)}
    pages = [(i, f"http://{host}{random.choice(['/x/y', '/x/', '/z'])}") for i, host in enumerate(hosts)]
    expected = {}
    for i, url in pages:
        host, path = url[7:].split("/", 1)
        fits = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}") and f"/{path}".startswith(rule[1])]
        expected[i] = "".join(max(fits, key=lambda rule: (len(rule[0]), len(rule[1])))) if fits else None
    table = spark.createDataFrame([(*rule, "block") for rule in rules], "host string, path string, verdict string")
    found = judge_urls(spark.createDataFrame(pages, "page_id int, url string"), table).collect()
    assert len(found) == len(pages) and {row.page_id: row.rule for row in found} == expected


def _items(random, count):
    words = [f"w{i}" for i in range(400)]
    return [(i, " ".join(random.choice(words, random.integers(6, 30))), " ".join(random.choice(words, 4))) for i in range(count)]


def test_search_finds_every_item_above_the_threshold():
    random = np.random.default_rng(3)
    index = ItemIndex(_items(random, 150))
    for _ in range(200):
        rows = random.choice(len(index.rows), 120)
        scores = np.zeros(len(index.keys))
        for row in np.unique(rows):
            items, values = index.postings[row]
            scores[items] += values
        found = index.search(rows, 0.4)
        assert set(found) == set(np.flatnonzero(scores >= 0.4 - 1e-6).tolist())


def test_leaks_need_question_and_answer(spark):
    random = np.random.default_rng(4)
    items = _items(random, 60)
    noise = " ".join(f"n{i}" for i in range(500))
    docs = [(1, f"{noise} {items[7][1]} {items[7][2]} {noise}"), (2, f"{noise} {items[7][1]} {noise}"), (3, None), (4, ""), (5, noise),
            (6, f"{items[9][1].upper()}, {items[9][2]}.")]
    docs = spark.createDataFrame(docs, "doc_id int, text string")
    table = spark.createDataFrame([*items, (None, "a", "b"), (99, None, None)], "item_id long, question string, answer string")
    found = {row.doc_id: [leak.item_id for leak in row.leaks] for row in docs.withColumn("leaks", leaked_items(spark, table)).collect()}
    assert found == {1: [7], 2: [], 3: [], 4: [], 5: [], 6: [9]}
    assert docs.withColumn("leaks", leaked_items(spark, table.limit(0))).where("size(leaks) > 0").count() == 0


def test_scores_do_not_depend_on_how_items_are_dealt(spark, monkeypatch):
    random = np.random.default_rng(8)
    items = [*_items(random, 50), (50, " ".join(random.choice([f"w{i}" for i in range(400)], 700)), "")]
    docs = [(i, f"{items[i][1]} {items[i][2]} x y z") for i in range(0, 51, 5)]
    docs = spark.createDataFrame(docs, "doc_id int, text string")
    table = spark.createDataFrame(items, "item_id long, question string, answer string")

    def found():
        rows = docs.select("doc_id", F.explode(leaked_items(spark, table)).alias("leak")).select("doc_id", "leak.*").collect()
        return {(row.doc_id, row.item_id): round(row.score, 9) for row in rows}

    index = ItemIndex(items)
    by_one_index = {(row.doc_id, leak[0]): round(leak[1], 9) for row in docs.collect() for leak in index.leaks(row.text.encode())}
    assert {(i, i) for i in range(0, 51, 5)} <= set(by_one_index)
    assert found() == by_one_index
    monkeypatch.setattr(decontaminate, "ITEMS_PER_INDEX", 12)
    assert found() == by_one_index


def test_a_partial_quote_of_an_item_without_answer_is_found(spark):
    items = [(key, f"{question} {answer}") for key, question, answer in _items(np.random.default_rng(5), 60)]
    words = items[7][1].split()
    most, little = (" ".join(words[: int(len(words) * share)]) for share in (0.75, 0.3))
    docs = spark.createDataFrame([(1, f"before {most} after"), (2, f"before {little} after")], "doc_id int, text string")
    table = whole_items(spark.createDataFrame([*items, (99, None)], "item_id long, text string"))
    found = {row.doc_id: [leak.item_id for leak in row.leaks] for row in docs.withColumn("leaks", leaked_items(spark, table)).collect()}
    assert found == {1: [7], 2: []}
