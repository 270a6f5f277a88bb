from pyspark.sql import functions as F

from helpwise.llm.url_filter import segmented, segmented_names, verdicts


def test_splits_names_into_likely_words():
    costs = {"free": 2.0, "casino": 3.0, "cas": 4.0, "in": 1.0, "o": 6.0}
    assert segmented("freecasino", costs, 9.0) == ["free", "casino"]
    assert segmented("", costs, 9.0) == []


def test_rules_and_model(spark):
    urls = {
        1: ("http://Shop.COM/a?b", "shop.com", "/a", "com/", "allow"),
        2: ("http://example.com/en/x", "example.com", "/en/x", "example.com/en/", "block"),
        3: ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        4: ("x://a.net/es/#f", "a.net", "/es/", "net/es/", "block"),
        5: ("http://com", "com", "", None, "allow"),
        6: ("http://freecasino.org/win", "freecasino.org", "/win", None, "block"),
        7: ("no address", "", "", None, "allow"),
        8: (None, "", "", None, "allow"),
        9: ("http://bigcom/", "bigcom", "/", None, "allow"),
    }
    others = [(100 + i, f"http://garden{i % 9}.org/tea/{i}", 1) for i in range(80)]
    pages = spark.createDataFrame([*((k, v[0], 1) for k, v in urls.items()), *others], "page_id long, url string, host int")
    got = {r.page_id: tuple(r)[1:5] for r in verdicts(pages).collect()}
    assert {k: got[k] for k in urls} == {k: v[1:] for k, v in urls.items()}
    assert all(got[i][3] == "allow" for i, *_ in others)


def test_rare_words_count(spark):
    urls = [f"http://garden.org/tea/{i % 30}" for i in range(300)] + ["http://poker.org/royal", "http://poker.org/flush", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in verdicts(pages).collect()}
    assert got == {i: "block" if i in (300, 301) else "allow" for i in range(len(urls))}


def test_words_that_go_with_blocked_hosts_block_others(spark):
    """Addresses made up for the test; no listed word is in the last two."""
    urls = [f"http://casino{i}.org/jackpot/bonus/{i}" for i in range(60)] + [f"http://garden{i}.org/tea/leaf/{i}" for i in range(90)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://lucky.org/jackpot/bonus", "http://jackpotbonus.org/"])), "page_id long, url string")
    got = {r.page_id: r.verdict for r in verdicts(pages).collect()}
    assert got == {i: "allow" if 60 <= i < 150 else "block" for i in range(152)}


def test_names_split_by_rare_words_of_a_large_table(spark):
    counts = spark.range(30_000).select(F.concat(F.lit("w"), "id").alias("word"), F.lit(50).alias("times")).union(
        spark.createDataFrame([("oolong", 1), ("teapot", 1)], "word string, times long")
    )
    names = spark.createDataFrame([("oolongteapot",), ("x",), ("é" * 40,)], "name string")
    split = {r.name: r.words for r in segmented_names(names, counts, 1_500_002).collect()}
    assert split["oolongteapot"] == ["oolong", "teapot"] and "".join(split["é" * 40]) == "é" * 40 and split["x"] == ["x"]


def test_no_pages(spark):
    assert verdicts(spark.createDataFrame([], "page_id long, url string")).count() == 0
