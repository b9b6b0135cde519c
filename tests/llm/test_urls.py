from wellcast.llm.urls import judge_urls

RULES = [("com/", "allow"), ("shop.com/en/", "block"), ("www.shop.com/en/", "allow"), ("net/es/", "block")]
URLS = [
    ("HTTP://M.Shop.COM/en/x?y#z", "m.shop.com", "/en/x", "shop.com/en/", "block"),
    ("http://a.www.shop.com/en/", "a.www.shop.com", "/en/", "www.shop.com/en/", "allow"),
    ("http://shop.com/EN/", "shop.com", "/EN/", "com/", "allow"),
    ("http://workshop.com/en/", "workshop.com", "/en/", "com/", "allow"),
    ("http://x.net/es/a b\n", "x.net", "/es/a b\n", "net/es/", "block"),
    ("http://x.net?/es/", "x.net", "", None, "allow"),
    ("http://net/es", "net", "/es", None, "allow"),
    ("no scheme.com/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("a://b://net/es/", "b:", "//net/es/", None, "allow"),
]


def test_longest_fitting_rule_decides(spark):
    pages = spark.createDataFrame([(k, u, "old") for k, (u, *_) in enumerate(URLS * 2)], "id int, url string, host string")
    found = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()
    assert len(found) == 2 * len(URLS)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[r.id % len(URLS)][1:]


def test_many_rules_have_no_false_hits(spark):
    rules = [(f"h{k}.org/p{k}/", "block") for k in range(20000)]
    pages = [(k, f"http://h{k}.org/p{k + k % 2}/") for k in range(4000)]
    found = judge_urls(spark.createDataFrame(pages, "id int, url string"), spark.createDataFrame(rules, "rule string, verdict string"))
    assert {r.id for r in found.where("verdict = 'block'").collect()} == set(range(0, 4000, 2))


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.b/c")], "id int, url string")
    assert judge_urls(pages, rules).first().verdict == "allow"
    assert judge_urls(pages.limit(0), rules).count() == 0
