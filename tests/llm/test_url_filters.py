from tallyflow.llm import url_filters

URLS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no scheme/here": ("", "", None, "allow"),
    "http://Sub.EXAMPLE.org/en/12?q=1": ("sub.example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/2": ("notexample.org", "/es/2", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://a.com/fr/cheap-pills": ("a.com", "/fr/cheap-pills", "com/fr/", "allow"),
    "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
    "http://a.com/de#x": ("a.com", "/de", None, "allow"),
    "http://cheap-pills.net/": ("cheap-pills.net", "/", None, "block"),
    "http://cheap-cheap.net/": ("cheap-cheap.net", "/", None, "allow"),
    "http://spammer.net/xxxl": ("spammer.net", "/xxxl", None, "allow"),
    "http://a.net/x?u=http://b.org/es/xxx": ("a.net", "/x", None, "block"),
    "://É.Com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
}


def test_hosts_paths_rules_and_words(spark):
    rows = [(i, u, "ignored") for i, u in enumerate(URLS)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    got = url_filters.judge_urls(pages).collect()
    assert len(got) == len(rows)
    urls = list(URLS)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[urls[r.page_id]], urls[r.page_id]
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def test_terms_and_rules_are_parameters(spark):
    pages = spark.createDataFrame([(1, "http://a.b/red-blue"), (2, "http://a.b/red-green")], "page_id long, url string")
    got = url_filters.judge_urls(pages, rules={"a.b/red-g": "allow"}, strict=("green",), soft=("red", "blue"), soft_limit=3)
    assert {(r.page_id, r.verdict, tuple(r.terms)) for r in got.collect()} == {(1, "allow", ("blue", "red")), (2, "allow", ("green", "red"))}
