"""URL verdicts: given rules against a plain search, mined ones on URLs made up to have a clear pattern."""

from lakelayers.llm.url_rules import RULES, judge


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_given_rules(spark):
    urls = ["http://a.example.com/en/1", "https://www.Example.com/en/x?y#z", "http://x.net/es/", "http://net/fr/a", "http://com", "http://com/", "ftp://a.com?b://c.net/fr/",
            None, "", "no scheme", "://", "http://telecom/", "http://b.org/fr/?u=http://c.com/en/", "http://a.net/es", "x\ny://h.com/p\nq", "http://a.com/" + "z" * 100_000] * 2
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: r for r in judge(pages).collect()}
    assert len(got) == len(urls)
    for k, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        assert (got[k]["host"], got[k]["path"], got[k]["rule"]) == (host, path, rule), url
        assert got[k]["verdict"] == (verdict or got[k]["verdict"]) and got[k]["verdict"] in ("allow", "block")


def test_mined_rules(spark):
    urls = [f"http://s{k % 9}.net/fr/{k}" for k in range(60)] + [f"http://s{k % 9}.com/de/{k}" for k in range(60)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://new.org/fr/1", "http://new.org/de/1"])), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge(pages).collect()}
    assert got[120] == (None, "block") and got[121] == (None, "allow")


def test_segments_and_parameters_anywhere(spark):
    """What tells the verdicts apart stands deep in the path, or in a later parameter."""
    rules = [("known.net", "/a/bad/", "block"), ("known.net", "/a/good/", "allow"), ("known.org", "/x/y/z/b/", "block"), ("known.org", "/x/y/z/g/", "allow")]
    urls = [f"http://known.net/a/{'bad' if k % 2 else 'good'}/{k}" for k in range(80)]
    urls += [f"http://known.org/x/y/z/{'b' if k % 2 else 'g'}/?page={k}&{'ref' if k % 2 else 'id'}=1#top" for k in range(80)]
    # Long paths must not make endless combinations.
    urls += ["http://known.net/a/good/" + "/".join(f"s{chr(97 + k)}" for k in range(26))] * 20
    new = {"http://new.fr/a/bad/1": "block", "http://new.fr/a/good/1": "allow", "http://new.fr/q/?page=2&ref=x": "block", "http://new.fr/q/?page=2&id=x": "allow"}
    pages = spark.createDataFrame(list(enumerate([*urls, *new])), "page_id long, url string")
    got = {r["url"]: (r["rule"], r["verdict"]) for r in judge(pages, rules).collect()}
    assert {u: got[u] for u in new} == {u: (None, v) for u, v in new.items()}


def test_no_url_judged_by_given_rules(spark):
    pages = spark.createDataFrame([(1, "http://b.fr/x", 5), (1, "http://b.fr/x", 5)], "page_id long, url string, _TOKENS int")
    assert [(r["rule"], r["verdict"]) for r in judge(pages.drop("_TOKENS")).collect()] == [(None, "allow")] * 2


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "page_id long, url string")).count() == 0
