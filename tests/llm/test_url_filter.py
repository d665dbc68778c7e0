import math
import random
import re
from collections import Counter, defaultdict

from duskfall.llm import url_filter
from duskfall.llm.url_filter import judge

LABELLED = "host string, path string, bad int"
PAGES = "page_id bigint, url string, host string, rule string"


def test_hosts_paths_and_rules(spark):
    urls = ["http://Example.ORG/es/1?x=/a", "https://a.example.org/en/12#t", "http://example.org/en/2",
            "http://notexample.org/es/1", "ftp://x.com/de/", "http://x.com/fr/a", "http://x.com",
            "x.com/de/1", None, "", "http://b.net?u=http://c.org/", "http://É.org/a\nb", "://org/"]
    pages = spark.createDataFrame([(i, url, "h", "r") for i, url in enumerate(urls)], PAGES)
    none = spark.createDataFrame([], LABELLED)
    found = [tuple(r)[1:] for r in sorted(judge(pages, none).collect())]
    assert found == [
        ("example.org", "/es/1", "example.org/es/", "block"),
        ("a.example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("notexample.org", "/es/1", "org/", "allow"),
        ("x.com", "/de/", "com/de/", "block"), ("x.com", "/fr/a", "com/fr/", "allow"),
        ("x.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("b.net", "", None, "allow"), ("É.org", "/a\nb", "org/", "allow"),
        ("org", "/", "org/", "allow")]
    assert judge(spark.createDataFrame([], PAGES), none).collect() == []


def test_bad_templates_are_rejected_and_small_branches_follow_their_siblings(spark):
    labelled = [("a.net", f"/spam/{i}", 1) for i in range(60)]
    labelled += [("a.net", f"/news/{i}", 0) for i in range(60)]
    labelled += [("b.net", f"/{name}/{i}", 1) for name in "abcdefgh" for i in range(5)]
    labelled += [("c.net", f"/user-{chr(97 + i % 26)}{chr(97 + i // 26)}/p", i % 9 == 0)
                 for i in range(300)]
    labelled += [(None, None, 1), ("a.net", "/news/1", None)]
    labelled = spark.createDataFrame([(h, p, None if b is None else int(b))
                                      for h, p, b in labelled], LABELLED)
    templates, _, levels = url_filter.template_tree(labelled)
    tree = {(r.host, r.place): r.bad_share for r in templates.collect()}
    assert levels == 2 and tree["a.net", "/spam/?"] > 0.8 > 0.2 > tree["a.net", "/news/?"]
    assert [place for host, place in tree if host == "c.net"] == ["/?/?"]
    urls = ["http://a.net/spam/999", "http://a.net/news/999", "http://b.net/a/7", "http://c.net/x/p",
            "http://other.net/spam/1"]
    pages = spark.createDataFrame([(i, url, None, None) for i, url in enumerate(urls)], PAGES)
    assert [r.verdict for r in sorted(judge(pages, labelled).collect())] == [
        "block", "allow", "block", "allow", "allow"]


def test_sections_unlike_the_others_of_a_large_host_stay_apart(spark):
    letters = [chr(97 + i % 26) + chr(97 + i // 26) for i in range(80)]
    labelled = [("good.net", f"/{name}/{i}", 0) for name in letters for i in range(5)]
    labelled += [("good.net", f"/spam/{i}", 1) for i in range(40)]
    labelled += [("bad.net", f"/{name}/{i}", 1) for name in letters for i in range(5)]
    labelled += [("bad.net", f"/news/{i}", 0) for i in range(40)]
    urls = ["http://good.net/spam/999", "http://good.net/aa/9", "http://good.net/new/9",
            "http://bad.net/news/999", "http://bad.net/aa/9", "http://bad.net/new/9"]
    pages = spark.createDataFrame([(i, url, None, None) for i, url in enumerate(urls)], PAGES)
    found = judge(pages, spark.createDataFrame(labelled, LABELLED))
    assert [r.verdict for r in sorted(found.collect())] == [
        "block", "allow", "allow", "allow", "block", "block"]


def plain_tree(labelled, depth):
    """The same tree in plain Python: rejected places, and a function that finds a path's place."""
    split = lambda path: re.sub("^/|/$", "", re.sub("[0-9]+", "*", path)).split("/")
    apart, rows = set(), [(host, split(path), "", bad) for host, path, bad in labelled]

    def down(host, parts, place, level):
        part = parts[level] if level < len(parts) else ""
        return f"{place}/{part if (host, place, part) in apart else '?'}"

    for level in range(depth):
        pages, bad, all_pages, all_bad = Counter(), Counter(), Counter(), Counter()
        for host, parts, place, is_bad in rows:
            key = host, place, parts[level] if level < len(parts) else ""
            pages[key] += 1
            bad[key] += is_bad
            all_pages[key[:2]] += 1
            all_bad[key[:2]] += is_bad
        for key, n in pages.items():
            total, total_bad = all_pages[key[:2]], all_bad[key[:2]]
            share = (total_bad - bad[key] + 10 * total_bad / total) / (total - n + 10)
            if n >= 10 and abs(bad[key] / n - share) > 3 * math.sqrt(share * (1 - share) / n):
                apart.add(key)
        rows = [(host, parts, down(host, parts, place, level), is_bad)
                for host, parts, place, is_bad in rows]
    groups, hosts = defaultdict(list), defaultdict(list)
    for host, _, place, is_bad in rows:
        groups[host, place].append(is_bad)
        hosts[host].append(is_bad)
    mean = sum(bad for *_, bad in labelled) / len(labelled)
    prior = {host: (sum(bad) + 10 * mean) / (len(bad) + 10) for host, bad in hosts.items()}
    rejected = {key for key, bad in groups.items()
                if (sum(bad) + 10 * prior[key[0]]) / (len(bad) + 10) > 0.5}

    def verdict(host, path):
        place = ""
        for level in range(depth):
            place = down(host, split(path), place, level)
        return "block" if (host, place) in rejected else "allow"

    return verdict


def test_equals_a_plain_tree_at_any_depth(spark):
    rng = random.Random(5)
    names = ["spam", "news", "a", "b", "12", "x3", ""]

    def url():
        return rng.choice(["a.net", "b.net"]), "/" + "/".join(rng.choices(names, k=rng.randint(0, 5)))

    labelled = [(host, path, int(("spam" in path) != ("/b/" in path) if rng.random() < 0.9
                                 else rng.random() < 0.5))
                for host, path in (url() for _ in range(3000))]
    asked = sorted({url() for _ in range(1500)})
    pages = spark.createDataFrame([(i, f"http://{host}{path}", None, None)
                                   for i, (host, path) in enumerate(asked)], PAGES)
    found = judge(pages, spark.createDataFrame(labelled, LABELLED)).collect()
    verdict = plain_tree(labelled, 5)
    assert [r.verdict for r in sorted(found)] == [verdict(*page) for page in asked]
    assert {r.verdict for r in found} == {"allow", "block"}


def test_small_bad_branches_below_a_section_lean_on_each_other(spark):
    labelled = [("a.net", f"/x/{name}/{i}", 1) for name in "abcdefgh" for i in range(5)]
    labelled += [("a.net", f"/y{chr(97 + i % 26)}{chr(97 + i // 26)}/p", 0) for i in range(200)]
    urls = ["http://a.net/x/a/9", "http://a.net/x/new/9", "http://a.net/yaa/p"]
    pages = spark.createDataFrame([(i, url, None, None) for i, url in enumerate(urls)], PAGES)
    found = judge(pages, spark.createDataFrame(labelled, LABELLED)).collect()
    assert [r.verdict for r in sorted(found)] == ["block", "block", "allow"]
