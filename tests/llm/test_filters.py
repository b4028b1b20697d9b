"""Secret scans, host rules, URL filters and decontamination, on rows made up for the tests."""

import hashlib
import re

from reviewlens.llm import decontaminate, host_rules, secrets, url_filter

# The credentials below are made up for the test.
ACCESS = "AKIA" + "ABCDEFGH12345678"
KEY = "wJalrXUtnFEMIK7MDENGbPxRfiCYzzzzTESTKEY0"


def test_secret_spans_equal_regular_expressions(spark):
    texts = [None, "", f"é {ACCESS} then {KEY} there", f"alone {KEY}", "token=token:abcdefgh", 'API_key": "abc123" secret=short',
             "00ff" * 8 + " g " + "00ff" * 3, f"password: hunter22 {ACCESS}x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.scan(docs).collect()}
    for k, text in enumerate(texts):
        want = []
        for kind, (_, pattern, _, _) in enumerate(secrets.STRONG):
            for m in re.finditer(pattern, text or ""):
                if kind != 0 or len(m[1]) >= 6:
                    want.append((m.start(), kind, m.end()))
        assert [tuple(s) for s in found[k].strong] == sorted(want)
    kinds = lambda k: [secrets.KINDS[s.kind] for s in found[k].spans]
    assert kinds(2) == ["access", "key"] and kinds(3) == []


def test_every_document_gets_its_count_of_each_kind(spark, scratch_dir):
    # The credentials are made up for the test.
    texts = [None, "", "nothing here", f"{ACCESS} token=abcdefgh secret: hunter22", f"{'00ff' * 8} {ACCESS} {ACCESS}1 {ACCESS}",
             f"password=correcthorse {'ab12' * 6} {'cd34' * 7}", f"é {KEY} {ACCESS}"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in secrets.document_secrets(spark, scratch_dir).collect()}
    patterns = [(kind, pattern) for kind, pattern, _, _ in secrets.STRONG]
    for k, text in enumerate(texts):
        spans = sorted((m.start(), n, m.end()) for n, (kind, pattern) in enumerate(patterns) for m in re.finditer(pattern, text or "")
                       if kind != "assign" or len(m[1]) >= 6)
        assert [found[k][f"n_{kind}"] for kind, _ in patterns] == [sum(s[1] == n for s in spans) for n in range(3)]
        joined = ",".join(f"{patterns[n][0]}:{start}:{end}" for start, n, end in spans)
        assert found[k].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    assert found[6].spans == f"key:2:{2 + len(KEY)},access:{3 + len(KEY)}:{3 + len(KEY) + len(ACCESS)}"


def test_parts_of_a_credential_link_wherever_they_stand(spark):
    address = "https://" + "x" * 242
    cases = [(weak, pad, gap, first) for weak in (KEY, address) for pad in range(0, 400, 19) for gap in (1, 190, 200, 201)
             for first in (True, False)]
    texts = [" " * pad + (weak + " " * gap + ACCESS if first else ACCESS + " " * gap + weak) for weak, pad, gap, first in cases]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [secrets.KINDS[s.kind] for s in r.spans] for r in secrets.scan(docs, scope=200).collect()}
    for k, (weak, _, gap, first) in enumerate(cases):
        kind = ["key" if weak == KEY else "endpoint"] if gap <= 200 else []
        assert found[k] == (kind + ["access"] if first else ["access"] + kind), cases[k]


def test_addresses_and_keys_and_passwords_complete_each_other(spark):
    # The passwords and tokens are made up for the test.
    site, digest = "https://api.example.com/v1", "00ff" * 10
    cases = {f"{site} password: hunter22": ["endpoint", "assign"], f"{site} {KEY}": ["endpoint", "key"],
             f"{digest} 9{site}": ["hex", "endpoint"], f"{site}?token=abcdefgh": ["endpoint", "assign"],
             f"{site}/{KEY} {ACCESS}": ["endpoint", "key", "access"], f"{site} and {site}": [],
             f"{site}/{KEY} {site}": [], f"{site}/{digest} {site}": ["hex"], f"{KEY} password: hunter22": ["assign"],
             f"{site}{' ' * 201}password: hunter22": ["assign"], f"{KEY}{' ' * 201}{site}": []}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: [secrets.KINDS[s.kind] for s in r.spans] for r in secrets.scan(docs).collect()}
    assert found == dict(enumerate(cases.values()))


def test_rule_counts():
    assert host_rules.count_text(None) == (0, 0, 0, 0, 0)
    assert host_rules.count_text("é b\n#|\né b\n\n\n".encode()) == (5, 6, 2, 1, 0)
    assert host_rules.count_text(b"a b c x a b c") == (7, 7, 0, 0, 6)
    assert host_rules.count_text(b"a a a a") == (4, 4, 0, 0, 4)


def test_a_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"w{k}" for k in range(60))
    rows = [(k, good, "fine") for k in range(40)] + [(k, "short", "bad") for k in range(40, 79)]
    rows += [(79, good, "bad"), (80, good, None), (81, None, None)]
    found = host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, site string"), "site")
    assert {r.doc_id for r in found.where("kept").collect()} == {*range(40), 80}


def test_longest_url_rule_wins(spark):
    urls = {"http://a.COM/x": ("com/", "allow"), "https://m.example.com/en/1?q": ("example.com/en/", "block"),
            "http://www.example.com/en/": ("www.example.com/en/", "allow"), "http://x.net/es/1": ("net/es/", "block"),
            "http://x.net/es": (None, "allow"), "http://a.com": (None, "allow"), "no address": (None, "allow"), None: (None, "allow"),
            "http://spam.org/a": (None, "block"), "http://example.com.org/en/": (None, "allow")}
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)] * 2, "page_id long, url string")
    rules = spark.createDataFrame(list(url_filter.SECTION_RULES), "entry string, verdict string")
    blocked = spark.createDataFrame([("spam.org", "block")], "entry string, verdict string")
    found = url_filter.judge(pages, rules, blocked).collect()
    assert len(found) == 2 * len(urls)
    assert {r.page_id: (r.rule, r.verdict) for r in found} == dict(enumerate(urls.values()))


def test_unwanted_hosts_without_a_rule_are_blocked(spark, scratch_dir):
    blocked = ["royal-casino.org", "onlinecasino.org", "m.bet365.org", "partypoker.net", "ads.news.org", "my-pharmacy.org:8080", "buy-pills.org",
               "adult.films.org", "freeporn.net", "site.xxx", "phishing.org", "spam.org"]
    allowed = ["alphabet.org", "essex.org", "oil-spills.org", "downloads.org", "specialists.org", "pornic.org", "spamhaus.org", "royal-casino.com"]
    pages = spark.createDataFrame([(host, f"https://{host}/a/1") for host in blocked + allowed], "page_id string, url string")
    pages.write.parquet(f"{scratch_dir}/pages.parquet")
    found = {r.page_id: r.verdict for r in url_filter.page_verdicts(spark, scratch_dir).collect()}
    assert found == {**dict.fromkeys(blocked, "block"), **dict.fromkeys(allowed, "allow")}


def test_benchmark_passages_are_found_despite_a_replaced_word(spark):
    item = " ".join(f"word{k}" for k in range(30))
    near = item.replace("word15", "other").upper()
    docs = spark.createDataFrame([(1, "before " + item + " after"), (2, near), (3, "word1 word2 word3 word4 only"), (4, None), (4, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.overlaps(docs, benchmark).collect()} == {(1, 7), (2, 7)}
    assert decontaminate.overlaps(docs, benchmark.limit(0)).count() == 0
