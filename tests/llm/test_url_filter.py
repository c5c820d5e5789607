import random

import pytest

from starhouse.llm.url_filter import classify_urls, store_rules
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, create_df

RULE_SCHEMA = "host string, path string, verdict string"


def find_longest_match(
    rules: dict[tuple[str, str], str], host: str, path: str
) -> tuple | None:
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best = max(
        matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
    )
    return best and ("".join(best), rules[best])


@pytest.mark.parametrize("digest_bits, most_bytes", [(64, 2**32), (3, 0)])
def test_best_rule_matches_brute_force_despite_digest_collisions(
    spark, tmp_path, digest_bits, most_bytes
):
    rng = random.Random(0)

    def generate_address() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é", "c"], k=rng.randint(2, 4)))
        return host, ("/" + "".join(rng.choices("xü/", k=5)))[: rng.randint(0, 6)]

    rules = {generate_address(): rng.choice(["allow", "block"]) for _ in range(200)}
    addresses = [generate_address() for _ in range(1000)]
    rules_df = create_df(
        spark, RULE_SCHEMA, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    rule_store = store_rules(
        rules_df, str(tmp_path / "rules"), file_bytes=2000, digest_bits=digest_bits
    )
    rule_store = rule_store.copied_to_executors(spark, most_bytes)
    urls_df = create_df(
        spark, "url string", [(f"http://{host}{path}?x",) for host, path in addresses]
    )

    actual = [
        row[0] and tuple(row[0])
        for row in urls_df.select(rule_store.best_rule("url")).collect()
    ]

    assert actual == [find_longest_match(rules, *address) for address in addresses]
    assert (
        rule_store.files > 1
        and rule_store.is_on_executors == bool(most_bytes)
        and 100 < actual.count(None) < 900
    )


def test_site_rules_override_blocklist_and_malformed_urls_are_allowed(spark, tmp_path):
    rules = [
        ("org", "/", "allow"),
        ("Bad.org", "es", "block"),
        ("bad.org", "/es", "allow"),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
        ("com", "/?x", "block"),
    ]
    site_rules = store_rules(
        create_df(spark, RULE_SCHEMA, rules + invalid_rules), str(tmp_path / "site")
    )
    blocklist = store_rules(
        create_df(spark, RULE_SCHEMA, [("bad.org", None, "block")] * 2),
        str(tmp_path / "listed"),
    )
    long_host = "a." * 100_000 + "org"
    expected = {
        "HTTP://WWW.BAD.org/es/A#x": (
            "www.bad.org",
            "/es/A",
            "bad.org/es",
            "block",
            "bad.org",
        ),
        "http://bad.org/ES?u=http://x/": ("bad.org", "/ES", "org/", "allow", "bad.org"),
        "http://bad.org#/es": ("bad.org", "", None, "block", "bad.org"),
        "http://notbad.org": ("notbad.org", "", None, "allow", None),
        "://É.com:80/?x": ("É.com:80", "/", None, "allow", None),
        f"x://{long_host}/\n": (long_host, "/\n", "org/", "allow", None),
        **dict.fromkeys(["bad.org/es", "", None], ("", "", None, "allow", None)),
    }
    pages_df = with_conflicting_columns(
        create_df(
            spark, "page_id bigint, url string", [(None, url) for url in expected] * 2
        )
    )
    assert_same_rows(
        classify_urls(pages_df, site_rules, blocklist),
        [(None, *row) for row in expected.values()] * 2,
    )


def test_empty_rule_set_matches_no_urls(spark, tmp_path):
    rule_store = store_rules(
        create_df(spark, RULE_SCHEMA, []), str(tmp_path / "rules")
    ).copied_to_executors(spark)
    urls_df = create_df(spark, "url string", [("http://a/",), (None,)])
    assert urls_df.select(rule_store.best_rule("url")).collect() == [(None,)] * 2


def test_userinfo_port_or_trailing_dot_does_not_bypass_blocklist(spark, tmp_path):
    def create_rule_store(name: str, rule: tuple):
        return store_rules(
            create_df(spark, "host string, path string, verdict string", [rule]),
            str(tmp_path / name),
        )

    # The hosts and credentials are synthetic.
    blocked_urls = [
        "http://bad.test:8080/a",
        "http://BAD.test./",
        "http://me:pw@www.bad.test.:80?q",
        "http://a@b@bad.test:",
    ]
    allowed_urls = [
        "http://bad.test@good.test/",
        "http://good.test/@bad.test",
        "http://notbad.test:80/",
        "bad.test:80",
        None,
    ]
    pages_df = create_df(
        spark, "page_id bigint, url string", enumerate(blocked_urls + allowed_urls)
    )
    classified_df = classify_urls(
        pages_df,
        create_rule_store("site", ("test", "/a", "allow")),
        create_rule_store("list", ("bad.test", "", "block")),
    )
    rows = sorted(classified_df.collect())
    assert [row.verdict for row in rows] == ["block"] * len(blocked_urls) + [
        "allow"
    ] * len(allowed_urls)
    assert rows[0][1:] == ("bad.test:8080", "/a", None, "block", "bad.test")
