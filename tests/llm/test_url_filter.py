"""Test URL filtering against brute-force matching of every rule to every URL. All URLs are synthetic."""

import random
import re

import pytest

from barograph.llm import jobs
from barograph.llm.url_filter import apply_url_rules
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import assert_same_rows, collect_rows

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def compute_expected_verdict(url, rules, default="allow"):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for suffix, prefix, verdict in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_urls_match_manually_verified_results(table):
    expected = {
        "https://WWW.Example.ORG/en/15?x=/es/": (
            "www.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/25#/en/1": ("example.org", "/en/25", "org/", "allow"),
        "http://example.org/es": ("example.org", "/es", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "x://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = apply_url_rules(
        table("url string", zip(expected)), table(RULES, jobs.URL_RULES)
    )
    assert_same_rows(verdicts_df, [(url, *result) for url, result in expected.items()])


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1200])
def test_random_rules_match_brute_force_regardless_of_shard_count(table, shard_bytes):
    rng = random.Random(1)

    def generate_host_and_path(max_path_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, rng.choice(["", "/"]) and "/" + "".join(
            rng.choices("ab/", k=rng.randint(0, max_path_length))
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    urls = ["http://" + "".join(generate_host_and_path(6)) for _ in range(500)] + [
        "http://" + "a." * 50_000 + "b" + "/a" * 50_000
    ]
    verdicts_df = apply_url_rules(
        table("url string", zip(urls)),
        table(RULES, rules),
        "block",
        shard_bytes=shard_bytes,
    )
    assert_same_rows(
        verdicts_df,
        [(url, *compute_expected_verdict(url, rules, "block")) for url in urls],
    )


def test_handles_edge_case_rules_and_conflicting_column_names(
    table, documents, plan_of
):
    pages_df = documents([(None, "http://a.b", "old")] * 2, f"{PAGES}, Verdict string")
    rules_df = table(
        RULES,
        [
            ("B", None, "allow"),
            ("b", "", "block"),
            (None, "/", "block"),
            ("a.b", "", None),
        ],
    )
    verdicts_df = apply_url_rules(pages_df, rules_df)
    assert (
        collect_rows(verdicts_df)
        == [
            (
                None,
                "http://a.b",
                "block",
                *["extra"] * len(CONFLICTING_COLUMN_NAMES),
                "a.b",
                "",
                "b",
            )
        ]
        * 2
    )
    assert "Exchange" not in plan_of(verdicts_df)
    assert (
        collect_rows(
            apply_url_rules(pages_df, rules_df.limit(0)).select("rule", "verdict")
        )
        == [(None, "allow")] * 2
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    with pytest.raises(ValueError, match="maybe"):
        apply_url_rules(pages_df, table(RULES, [("b", "/", "maybe")]))
