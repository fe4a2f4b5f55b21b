"""Mixing, URL rules and tool calls on small rows made up for the tests."""

import json
import re

import numpy as np
import pytest

from tablesync.llm import mixing, tool_calls, url_rules
from tablesync.llm.words import Texts


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(2)
    size = {"a": 400, "b": 150, None: 60, "c": 5}
    docs = [(i, "w " * int(rng.integers(0, 60)), s) for i, s in enumerate([s for s, n in size.items() for _ in range(n)])]
    docs += [(9000, None, "a"), (9001, "", "only empty")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = mixing.take_mix(frame, mixing.plan_mix(spark, frame, [5, 2, 1])).collect()
    assert len(got) == len(docs)
    words = {s: sum(r.size for r in got if r.source == s) for s in {r.source for r in got}}
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(words.values()))
    for source, total in words.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {total} and all(0 <= r.copies <= 2 for r in own) and own[0].target <= 2 * total + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(2, 0.01 * total)
    again = mixing.take_mix(frame.repartition(3), mixing.plan_mix(spark, frame.repartition(5), [5, 2, 1])).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in got}


def test_globs_match_like_regular_expressions():
    globs = ["*.com/**", "*.a.com/en/**", "**b*", "x*y/**z", "", "*", "**", *(f"**{c}{c}**" for c in "abcdefghijklmnopqrstuvwxyz")]
    texts = ["", ".a.com/en/1", ".com", ".org/x.com/", "xy/z", "x/y/z", "abba", "zz" * 300, "é/b"]
    raw = [t.encode() for t in texts]
    found = url_rules.GlobSet(globs).matches(Texts(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])))
    for row, text in zip(found, texts):
        for hit, glob in zip(row, globs):
            pattern = re.escape(glob).replace(r"\*\*", ".*").replace(r"\*", "[^/]*")
            assert hit == bool(re.fullmatch(pattern, text, re.S)), (glob, text)


def test_longest_rule_decides(spark):
    rules = [url_rules.site_rule("allow", "com/"), url_rules.site_rule("block", "bad.com/en/")]
    urls = {None: (None, "allow", "", ""), "no host": (None, "allow", "", ""), "http://BAD.com/en/x?q": ("bad.com/en/", "block", "bad.com", "/en/x"),
            "http://www.bad.com/fr#/en/": ("com/", "allow", "www.bad.com", "/fr"), "http://notbad.com/en/": ("com/", "allow", "notbad.com", "/en/"),
            "http://a.com": (None, "allow", "a.com", ""), "https://my-casino.org/": (None, "block", "my-casino.org", "/"),
            "http://x.org/" + "y" * 3000: (None, "allow", "x.org", "/" + "y" * 3000)}
    pages = spark.createDataFrame([(i, u, "html") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.rule, r.verdict, r.host, r.path) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schemas = {"add": {"properties": {"x": {"type": "integer"}, "how": {"type": "string", "enum": ["up"]}}, "required": ["x"]}}
    calls = [(1, 5, "a", None, "add", '{"x": 1}'), (1, 3, "b", "a", "add", '{"x":2,"how":"up"}'), (1, 4, "c", "b", "add", '{"x": true}'),
             (1, 1, "d", "e", "add", '{"x": 1}'), (1, 1, "e", "d", "add", '{"x": 1}'), (1, 9, "a", None, "add", "{}"), (2, 1, "a", "gone", "sub", "{"),
             (2, 2, "f", None, "sub", None), (None, 1, "x", None, "add", "{}"), (3, 0, "n", None, "add", '{"x": NaN}'), (3, 0, "o", None, "add", '{"x": 1, "how": "down"}')]
    results = [(1, 6, "a", "é"), (1, 7, "a", "later"), (2, 8, "lost", None)]
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(
        spark, spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), schemas).collect()}
    assert {k: (r.status, r.depth) for k, r in got.items()} == {
        (1, "a"): ("ok", 0), (1, "b"): ("no result", 1), (1, "c"): ("wrong type: x", 2), (1, "d"): ("circular", None), (1, "e"): ("circular", None),
        (2, "a"): ("arguments are not JSON", 0), (2, "f"): ("unknown tool", 0), (2, "lost"): ("no call", None),
        (3, "n"): ("arguments are not JSON", 0), (3, "o"): ("value not allowed: how", 0)}
    assert got[1, "a"].result_message == '{"content":"é","role":"tool","tool_call_id":"a"}'
    assert json.loads(got[1, "b"].call_message)["tool_calls"][0]["arguments"] == {"how": "up", "x": 2}
