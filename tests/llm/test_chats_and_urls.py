import random
from collections import Counter

import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from sluice.llm import chat_format, url_filter

CONTROL = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "s>", "x", "\n"]), max_size=8).map("".join)


@given(st.lists(st.tuples(CONTROL, CONTROL), max_size=5))
def test_forged_control_strings_come_back_unchanged(turns):
    formatted, loss = chat_format.render(turns)
    assert chat_format.read(formatted) == turns
    assert formatted.count("</s>") == len(turns) == formatted.count("[INST]")


def test_loss_covers_each_answer_once():
    formatted, loss = chat_format.render([("user", "a"), ("assistant", "</s>é"), ("assistant", ""), ("assistant", "b")])
    assert [chat_format.unescape(formatted[a:b]) for a, b in loss] == ["</s>é", "", "b"]


def test_events_fold_into_final_messages(spark):
    # A made-up log: conversation, sequence, kind, message changed, role, text.
    log = [
        (1, 0, "message", None, "user", "Hi"), (1, 1, "message", None, "assistant", "He"),
        (1, 3, "delta", 1, None, "lo"), (1, 2, "delta", 1, None, "l"), (1, 4, "message", None, "user", "Again?"),
        (1, 5, "edit", 4, None, "Once more?"), (1, 6, "message", None, "assistant", None), (1, 7, "delta", 6, None, "Bad"),
        (1, 8, "regenerate", 6, None, None), (1, 9, "delta", 6, None, "Good"), (1, 10, "delta", 6, None, "!"),
        (1, 11, "delta", 99, None, "lost"), (2, 0, "message", None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, target long, role string, text string")
    messages = chat_format.fold_events(events)
    assert sorted(messages.where("conv_id = 1").select("seq", "text").collect()) == [
        (0, "Hi"), (1, "Hello"), (4, "Once more?"), (6, "Good!")]
    texts = {r.conv_id: r.formatted for r in chat_format.format_conversations(messages).collect()}
    assert chat_format.read(texts[1])[-1] == ("assistant", "Good!") and chat_format.read(texts[2]) == [("", "")]
    assert chat_format.formatted_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_rules_and_url_parts(spark):
    urls = {
        "http://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/2": ("a.example.com", "/en/2", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://b.net/fr/": ("b.net", "/fr/", "net/fr/", "block"),
        "http://a.com": ("a.com", "", None, None), "http://a.com?u=://b/c": ("a.com", "", None, None),
        "no url": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "a\n://É.org/\nb": ("É.org", "/\nb", None, None),
    }
    rows = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.filter_urls(rows).collect()}
    for k, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[k].host, got[k].path, got[k].rule) == (host, path, rule)
        assert got[k].verdict == verdict if verdict else got[k].verdict in ("allow", "block")
    assert url_filter.filter_urls(rows.where("false")).count() == 0


def slow_judge(pages):
    """The same trees, one node at a time."""
    trees = {}
    for host, path, blocked in pages:
        for tree in (f"/{host}", ""):
            trees.setdefault(tree, []).append(([s for s in path.split("/") if s], path, blocked))
    ways, shares = {}, {}

    def grow(tree, rows, node, level, way):
        for segments, path, _ in rows:
            if len(segments) <= level:
                ways[tree, path] = way
        rows = [r for r in rows if len(r[0]) > level]
        values = Counter(r[0][level] for r in rows)
        children = {}
        for row in rows:
            n = values[row[0][level]]
            name = row[0][level] if n >= max(5, len(values) ** 0.5) else "*" if len(rows) >= 5 else "**"
            children.setdefault(f"{node}/{name}", []).append(row)
        for child, own in children.items():
            if child.endswith("/**"):
                ways.update({(tree, path): [*way, child] for _, path, _ in own})
            else:
                grow(tree, own, child, level + 1, [*way, child])
        known = {c: [r[2] for r in own if r[2] is not None] for c, own in children.items()}
        table = pd.DataFrame([(tree, c, len(k), sum(k)) for c, k in known.items() if k], columns=["tree", "node", "known", "bad"])
        if len(table):
            shares.update({(t, c): (k, b) for t, c, k, b in url_filter.merge_branches(table).itertuples(index=False)})

    for tree, rows in trees.items():
        known = [b for _, _, b in rows if b is not None]
        shares[tree, ""] = len(known), sum(known)
        grow(tree, rows, "", 0, [""])
    out = {}
    for host, path, _ in pages:
        share = 0.5
        for tree in ("", f"/{host}"):
            for node in ways[tree, path]:
                known, bad = shares.get((tree, node), (0, 0))
                share = (bad + 5 * share) / (known + 5)
        out[host, path] = ways[f"/{host}", path][-1], round(share, 9)
    return out


def judged(spark, pages):
    rows = spark.createDataFrame(pages, "host string, path string, blocked boolean")
    return {(r.host, r.path): (r.template, round(r.blocked_share, 9)) for r in url_filter.judge(rows).collect()}


def test_trees_match_growing_them_node_by_node(spark):
    rng = random.Random(4)
    pages = [(rng.choice(["a", "a", "b", ""]), "/" * rng.randint(0, 2) + "/".join(
        rng.choice(["en", "fr", "x", "", str(rng.randrange(400))]) for _ in range(rng.choice([0, 1, 2, 3, 7]))),
        rng.choice([None, None, True, False])) for _ in range(900)]
    pages += [("a", "/en/bad/1", True)] * 40
    assert judged(spark, pages) == slow_judge(pages)


def test_verdicts_reach_unlabelled_pages_of_a_branch(spark):
    """Half of the pages of one bad branch are known, among many good ones, at the top of a host or deep down."""
    pages = [("h.org", f"/{k}-section/{n}", (k == 70) if n % 2 else None) for k in range(150) for n in range(60)]
    pages += [("i.org", f"/a/b/c/d/{kind}/{n}/z", (kind == "bad") if n % 2 else None) for kind in ("bad", "good") for n in range(40)]
    got = judged(spark, pages)
    for host, path, _ in pages:
        assert (got[host, path][1] > 0.5) == ("70-" in path or "bad" in path)
    assert got["h.org", "/70-section/2"][0] == "/70-section/*" and got["i.org", "/a/b/c/d/bad/2/z"][0] == "/a/b/c/d/bad/*/z"


def test_branches_merge_unless_they_differ():
    table = pd.DataFrame([("", "a", 40, 2), ("", "b", 3, 0), ("", "c", 50, 4), ("", "d", 60, 55), ("", "e", 4, 4)],
                         columns=["tree", "node", "known", "bad"])
    got = {n: (k, b) for _, n, k, b in url_filter.merge_branches(table).itertuples(index=False)}
    assert got["a"] == got["c"] == (90, 6) or got["a"] == got["c"] == got["b"] == (93, 6)
    assert got["d"] == got["e"] == (64, 59)
