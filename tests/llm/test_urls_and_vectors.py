"""URL rules and vector groups against plain versions, on made-up rows."""

from __future__ import annotations

import numpy as np

from vaxlake.llm import vectors
from vaxlake.llm.queries import SITE_RULES
from vaxlake.llm.url_rules import HOST_RULES, PAGE_RULES, judge_urls


def test_advertising_hosts(spark):
    expected = {
        "http://best-casino.net/x": "casino",
        "http://www.Free.BETS.info": "bets",
        "http://casino/": "casino",
        "http://alphabet.net/": None,
        "http://betsy.net/casino/": None,
        "http://news.net/bets": None,
        "http://casino.net/login/": "casino",
        "http://casino.example.org/": None,
    }
    got = judge_urls(spark.createDataFrame([(u, u) for u in expected], "page_id string, url string"), SITE_RULES + HOST_RULES + PAGE_RULES).collect()
    assert {r["page_id"]: r["pattern"] for r in got if r["page_id"] != "http://casino.net/login/"} == {u: p for u, p in expected.items() if "login" not in u}
    assert {r["page_id"]: r["verdict"] for r in got} == {u: "block" if p else "allow" for u, p in expected.items()}


def test_urls(spark):
    expected = {
        "https://a.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://EXAMPLE.org/en/12?q": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://shop.com/fr/login/": ("shop.com", "/fr/login/", "com/fr/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.com/de": ("a.com", "/de", None, "allow"),
        "http://a.net/login/?x": ("a.net", "/login/", None, "block"),
        "http://a.org": ("a.org", "", None, "allow"),
        "no scheme.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    rows = [(u, u, "clash") for u in expected] + [(None, None, None), ("", "", "")]
    got = judge_urls(spark.createDataFrame(rows, "page_id string, url string, host string"), SITE_RULES + PAGE_RULES).collect()
    assert len(got) == len(rows)
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got if r["page_id"] is not None} == expected
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), SITE_RULES).count() == 0


def test_near_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 64))
    near = base[:40].repeat(3, 0)
    near += rng.normal(size=near.shape) * np.linalg.norm(near, axis=1)[:, None] / 8 * rng.uniform(0.1, 0.3, (120, 1))
    every = np.concatenate([base, near, near[:5]]).astype(np.float32).astype(float)
    label = np.arange(len(every)) % 60 % 2
    label[60:180] = np.arange(40).repeat(3) % 2
    label[180:] = label[60:65]
    unit = every / np.linalg.norm(every, axis=1)[:, None]
    link = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(link, False)
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63, [1.0, 2.0]]
    rows = [(i, v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(every, label))] + [(500 + i, v, 0, "x") for i, v in enumerate(odd)] + [(600, every[0].tolist(), None, "x")]
    got = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, component string")).collect()}
    assert len(got) == len(rows)
    found = np.array([got[i]["n_links"] for i in range(len(every))])
    assert (found <= link.sum(1)).all() and found.sum() >= 0.95 * link.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in [*range(500, 506), 600])
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_vectors_of_each_length_are_compared(spark):
    rng = np.random.default_rng(4)
    rows = []
    for size in (3, 64, 65):
        for _ in range(5):
            v = rng.normal(size=size)
            rows += [(len(rows), v.tolist()), (len(rows) + 1, (v * 2).tolist())]
    # Parts in common don't link a vector to a longer one.
    rows += [(len(rows), rows[10][1] + [0.0])]
    table = spark.createDataFrame([(i, v, "a") for i, v in rows], "vec_id long, embedding array<double>, label string")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    expected = {i: sum(i != j and len(u) == len(w) and u @ w >= 0.93 for j, w in unit.items()) for i, u in unit.items()}
    for parts in (1, 7):
        assert {r["vec_id"]: r["n_links"] for r in vectors.near_vectors(table.repartition(parts)).collect()} == expected


def test_lattice_points_are_closest():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 8)) * 2
    point = vectors._e8(x) / 2
    whole = np.isclose(point, np.rint(point)).all(1)
    assert (whole | np.isclose(point - 0.5, np.rint(point - 0.5)).all(1)).all() and np.allclose(point.sum(1) % 2, 0)
    assert (((x - point) ** 2).sum(1) <= 1 + 1e-9).all()
