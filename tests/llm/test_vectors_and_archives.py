"""Vector links against all pairs, and archives against the pages they hold."""

from __future__ import annotations

import hashlib
from base64 import b32encode

import numpy as np

from twinlens.operators.components import connected_components
from twinlens.llm.embedding_join import link_vectors
from twinlens.llm.web_archive import capture_history, merged, write_archives
from twinlens.sources.tables import fresh_dir


def test_components_of_paths_and_circles(spark):
    links = [(x, x + 1) for x in range(50)] + [(100, 200), (200, 150), (150, 100), (7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {x: 0 for x in range(51)} | {100: 100, 150: 100, 200: 100}


def test_links_equal_those_of_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((40, 32))
    vectors = np.concatenate([centres + 0.12 * random.standard_normal((40, 32)) for _ in range(12)])
    rows = [(n + 10, x.tolist()) for n, x in enumerate(vectors)]
    rows += [(1, None), (2, [0.0] * 32), (3, [float("nan")] * 32), (4, [None] * 32), (5, []), (6, [1.0, 2.0]), rows[0], (7, [0.0, 1.0, float("inf")])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    expected = near.sum(axis=1) - 1 + near[:, 0]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    links = {x.vec_id: x.n_links for x in found}
    assert len(found) == len(rows) and all(x.kept and x.n_links == 0 for x in found if x.vec_id < 10)
    assert sum(links[n + 10] for n in range(len(vectors))) >= 0.98 * expected.sum()
    assert all(links[n + 10] <= x for n, x in enumerate(expected))


def test_links_of_vectors_of_any_length(spark):
    random = np.random.default_rng(3)
    rows, expected = [], {}
    for width in (2, 8, 12, 16, 24, 32, 48, 64):
        first, aside = random.standard_normal((2, 150, width))
        first /= np.linalg.norm(first, axis=1, keepdims=True)
        aside -= (aside * first).sum(axis=1, keepdims=True) * first
        aside /= np.linalg.norm(aside, axis=1, keepdims=True)
        vectors = np.concatenate([first, 0.901 * first + np.sqrt(1 - 0.901**2) * aside])
        expected[width] = (vectors @ vectors.T >= 0.9).sum() - len(vectors)
        rows += [(width * 1000 + n, x.tolist()) for n, x in enumerate(vectors)]
    found = dict.fromkeys(expected, 0)
    for x in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect():
        found[x.vec_id // 1000] += x.n_links
    assert all(0.96 * links <= found[width] <= links for width, links in expected.items())


def test_archives_give_back_every_page(spark):
    html = ["<p>ä</p>", "<p>ä</p>", "a\r\n\r\nWARC/1.1\r\n", None, "", "<p>ä</p>", "x" * 100000]
    urls = ["http://b.a.org/x?q=1", "http://a.org", None, "no url \r\n", "http://[bad", "http://b.a.org/x?q=1", "https://c.org:81/"]
    pages = spark.createDataFrame([*enumerate(zip(urls, html, strict=True))], "page_id long, page struct<url:string,html:string>")
    folder = fresh_dir(spark, "test-warc")
    write_archives(pages.select("page_id", "page.*"), folder)
    found = capture_history(spark, folder).collect()
    latest = {x or "": n for n, x in enumerate(html)}
    for x in found:
        payload = (html[x.page_id] or "").encode()
        assert (x.payload_bytes, x.payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        own = latest[payload.decode()]
        assert (x.record_type, x.refers_to) == (("response", None) if own == x.page_id else ("revisit", own))
    assert len(found) == len(html) and [x.url_key for x in found] == sorted(x.url_key for x in found)


def test_loser_tree_merges_any_number_of_runs():
    random = np.random.default_rng(2)
    for count in range(9):
        runs = [sorted((str(x), "", int(x)) for x in random.integers(0, 50, random.integers(0, 20))) for _ in range(count)]
        assert list(merged(runs)) == sorted(x for run in runs for x in run)
