"""The operators as applied to whole tables, over a small folder of made-up tables."""

import re

import pytest
import xxhash

from pricevault.llm import queries
from pricevault.session import fresh_location

URLS = {
    "https://www.Example.org/en/a?x=1": ("www.example.org", "/en/a", "org/", "allow"),
    "http://example.org/es/x#y": ("example.org", "/es/x", "example.org/es/", "block"),
    "http://a.example.org/en/12": ("a.example.org", "/en/12", "example.org/en/1", "block"),
    "https://shop.com/de/": ("shop.com", "/de/", "com/de/", "block"),
    "https://shop.com/fr/1": ("shop.com", "/fr/1", "com/fr/", "allow"),
    "https://shop.com/it": ("shop.com", "/it", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def folder(spark):
    out = fresh_location(spark, "test")
    write = lambda name, schema, rows: spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    texts = ["One two three four", "one TWO three  four", "far " * 3000, "", None]
    write("documents", "doc_id long, text string, lang string, source string, n_chars long", [(i, t, "en", f"src{i % 2}", len(t or "")) for i, t in enumerate(texts)])
    write("pages", "page_id long, url string, html string", [(i, url, f"<p>Page {i} &auml;</p>") for i, url in enumerate(URLS)])
    write("embeddings", "vec_id long, embedding array<float>", [(i, [float(i + 1), 1.0]) for i in range(0, 300, 20)])
    write("labels", "doc_id long, quality int, toxic int", [(0, 1, 0), (2, 0, 0), (None, 1, 0)])
    return out


def test_urls_are_judged_by_the_rules(spark, folder):
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.judged_urls(spark, folder).collect()}
    assert got == dict(enumerate(URLS.values()))


def test_fingerprints_are_hex_and_link_equal_words(spark, folder):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, folder).collect()}
    one = f"{xxhash.xxh64('one two three four', seed=42).intdigest():016x}"
    assert got[0] == got[1] == (one, 0) and got[3] == got[4] == ("0" * 16, 3) and got[2][1] == 2


def test_long_documents_are_over_the_limit(spark, folder):
    got = {r.doc_id: (r.n_bytes, r.over_limit) for r in queries.document_token_counts(spark, folder).collect()}
    assert got == {0: (18, False), 1: (19, False), 2: (12_000, True), 3: (0, False), 4: (0, False)}


def test_every_hundredth_vector_is_searched(spark, folder):
    found = queries.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in found} == {0, 100, 200}
    assert [(r.rank, r.vec_id, r.score) for r in found if r.query_id == 0] == [(i, 20 * i, 20.0 * i) for i in range(1, 11)]


def test_pages_and_pieces_and_verdicts_of_documents(spark, folder):
    assert {(r.page_id, r.text, r.n_chars) for r in queries.page_main_texts(spark, folder).collect()} == {(i, f"Page {i} ä", 8) for i in range(len(URLS))}
    pieces = queries.packed_documents(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(range(5)) and all(0 <= r.ids_crc32 < 1 << 32 for r in pieces)
    assert {r.doc_id: r.doc_tokens for r in pieces}[3] == 1
    assert {r.doc_id: r.kept for r in queries.judged_documents(spark, folder).collect()} == dict.fromkeys(range(5), False)
    edited = {r.doc_id: r for r in queries.edited_document_fingerprints(spark, folder).collect()}
    assert all(re.fullmatch("[0-9a-f]+", r.fingerprint) for r in edited.values()) and edited[3].fingerprint == edited[4].fingerprint
