"""The operators against brute force, on small rows that are made up here, odd ones included."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siterank.llm import (bitpack, exact_dedup, ngram_join, packing, repeats, secrets, tokens, toxicity, trie_bpe,
                          vector_search, warc)

SCHEMA = "doc_id long, text string, ids string"  # the extra column clashes with a name that operators use
END = 2


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(count))


LONG = words(1, 300)
TEXTS = [None, "", "one", " \n two  spaces\tHere's <|endoftext|> 42 ", "Été NAÏVE straße \u0130stanbul \x01 x", LONG, LONG.upper(),
         LONG + " more", words(2, 200) + LONG + words(3, 50), "aaaa " * 400, words(4, 4000), "one", "日本語 テキスト 😀"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)  # one row twice


def library_ids(name, text):
    return Tokenizer.from_file(tokens.tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


def ids_of(raw):
    return np.frombuffer(raw, "<u4").tolist()


def test_packing_keeps_every_id_once(docs):
    rows = packing.packed_documents(docs, tokens.tokenizer_file("word_bpe_49k.json"), 256, END).collect()
    whole = {i: [*library_ids("word_bpe_49k.json", t), END] for i, t in enumerate(TEXTS)}
    lengths = Counter()
    for r in rows:
        assert ids_of(r["ids"]) == whole[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        lengths[r["doc_id"]] += r["length"]
    assert lengths == {i: len(v) * (2 if i == 5 else 1) for i, v in whole.items()}
    for seq in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == seq), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256


def test_trie_encoding_equals_the_library(docs):
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    rows = trie_bpe.encode_texts(docs, path).withColumn("back", trie_bpe.decode_ids(F.col("ids"), path)).collect()
    for r in rows:
        assert ids_of(r["ids"]) == library_ids("byte_bpe_50k.json", TEXTS[r["doc_id"]])
        assert r["back"] == (TEXTS[r["doc_id"]] or "")


@pytest.mark.parametrize("vocabulary", [49_408, 60_000_000])
def test_token_files_round_trip(spark, docs, tmp_path, vocabulary):
    bitpack.write_token_files(docs, str(tmp_path / "t"), tokens.tokenizer_file("word_bpe_49k.json"), END, vocabulary, 3, block_ids=500)
    at = 0
    for r in sorted(bitpack.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r["start"]):
        assert r["start"] == at and ids_of(r["ids"]) == [*library_ids("word_bpe_49k.json", TEXTS[r["doc_id"]]), END]
        at += r["n_tokens"]


def test_a_worker_forgets_its_words():
    assert tokens.word_encoder(tokens.tokenizer_file("word_bpe_49k.json")).encode(["one"])
    bitpack.forget_words()
    assert tokens.word_encoder.cache_info().currsize == 0


def test_exact_duplicates(docs):
    rows = exact_dedup.exact_duplicates(docs).collect()
    kept = {r["doc_id"]: r["keep_id"] for r in rows}
    assert (kept[0], kept[2], kept[5], kept[6]) == (1, 11, 6, 6) and len(rows) == len(TEXTS) + 1
    assert Counter(r["kept"] for r in rows)[True] == len({(t or "").lower() for t in TEXTS})
    assert exact_dedup.drop_exact_duplicates(docs).count() == len({(t or "").lower() for t in TEXTS})


def test_near_duplicates(docs):
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.similar_documents(docs).collect()}
    assert [found[i] for i in (0, 1, 5, 6, 7, 8, 11)] == [0, 1, 5, 5, 5, 8, 2]


def test_repeats_against_brute_force(docs):
    for bound in (4096, 1):  # by suffix arrays, and by counting windows
        size = 60
        kept = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs, size, 20, bound).collect()}
        raw = [(i, (t or "").encode()) for i, t in enumerate(TEXTS)]
        seen = Counter(t[k:k + size] for _, t in [*raw, raw[5]] for k in range(len(t) - size + 1))
        for i, t in raw:
            gone = {p for k in range(len(t) - size + 1) if seen[t[k:k + size]] > 1 for p in range(k, k + size)}
            assert kept[i] == bytes(b for p, b in enumerate(t) if p not in gone)


def test_archive_returns_the_records(spark, tmp_path):
    body = "<p>" + "x" * 200
    pages = spark.createDataFrame([(3, "http://a\r\nX: y", body), (1, None, body), (2, "u", None), (4, "u", ""), (1, None, body)],
                                  "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "w"))
    rows = warc.read_archive(spark, str(tmp_path / "w")).collect()
    assert len(rows) == 5
    assert {(r["page_id"], r["record_type"], r["refers_to"], bytes(r["payload"]).decode()) for r in rows} == {
        (1, "response", None, body), (3, "revisit", 1, body), (2, "response", None, ""), (4, "response", None, "")}


def test_secrets_and_redaction(spark):
    # Made-up credentials.
    token, key = "q7Rk2XvP9sLw4ZbN8tYc3MfH6jDg5AeU", "0123456789abcdef0123"
    rows = [(1, f"é password = {key} end"), (2, f"see {token}"), (3, None), (4, "plain words only"), (5, "AKIA" + "A1" * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r["doc_id"]: r["s"] for r in secrets.find_secrets(docs).select("doc_id", secrets.span_text(F.col("spans")).alias("s")).collect()}
    assert spans[1] == "assign:2:33,hex:13:33" and spans[3] == spans[4] == "" and spans[5] == "access:0:20"
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert clean[1] == "é [REDACTED] end" and clean[3] is None and clean[4] == "plain words only"


def test_toxicity_finds_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score(docs, toxicity.train(docs, labels)).join(labels, "doc_id").where(toxicity.fold("doc_id") == 1)
    n = Counter((r["toxic"], r["toxicity"] >= 0.7) for r in scored.select("toxic", "toxicity").collect())
    assert n[1, True] / (n[1, True] + n[0, True]) > 0.9 and n[1, True] / (n[1, True] + n[1, False]) > 0.85


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(0)
    base = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, base[0][1])]
    vectors = spark.createDataFrame(base + odd, "vec_id long, embedding array<double>")
    rows = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    good = base + [odd[-1]]
    hits = 0
    for q, v in base[::50]:
        true = sorted((float(np.linalg.norm(np.subtract(v, w))), i) for i, w in good if i != q)[:10]
        got = sorted((r["rank"], r["vec_id"]) for r in rows if r["query_id"] == q)
        assert len(got) == 10
        hits += len({i for _, i in true} & {i for _, i in got})
    assert hits >= 54


def test_neighbours_in_many_lists(spark):
    rows = np.random.default_rng(1).normal(size=(17_000, 24))  # without clusters: the hardest case
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 200 = 0")).select("query_id", "vec_id").collect()
    true = {(q, int(i)) for q in range(0, len(rows), 200) for i in np.argsort(((rows - rows[q]) ** 2).sum(axis=1))[1:11]}
    assert len(true & {tuple(r) for r in found}) >= 0.9 * len(true)


def test_redaction_keeps_columns_of_any_name(spark):
    # A made-up credential.
    row = spark.createDataFrame([("password = 0123456789abcdef0123", 1, 2)], "text string, doc_id long, spans long")
    assert tuple(secrets.redact_secrets(row).first()) == ("[REDACTED]", 1, 2)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for f in (exact_dedup.exact_duplicates, ngram_join.similar_documents, repeats.remove_repeats, secrets.find_secrets):
        assert f(none).count() == 0
    assert packing.packed_documents(none, tokens.tokenizer_file("word_bpe_49k.json")).count() == 0
