"""Corpus jobs against plain Python on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ballotsense.llm import (
    block_labels, bpe, fingerprints, languages, library_tokens, line_dedup, ordered, packing, quality, similar_documents,
    token_file, vector_search,
)
from ballotsense.llm.page_blocks import text_blocks

SHARED = "This long line stands in several documents."
TEXTS = [
    None, "", " ", "One word", SHARED, f"{SHARED}\n  {SHARED.upper()}\t\nShort\n", "Short\nA line of its own here\n" + SHARED,
    "it's  an <|endoftext|> ODD text, été 12 ΟΔΟΣ!\n\n x", "word " * 3000, "a" * 5000, "one two three four five six seven eight nine ten",
    "one two three four five six seven eight nine ten", "...", "日本語 😀",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i - 5, t, "kept", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score int")  # names that jobs use themselves


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def word_ids(name, text):
    return Tokenizer.from_file(library_tokens.tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def test_token_file_round_trip(spark, docs, no_docs, tmp_path):
    path = library_tokens.tokenizer_path("word_bpe_49k.json")
    token_file.write_token_file(spark, docs, f"{tmp_path}/tokens", path, end_id=2)
    rows = {r.doc_id: r for r in token_file.read_token_file(spark, f"{tmp_path}/tokens").collect()}
    start = 0
    for i, t in enumerate(TEXTS):
        ids = word_ids("word_bpe_49k.json", t) + [2]
        r = rows[3 * i - 5]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        start += len(ids)
    token_file.write_token_file(spark, no_docs, f"{tmp_path}/empty", path, end_id=2)
    assert token_file.read_token_file(spark, f"{tmp_path}/empty").count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**k for k in range(30)] + [1] * 5)
    lengths = token_file.code_lengths(counts, 8)
    assert lengths.max() <= 8 and sum(2.0 ** -lengths) == 1


def test_byte_pairs_equal_the_library(docs, no_docs):
    path = library_tokens.tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.encode_decode(docs, path).collect():
        ids = word_ids("word_bpe_49k.json", TEXTS[(r.doc_id + 5) // 3])
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_decode(no_docs, path).count() == 0
    draw = random.Random(4)
    words = ["".join(draw.choice("aehinorst") for _ in range(draw.randint(1, 30))) for _ in range(3000)]
    found = bpe.Encoder(library_tokens.tokenizer_json(path)).encode(words)
    assert all(np.frombuffer(f, "<u4").tolist() == e.ids for f, e in zip(found, library.encode_batch(words, add_special_tokens=False)))


def test_packing_keeps_every_token_in_few_sequences(spark, docs, no_docs):
    path = library_tokens.tokenizer_path("byte_bpe_50k.json")
    rows = packing.pack_pieces(spark, packing.cut_documents(docs, path)).collect()
    for i, t in enumerate(TEXTS):
        ids, own = word_ids("byte_bpe_50k.json", t) + [0], sorted((r for r in rows if r.doc_id == 3 * i - 5), key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and all(r.length == packing.SEQUENCE for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own)
    for s in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= packing.SEQUENCE
    assert packing.pack_pieces(spark, packing.cut_documents(no_docs, path)).count() == 0


def test_fullest_sequence_closes_first():
    packer = packing.BestFit(size=10, most_open=2)
    assert [packer.place(n) for n in (7, 6, 8, 3, 2)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 8)]


def test_long_pieces_wait_for_short_ones():
    packer, half = packing.BestFit(), packing.PIECES_PER_TASK // 2
    for length in (1500, packing.SEQUENCE - 1500):
        for _ in range(half):
            packer.place(length)
    assert packer.made == half


def test_repeated_lines_stay_in_the_first_document(spark, docs, no_docs):
    key = lambda line: line.strip(line_dedup.WHITE).translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER))
    first = {}
    for i, t in enumerate(TEXTS):
        for line in (t or "").split("\n"):
            first.setdefault(key(line), i)
    for r in line_dedup.dedup_lines(spark, docs).collect():
        i = (r.doc_id + 5) // 3
        lines = (TEXTS[i] or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))
    assert line_dedup.dedup_lines(spark, no_docs).count() == 0


def test_fingerprints_ignore_order_and_can_be_changed(spark):
    texts = ["alpha beta\ngamma delta", "gamma delta\nalpha beta", "alpha beta\ngamma delta\n", "", None,
             "gamma delta", "one two three four five six seven", "gamma delta\none two three four five six seven\nalpha beta"]
    found = fingerprints.fingerprints(spark.createDataFrame(list(enumerate(texts)), "k int, text string"), "k")
    f = {r.k: r.fingerprint for r in found.collect()}
    assert f[0] == f[1] != f[2] and f[3] == f[4]
    changed = spark.createDataFrame([(f[0], f[6], f[7])], "a array<long>, b array<long>, c array<long>").select(
        fingerprints.added(F.col("a"), F.col("b")).alias("more"), fingerprints.removed(F.col("c"), F.col("b")).alias("less"),
        fingerprints.from_text(fingerprints.as_text(F.col("c"))).alias("same")).first()
    assert (changed.more, changed.less, changed.same) == (f[7], f[0], f[7])


def edited_texts(texts):
    """(edited text, next text) by id, as :func:`fingerprints.compare_edited` describes them."""
    order = sorted(texts)
    following = {i: texts[j] for i, j in zip(order, order[1:] + order[:1])}
    return {i: (t[: len(t) - len(t) // 4] + following[i][: len(t) // 4], following[i]) for i, t in texts.items()}


def shared_runs(one, other):
    """Cosine of the counts of runs of five words."""
    a, b = (Counter(tuple(w[i : i + 5]) for p in t.split("\n") for w in [p.split(" ")] for i in range(max(1, len(w) - 4))) for t in (one, other))
    return sum(n * b[r] for r, n in a.items()) / (sum(n * n for n in a.values()) * sum(n * n for n in b.values())) ** 0.5


@pytest.mark.parametrize("ranges", [1, 5])
def test_edited_documents(spark, docs, no_docs, sf0001, monkeypatch, ranges):
    monkeypatch.setattr(ordered, "RANGES", ranges)
    given = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    for table in (given, docs, docs.union(docs), docs.limit(1)):
        texts = {r.doc_id: r.text or "" for r in table.collect()}
        rows = fingerprints.compare_edited(table).collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts)
        wanted = edited_texts(texts)
        for r in rows:
            edited, following = wanted[r.doc_id]
            assert (r.n_chars, r.edited_sha256) == (len(texts[r.doc_id]), hashlib.sha256(edited.encode()).hexdigest())
            assert (r.fingerprint == r.edited_fingerprint) == (sorted(edited.split("\n")) == sorted(texts[r.doc_id].split("\n")))
            if r.n_chars > 500:
                assert abs(r.near_edited - shared_runs(texts[r.doc_id], edited)) < 0.4
                assert abs(r.near_next - shared_runs(texts[r.doc_id], following)) < 0.4
    assert fingerprints.compare_edited(no_docs).count() == 0


def test_inserted_word_keeps_likeness(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = spark.createDataFrame([(0, text), (1, f"new {text}"), (2, text.replace("w", "v"))], "k int, text string")
    found = fingerprints.fingerprints(rows, "k")
    own, other = found.where("k = 0").alias("a"), found.where("k > 0").alias("b")
    near = {r.k: r.near for r in own.crossJoin(other).select("b.k", fingerprints.likeness(
        F.col("a.fingerprint"), F.col("b.fingerprint")).alias("near")).collect()}
    assert near[1] > 0.9 and near[2] < 0.5


def test_similar_documents_equal_brute_force(spark, no_docs):
    draw = random.Random(2)
    base = [f"w{draw.randrange(10**6)}" for _ in range(120)]
    texts = [None, "", "two words", "Two  words"]
    for k in range(40):
        words = list(base)
        for _ in range(k % 7):
            words[draw.randrange(120)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in similar_documents.similar_classes(spark, rows).collect()}
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in ((t or "").lower().split() for t in texts)]
    near = [[len(a & b) / len(a | b) >= 0.8 for b in sets] for a in sets]
    assert [found[i].n_links for i in range(len(texts))] == [sum(n) - 1 for n in near]
    assert all(found[i].class_id == found[j].class_id for i, n in enumerate(near) for j, hit in enumerate(n) if hit)
    assert similar_documents.similar_classes(spark, no_docs).count() == 0


def test_repeated_rows_are_one_document(spark):
    texts = [" ".join(f"{name}{i}" for i in range(100)) + end for name in "abcd" for end in ("", " end")]
    rows = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    twice = rows.union(rows)
    found = sorted(tuple(r) for r in similar_documents.similar_classes(spark, twice).collect())
    assert found == [(i, i - i % 2, 1) for i in range(8)]
    assert corpus_pipeline.unrepeated_lines(spark, twice, "").count() == 16
    left = corpus_pipeline.one_of_each_group(spark, twice, "").collect()
    assert sorted(r.doc_id for r in left) == [0, 2, 4, 6]


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 150)
    monkeypatch.setattr(vector_search, "BLOCK", 7)
    draw = np.random.default_rng(3)
    x = draw.integers(-9, 9, (500, 4)).astype(float)
    x[100:300] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, [1.0, None, 1.0, 1.0]), (502, [1.0, float("nan"), 0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_products(spark, df, df["vec_id"] % 50 == 0).collect()}
    wanted = {}
    for q in range(0, 500, 50):
        score = x @ x[q]
        order = [i for i in np.lexsort((np.arange(500), -score)) if i != q][:5]
        wanted.update({(q, k + 1): (i, score[i]) for k, i in enumerate(order)})
    assert found == wanted
    twice = vector_search.top_products(spark, df.union(df), df["vec_id"] % 50 == 0).collect()
    assert len(twice) == len(wanted) and {(r.query_id, r.rank): (r.vec_id, r.score) for r in twice} == wanted
    assert vector_search.top_products(spark, df.where("false"), df["vec_id"] == 0).count() == 0


def test_vectors_with_infinite_components_take_no_part(spark, tmp_path):
    rows = [(i, [float(i), 1.0]) for i in range(8)]
    odd = [(50, [float("inf"), 1.0]), (51, [float("nan"), 1.0]), (52, [1.0, float("-inf")]), (53, [None, 1.0]), (54, None)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_search.nearest_embeddings(spark, str(tmp_path)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, i) for i in range(1, 6)]


def test_languages_on_held_out_documents(spark, data_root, no_docs):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in languages.document_languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ...")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in languages.predict_languages(spark, odd, None).collect()} == {("und", 0.0)}
    assert languages.fit_languages(no_docs.selectExpr("doc_id", "text", "kept AS lang")) is None


def test_texts_stay_if_no_language_is_known(spark):
    rows = spark.createDataFrame([(1, "Some words"), (2, "été"), (3, "12 ..."), (4, None)], "doc_id long, text string")
    docs = rows.selectExpr("*", "string(null) AS lang", "'web' AS source", "length(text) AS n_chars")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_quality_agrees_with_labels_it_never_saw(spark, data_root, no_docs):
    folder = os.path.join(data_root, "sf0.01")
    kept = {r.doc_id: r.keep for r in quality.document_quality(spark, folder).collect()}
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    assert np.mean([kept[r.doc_id] for r in labels if r.quality == 1]) > 0.97
    assert np.mean([kept[r.doc_id] for r in labels if r.quality == 0]) < 0.1
    assert quality.fit_quality(spark, no_docs) is None


def test_blocks_after_open_head_and_closed_drawing():
    page = '<html><head><meta charset=utf-8><title>Not this</title>{}<p>First.<svg class="a/b"/> Same.<p>Last.<svg><text>No</text></svg>'
    for start in ("<body>", "", "</head><body>"):
        assert [text for _, text, _ in text_blocks(page.format(start))] == ["First. Same.", "Last."]


def test_quotes_count_only_as_values():
    page = "<p>One <img alt=Mayor's> two's.</p><p title = 'a > b'>Next<!--> x --><script>if (a<b) </scriptx> no</script >end"
    assert [text for _, text, _ in text_blocks(page)] == ["One two's.", "Next x -->end"]


@pytest.mark.parametrize("junk", ["<a ", '<a b="', "<!--", "<svg ", "='", "<script>", "<div>x", "<div></x>", "</", "&amp"])
def test_broken_pages_take_linear_time(junk):
    start = time.process_time()
    assert next(text_blocks("<p>Hello</p>" + junk * (1_000_000 // len(junk))))[1] == "Hello"
    blocks = sum(1 for _ in text_blocks(junk * (1_000_000 // len(junk))))
    assert blocks <= 200_000 and time.process_time() - start < 30


def test_encoders_equal_the_library_on_random_text():
    odd = list("abcXYZ iIİıßſΣσςÉé'\"s.,!?-_()0123 \t\n\r\u00a0\u200bͅẞﬁǅº½Ⅷ日한ก\u0307\u095e\U0001F600…’\x00\x0b\x1c\x85")
    odd += ["<|endoftext|>", "’s", "'ll ", "  ", "İ. ", "BELEDİYESİ. next ", "ΟΔΟΣ"]
    draw = random.Random(11)
    texts = ["".join(draw.choice(odd) for _ in range(draw.randint(1, 14))) for _ in range(20_000)]
    for encoder, name in ((library_tokens.SpacelessEncoder, "word_bpe_49k.json"), (library_tokens.SpacedEncoder, "byte_bpe_50k.json")):
        path = library_tokens.tokenizer_path(name)
        encode, library = encoder(library_tokens.tokenizer_json(path)), Tokenizer.from_file(path)
        for text, wanted in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
            assert np.frombuffer(encode(text), "<u4").tolist() == wanted.ids, ascii(text)


def test_main_text_of_made_up_pages(spark, data_root):
    page = ('<body><nav><ul><li><a href="/">Home</a></ul></nav><article><h1>A &amp; B</h1><p>First <b>part\n here.<p>Second part of it.'
            '<div class="ad">Buy this now</div></article><div class="comments"><p>Nice one!</p></div><footer>&copy; us</footer>')
    assert [text for _, text, _ in text_blocks(page)][1:4] == ["A & B", "First part here.", "Second part of it."]
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).select("page_id", "url", "html")
    story = "<body><article><h1>Fair opens</h1><p>The fair opened with music and many visitors came to see it.{}<p>It ends on Sunday with a parade.</article>{}"
    more = "<ul><li>New roads</li><li>Old bridges</li></ul><figure><img src=a.png alt=Mayor's><figcaption>The mayor at the fair</figcaption></figure>"
    end = "<div id=bottom>&copy; 2026 Town Paper</div>"
    odd = spark.createDataFrame([(-1, "u", page), (-2, None, None), (-3, "u", ""), (-4, "u", "<p"), (-5, "u", story.format(more, end)),
                                 (-6, "u", "<a " * 300_000), (-1, "u", page)], table.schema)
    found = {r.page_id: r for r in block_labels.extract_main_text(spark, table.union(odd)).collect()}
    assert found[-1].text == "A & B First part here. Second part of it."
    assert found[-2].text == found[-3].text == "" and found[-2].n_chars == 0
    assert found[-5].text == ("Fair opens The fair opened with music and many visitors came to see it. New roads Old bridges "
                              "The mayor at the fair It ends on Sunday with a parade.")
    assert len(found) == table.count() + 6
    assert block_labels.extract_main_text(spark, table.where("false")).count() == 0
