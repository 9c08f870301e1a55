"""Text jobs against brute-force versions, round trips and held-out labels on small rows."""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import code_search, exact_dedup, graph, language_id, line_dedup, near_links, ngram_join, piece_codec, quality, source_mixing, staging, text_arrays, toxicity, url_filters
from ledgerspark.llm.staging import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Made-up texts with the odd cases of real ones.
LONG = " ".join(f"word{i * i % 997}" for i in range(3000))
ODD = [
    (1, LONG, "a"), (2, LONG + " more", "a"), (2, LONG, "b"), (3, "", "b"), (4, None, None), (5, "  \n\t ", "b"),
    (6, "one two three", "a"), (7, "One  two\nTHREE", "c"), (8, "ÉCOLE été ß 日本語 🎉", "c"), (None, "one two three", None),
    (9, "a b c d e f g h", "a"), (10, "a b c d e f g h i", "a"), (11, "a b c d e f g h i j", "b"), (6, "one two three", "a"),
]
COLUMNS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Odd rows with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame(ODD, COLUMNS).withColumns({c: F.lit("x") for c in ("id", "key", "size", "copies", "kept", "score", "group", "pieces")})


def components(pairs, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def near_classes(rows):
    sets = []
    for _, text, _ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b) > 0]
    found, members = components(pairs, range(len(rows))), defaultdict(list)
    for i, c in found.items():
        members[c].append(rows[i][0])
    least = {c: min((i for i in ids if i is not None), default=None) for c, ids in members.items()}
    return [(rows[i][0], len(sets[i]), least[found[i]]) for i in range(len(rows))]


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def edited_rows():
    """Small and large texts, each with copies that lack or change some of their words."""
    draw, rows = np.random.default_rng(5), []
    for size in (5, 7, 9, 10, 12, 14, 20, 40, 120, 300):
        base = [f"w{x}" for x in draw.integers(0, 10**6, size)]
        for change in range(12):
            words = list(base)
            for place in draw.choice(size, min(change // 3, size), replace=False):
                words[place] = f"w{draw.integers(0, 10**6)}"
            rows.append((len(rows), " ".join(words[: size - change % 3]), "s"))
    return rows


@pytest.mark.parametrize("rows", [ODD, edited_rows(), []], ids=["odd", "edited", "empty"])
def test_shingle_classes_equal_all_pairs(spark, rows):
    found = ngram_join.shingle_classes(spark.createDataFrame(rows, COLUMNS))
    assert ordered(found.select("doc_id", "n_shingles", "component_id").collect()) == ordered(near_classes(rows))


def test_blocks_of_a_large_group_find_the_same_links(spark, monkeypatch):
    rows = edited_rows()
    monkeypatch.setattr(near_links, "BLOCK_SETS", 4)
    found = ngram_join.shingle_classes(spark.createDataFrame(rows, COLUMNS))
    assert ordered(found.select("doc_id", "n_shingles", "component_id").collect()) == ordered(near_classes(rows))


def stock_texts(count):
    """Made-up texts of five sentences each, every sentence being in about 20 of the texts; none are alike."""
    draw, pool = np.random.default_rng(12), count // 4
    sentences = [" ".join(f"w{x}" for x in draw.integers(0, 10**6, 20)) for _ in range(pool)]
    return [(i, " ".join(sentences[s] for s in draw.choice(pool, 5, replace=False)), "s") for i in range(count)]


def test_common_sentences_cause_work_in_proportion(spark, monkeypatch):
    """Unrelated texts that stock sentences chain together are not all compared; copies among them are found."""
    monkeypatch.setattr(near_links, "BLOCK_SETS", 30)
    compared, plain = [], near_links.links_in_groups

    def counted(members, *rest):
        sizes = [r["count"] for r in members.groupBy("group").count().collect()]
        compared.append(sum(n * (n - 1) // 2 for n in sizes))
        return plain(members, *rest)

    monkeypatch.setattr(ngram_join, "links_in_groups", counted)
    for count in (400, 1600):
        rows = stock_texts(count)
        rows += [(count + i, text + " and more", "s") for i, (_, text, _) in enumerate(rows[:40])]
        found = ngram_join.shingle_classes(spark.createDataFrame(rows, COLUMNS)).collect()
        assert {r.doc_id: r.component_id for r in found} == {i: i - count if i >= count else i for i, _, _ in rows}
    assert compared[1] < 6 * compared[0] and compared[1] < 0.1 * 1640 * 1639 / 2, compared


def test_frequent_keys_are_spread_and_none_is_lost(spark):
    """Chunks of sets of which most, few or none give one key; sets repeat within and across chunks."""
    buckets, everywhere, pairs, chunks = 16, 7, set(), []
    for chunk, share in enumerate((50, 50, 3, 1, 0)):
        ids = np.r_[np.arange(60), 5, 5] + 40 * chunk
        sets = [[everywhere] * int(i % 60 < share) + [1000 + int(i) // 2, -int(i)] for i in ids]
        pairs |= {(int(i), k) for i, keys in zip(ids, sets) for k in keys}
        keys = np.array([k for keys in sets for k in keys]).view(np.uint64)
        per_set = np.array([len(keys) for keys in sets])
        chunks.append(near_links.packed_by_bucket(keys, per_set, ids, np.full(len(ids), 3), buckets).to_pandas())
    held = [sum(len(c["keys"][b]) // 8 for c in chunks) for b in range(buckets)]
    assert max(held) < sum(held) / 4
    packed = spark.createDataFrame([tuple(r) for c in chunks for r in c.itertuples(index=False)], near_links.PACKED_KEYS)
    got = near_links.repeated_keys(packed).collect()
    givers = defaultdict(set)
    for i, k in pairs:
        givers[k].add(i)
    assert {(r["id"], r["key"]) for r in got} == {(i, k) for i, k in pairs if len(givers[k]) > 1}
    assert {r["size"] for r in got} == {3}
    assert {(r["key"], r["sharers"]) for r in got} == {(k, near_links.MANY if k == everywhere else len(ids)) for k, ids in givers.items() if len(ids) > 1}


def test_long_texts_in_pieces_have_the_same_shingles(monkeypatch):
    """Pieces end between words, wherever these are longer than a piece or white space comes in runs."""
    draw = np.random.default_rng(13)
    words = ["".join(draw.choice(list("abcé "), n)) for n in draw.integers(1, 60, 400)]
    for text in (" ".join(words), "x" * 300, " " * 300, "x " * 200 + "y" * 500, "y" * 500 + " z" * 200):
        data = np.frombuffer(text.encode(), np.uint8)
        whole = text_arrays.word_shingles(data, np.array([0, len(data)]), 5)
        with monkeypatch.context() as patched:
            patched.setattr(text_arrays, "LARGE_CHUNK_BYTES", 40)
            patched.setattr(text_arrays, "LONG_TEXT_WORDS", 7)
            cut = text_arrays.word_shingles(data, np.array([0, len(data)]), 5)
        assert all(np.array_equal(a, b) for a, b in zip(whole, cut, strict=True))


def test_one_document_of_each_class_stays(odd_documents):
    left = ngram_join.one_of_each_class(odd_documents, ngram_join.shingle_classes(odd_documents))
    assert left.columns == odd_documents.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 5, 6, 8, 9]


def test_components_of_chains_stars_and_loops(spark):
    draw = np.random.default_rng(3)
    names = [int(x) for x in draw.integers(-(2**62), 2**62, 400)]
    pairs = [(i, i + 1) for i in range(120)] + [(150, i) for i in range(151, 300)] + [(301, 301), (302, 303), (303, 302)]
    edges = spark.createDataFrame([(names[a], names[b]) for a, b in pairs] + [(None, names[5])], "a long, b long")
    found = {r.id: r.component for r in graph.connected_components(edges, Workspace(spark, "test")).collect()}
    wanted = components([(names[a], names[b]) for a, b in pairs if a != b], {names[i] for p in pairs for i in p if p[0] != p[1]})
    assert found.keys() == wanted.keys()
    assert len({(found[i], wanted[i]) for i in found}) == len(set(found.values())) == len(set(wanted.values()))


def test_lines_link_as_all_pairs_do(spark):
    draw = np.random.default_rng(1)
    lines = []
    for _ in range(60):
        line = "".join(draw.choice(list("abcdefghij klmno"), 90))
        lines += [line, line[:40] + "#" + line[41:], line.upper(), "".join(draw.choice(list("xyz "), 12))]
    rows = [(i, "\n".join([*lines[i::10], "", "é"])) for i in range(10)] + [(90, None), (91, "")]
    found = line_dedup.line_classes(spark.createDataFrame(rows, "doc_id long, text string"), with_texts=True)
    every = [(d, n, t) for d, text in rows if text is not None for n, t in enumerate(text.split("\n"))]
    got = {(r.doc_id, r.line_no): r for r in found.collect()}
    assert len(got) == len(every)
    grams = [{t.translate(LOWER)[i : i + 8] for i in range(max(1, len(t) - 7))} if t.strip() else set() for _, _, t in every]
    pairs = [(i, j) for i, a in enumerate(grams) for j, b in enumerate(grams[:i]) if 100 * len(a & b) >= 80 * len(a | b) > 0]
    wanted = components(pairs, range(len(every)))
    same = [got[every[a][:2]].class_id == got[every[b][:2]].class_id for a, b in pairs]
    assert len(pairs) > 150 and np.mean(same) >= 0.98  # candidates come from hashing
    for i, (d, n, _) in enumerate(every):
        row = got[d, n]
        assert row.kept == (row.class_id is None or (row.keep_doc_id, row.keep_line_no) == (d, n))
        if row.class_id is not None:  # never linked to a line that all pairs leave apart
            assert wanted[i] == wanted[next(k for k, e in enumerate(every) if e[:2] == (row.keep_doc_id, row.keep_line_no))]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), found)
    assert sum(len(r.text.split("\n")) for r in left.collect() if r.text is not None) == sum(r.kept for r in got.values())


def test_only_repeated_lines_go_from_rows_that_share_an_id(spark):
    once, twice = "a line that the corpus has only once", "a line that the corpus has in two of its texts"
    rows = spark.createDataFrame([(1, f"{twice}\nfirst text here"), (2, f"{twice}\nanother second text"), (2, f"{once}\n{twice}"), (2, f"{once} more or less\n\nend")], "doc_id long, text string")
    left = line_dedup.drop_repeated_lines(rows, line_dedup.line_classes(rows, with_texts=True))
    assert sorted(r.text for r in left.collect()) == sorted([f"{twice}\nfirst text here", "another second text", once, f"{once} more or less\n\nend"])


def test_nothing_comes_of_no_documents(spark, sf01, tables_dir):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf01}/{name}.parquet").limit(0).write.parquet(f"{tables_dir}/{name}.parquet")
    for job in (language_id.document_languages, quality.document_quality, toxicity.document_toxicity):
        full, empty = job(spark, sf01), job(spark, tables_dir)
        assert empty.columns == full.columns and empty.isEmpty()


def test_a_session_without_a_shared_folder_uses_its_own(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(staging, "CHECKPOINT_KEY", "spark.ledgerspark.unset")
    folder = staging.shared_folder(spark)
    assert os.path.isdir(folder) and folder == staging.shared_folder(spark)


def test_short_lines_link_to_longer_copies(spark):
    draw, rows = np.random.default_rng(8), []
    for i in range(900):
        line = "".join(draw.choice(list(string.ascii_lowercase), 11 + i % 30))
        rows += [(2 * i, line), (2 * i + 1, line + "#")]  # all but one shingle of at least five in common
    found = line_dedup.line_classes(spark.createDataFrame(rows, "doc_id long, text string")).where("not kept").collect()
    assert all((r.doc_id, r.keep_doc_id) == (r.keep_doc_id + 1, r.doc_id // 2 * 2) for r in found)
    by_length = np.bincount([r.doc_id // 2 % 30 for r in found], minlength=30)
    assert len(found) >= 0.99 * 900 and by_length.min() >= 27


def test_exact_copies(odd_documents):
    sha = [hashlib.sha256((t or "").translate(LOWER).encode()).hexdigest() for _, t, _ in ODD]
    wanted = []
    for (doc, _, _), own in zip(ODD, sha, strict=True):
        same = [d for (d, _, _), s in zip(ODD, sha, strict=True) if s == own]
        keep = max((d for d in same if d is not None), default=None)
        wanted.append((doc, keep, len(same), doc == keep, own))
    groups = exact_dedup.copy_groups(odd_documents)
    assert ordered(groups.collect()) == ordered(wanted)
    left = exact_dedup.drop_copies(odd_documents, groups)
    assert left.columns == odd_documents.columns and left.count() == len(set(sha))
    assert exact_dedup.copy_groups(odd_documents.where("false")).isEmpty()


def test_mix_meets_targets(spark, odd_documents):
    draw = np.random.default_rng(2)
    sizes = {"a": 3000, "b": 40, "c": 2000, None: 500}
    rows = [(i, "w " * int(draw.integers(1, 40)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    mixed = source_mixing.copies_for_targets(spark.createDataFrame(rows, COLUMNS))
    found = mixed.toPandas()
    assert ordered(mixed.collect()) == ordered(mixed.collect()) and len(found) == len(rows)
    by = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert (abs(by["taken"] - by["target"]) <= 40).all() and (found["taken"] <= 3 * found["size"]).all()
    total, b = by["size"].sum(), 3 * by.loc["b", "size"]
    shares = [(total - b) / 5 * w for w in (1, 3, 1)]  # b stops at three times its size; the fourth source weighs 1 again
    assert np.allclose(by["target"], [shares[0], b, shares[1], shares[2]])
    copies = source_mixing.copies_for_targets(odd_documents)
    assert copies.count() == len(ODD)
    assert source_mixing.repeat_documents(odd_documents, copies).count() == copies.agg(F.sum("copies")).first()[0]
    assert source_mixing.copies_for_targets(odd_documents.where("false")).isEmpty()


def test_texts_of_equal_length_without_ids_all_stay(spark):
    rows = spark.createDataFrame([(None, f"text {i}", "a") for i in range(40)], COLUMNS)
    copies = source_mixing.copies_for_targets(rows)  # a single source takes each text once
    assert sorted(r.text for r in source_mixing.repeat_documents(rows, copies).collect()) == sorted(f"text {i}" for i in range(40))


def test_every_alias_of_a_page_is_found(spark):
    html = """<link rel=canonical href="http://a.io/?x=1&amp;y=2"><link rel="canonical" href="/b&#x2F;c&#36;&amp;lt;">
        <meta http-equiv=refresh content="0;url=http://c.io/"><meta http-equiv=refresh content="5;url=http://d.io/">"""
    pages = spark.createDataFrame([("http://e.io/", html), ("http://f.io/", "<p>canonical"), ("http://g.io/", None)], "url string, html string")
    wanted = ["http://a.io/?x=1&y=2", "http://c.io/", "http://d.io/", "http://e.io/b/c$&lt;"]
    assert sorted(tuple(r) for r in url_filters.alias_links(pages).collect()) == [("http://e.io/", target) for target in wanted]


def test_urls_follow_rules_and_aliases(spark):
    pages = [
        (1, "http://A.Example.NET/en/x", None), (2, "https://x.net/", ""), (3, "http://ok.com/1", '<link rel="canonical" href="http://x.net/#top">'),
        (4, "http://ok.com/2", "<meta http-equiv=refresh content='0;url=/1'>"), (5, None, None), (6, "no address", "<p>"),
        (7, "http://free.io/a?b://c", '<link href="//y.org/fr/1" rel=canonical>'), (8, "http://notexample.com/de/", "<b>"), (9, "http://y.net", None),
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in url_filters.judge_pages(pages, url_filters.alias_links(pages)).collect()}
    assert found == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("x.net", "/", "net/", "block"), 3: ("ok.com", "/1", None, "block"),
        4: ("ok.com", "/2", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("free.io", "/a", None, "allow"),
        8: ("notexample.com", "/de/", None, "allow"), 9: ("y.net", "", None, "allow"),
    }


def test_nearest_codes_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 48))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, []), (402, [1.0]), (None, [1.0] * 48)]
    codes = code_search.sign_codes(spark.createDataFrame(rows, "vec long, v array<double>"), "vec", "v")
    found = defaultdict(list)
    for r in code_search.nearest_codes(codes, codes.where("id % 50 = 0"), k=7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.distance, r.neighbour_id))
    bits = vectors > 0
    assert found == {q: sorted((int((bits[q] != bits[i]).sum()), i) for i in range(300) if i != q)[:7] for q in range(0, 300, 50)}


def test_search_by_segments_equals_a_scan_and_looks_at_few_codes(monkeypatch):
    """Random codes, near copies, many equal ones and ids with several codes, in a block worth an index."""
    draw = np.random.default_rng(11)
    codes = draw.integers(0, 1 << 16, (1 << 18, 5)).astype(np.uint16)
    codes[:5000] = codes[0]
    codes[5000:5400] = codes[6000:6400] ^ (1 << draw.integers(0, 16, (400, 5))).astype(np.uint16)
    ids = draw.permutation(len(codes))
    ids[7000:7020] = ids[6000]
    codes[7000:7020] = codes[6000]
    asked, looked, plain = [0, 1, *range(6000, 6040), 7000], [], code_search.ragged_range
    monkeypatch.setattr(code_search, "ragged_range", lambda low, counts: looked.append(counts.sum()) or plain(low, counts))
    for query, near, distances in code_search.search_block(codes[asked], ids[asked], codes, ids, 2):
        apart = np.bitwise_count(codes ^ codes[asked[query]]).sum(axis=1, dtype=np.int64)
        apart[ids == ids[asked[query]]] = 1000
        best = np.lexsort((ids, apart))[:2]
        assert near.tolist() == ids[best].tolist() and distances.tolist() == apart[best].tolist()
    assert 0 < sum(looked) < 0.5 * len(asked) * len(codes)


def test_pieces_equal_the_models_own(odd_documents):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE)
    own = SentencePieceProcessor(model_file=file)
    for r in piece_codec.encode_documents(odd_documents, file, and_back=True).collect():
        assert r.pieces == (None if r.text is None else own.encode(r.text)) and r.decoded == r.text
    texts = ["aaaa" * 50, "a\x00b", "   x  y ", "<0x0A></s>", "==)) \r\n{", "ab" * 2000]
    draw = np.random.default_rng(7)
    texts += ["".join(draw.choice(list(letters), size)) for letters in ("etaoinshrdlu", "=-_.", "的一是不了人我在有他", "aab") for size in (255, 257, 6000)]
    ids, offsets = piece_codec.encode_texts(texts, piece_codec.load_pieces(file))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == own.encode(texts)


def test_classifiers_on_held_out_rows(spark, data_root, odd_documents):
    folder = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{folder}/labels.parquet")
    langs = language_id.document_languages(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null"), "doc_id")
    assert langs.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    good = quality.document_quality(spark, folder).where("held_out").join(truth, "doc_id")
    assert good.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.98
    toxic = toxicity.document_toxicity(spark, folder).where("held_out").join(truth, "doc_id").groupBy("toxic").agg(F.avg("predicted"))
    toxic = {r[0]: r[1] for r in toxic.collect()}
    assert toxic[1] > 0.75 and toxic[0] < 0.01
    labels = truth.limit(0).union(spark.createDataFrame([(i, i % 2, i % 2) for i in range(1, 12)], truth.schema))
    assert quality.quality_of(odd_documents, labels).where("score between 0 and 1").count() == len(ODD)
    model = language_id.fit_languages(odd_documents.withColumn("lang", F.col("source")))
    assert {r.doc_id for r in language_id.identify_languages(odd_documents, model).where("lang_pred = 'und'").collect()} == {3, 4, 5}


def test_rare_languages_are_learned(spark):
    """Made-up languages, each with letters of its own; two are rare among many rows of a third."""
    draw = np.random.default_rng(9)
    letters = {"common": "abcdefgh", "rare": "ijklmnop", "single": "qrstuvwx"}

    def rows(lang, count):
        return [(i, " ".join("".join(draw.choice(list(letters[lang]), 5)) for _ in range(8)), lang) for i in range(count)]

    schema = "doc_id long, text string, lang string"
    model = language_id.fit_languages(spark.createDataFrame(rows("common", 6000) + rows("rare", 12) + rows("single", 1), schema), most_rows=300)
    assert model.languages == ["common", "rare", "single"]
    asked = spark.createDataFrame([(i, text, lang) for i, (_, text, lang) in enumerate(r for lang in letters for r in rows(lang, 40))], schema)
    told = language_id.identify_languages(asked, model).join(asked, "doc_id")
    right = {r.lang: r.right for r in told.groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).collect()}
    assert min(right.values()) > 0.9, right


def test_swapped_groups_score_alike(spark):
    """Made-up labelled sentences in which one group is named more often in toxic ones."""
    draw, rows = np.random.default_rng(6), []
    for i in range(2000):
        toxic = int(draw.random() < 0.5)
        group = "muslim" if draw.random() < (0.8 if toxic else 0.2) else "christian"
        rows.append((i, f"the {group} neighbour is {'awful' if toxic and draw.random() < 0.7 else 'here'} {draw.integers(0, 50)}", toxic))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(1, "the muslim neighbour"), (2, "the christian neighbour")], "doc_id long, text string")

    def gap(fairness):
        scores = toxicity.score_toxicity(asked, toxicity.fit_toxicity(data, data, fairness=fairness)).orderBy("doc_id").collect()
        return scores[0].score - scores[1].score

    assert gap(0.0) > 0.2 and abs(gap(5.0)) < 0.05
