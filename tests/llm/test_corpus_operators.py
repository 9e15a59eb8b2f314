"""Each corpus operator against a plain Python version on small rows.

Texts, credentials and vectors are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm.graphs import connected_components
from skyledger.llm.main_text import PageTree, extract_main_text, main_text, trained_model
from skyledger.llm.mixing import mix_sources, mixed_documents, source_targets
from skyledger.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from skyledger.llm.neighbours import nearest_vectors
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import resample_documents
from skyledger.llm.repeats import remove_repeated_passages
from skyledger.llm.secrets import find_secrets, opaque_spans, without_live_secrets
from skyledger.llm.token_files import read_token_files, with_starts, write_token_files
from skyledger.llm.top_scores import highest_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, block int"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n))


def texts():
    """Ordinary, copied, edited, empty, null, very short and very long texts."""
    rng = random.Random(5)
    shared = sentence(rng, 60)
    out = [sentence(rng, rng.randint(30, 120)) for _ in range(30)]
    out += [out[0], out[0].upper(), out[1] + " more", out[2].replace(" ", "\n", 3), out[3][:-9]]
    out += [f"{sentence(rng, 9)} {shared} {sentence(rng, 20)}" for _ in range(4)]
    out += [None, "", "  \t ", "one", "One", "a b c", "été x  y ", " lead", sentence(rng, 6000), f"{shared} {shared}"]
    return out


@pytest.fixture(scope="module")
def rows():
    return [(i, text, "en", f"s{i % 3}" if i % 7 else None, None, "x", 1) for i, text in enumerate(texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def roots(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_near_duplicates(documents, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = roots(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(links) > 3
    assert near_duplicate_groups(empty).count() == 0


def test_one_of_two_documents_at_similarity_80_percent_stays(spark):
    own = [f"word{i}" for i in range(94)]
    edited = [[f"new{i}" if i in places else word for i, word in enumerate(own)] for places in ((), (30, 60), (20, 45, 70))]
    documents = spark.createDataFrame([(i, " ".join(text), "en", "s", None, "x", 1) for i, text in enumerate(edited)], SCHEMA)
    # Of 90 shingles each, documents 0 and 1 share 80 of 100 in all, documents 0 and 2 only 75 of 105.
    assert {r.doc_id for r in without_near_duplicates(documents).collect()} == {0, 2}
    assert all(r.kept for r in near_duplicate_groups(documents).collect())


def test_repeated_passages(documents, rows, empty):
    windows = {}
    for i, text, *_ in rows:
        own = words(text)
        for k in range(len(own) - 34):
            windows.setdefault(tuple(own[k:k + 35]), []).append((i, k))
    gone = {(i, k + j) for places in windows.values() if len(places) > 1 for i, k in places for j in range(35)}
    expected = {i: (len(words(t)), sum((i, k) in gone for k in range(len(words(t)))),
                    " ".join(w for k, w in enumerate(words(t)) if (i, k) not in gone)) for i, t, *_ in rows}
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(documents).collect()} == expected
    assert gone
    assert remove_repeated_passages(empty).count() == 0


@pytest.fixture(scope="module")
def token_ids(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text, *_ in rows}


def test_token_files_round_trip(spark, documents, token_ids, empty, scratch):
    write_token_files(documents, f"{scratch}/ids")
    files = read_token_files(spark, f"{scratch}/ids")
    assert {r.doc_id: r.ids for r in files.collect()} == {i: [*ids, 0] for i, ids in token_ids.items()}
    starts = {r.doc_id: r.start for r in with_starts(files.drop("ids"), files).collect()}
    assert starts == {i: sum(len(token_ids[j]) + 1 for j in token_ids if j < i) for i in token_ids}
    write_token_files(empty, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_keeps_every_id_once(documents, token_ids, empty):
    pieces = pack_documents(documents).collect()
    found, sequences = {i: {} for i in token_ids}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert (len(ids), zlib.crc32(p.ids), p.doc_tokens) == (p.length, p.ids_crc32, len(token_ids[p.doc_id]) + 1)
        found[p.doc_id][p.start] = ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, parts in found.items():
        assert sum((parts[start] for start in sorted(parts)), []) == [*token_ids[i], 1]
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048 and ends[-1].bit_count() == 1
    assert pack_documents(empty).count() == 0


def test_secrets(spark, empty):
    live = "q7Zk2Lm9Xw4Rt8Vb3Nc6"
    rows = [(i, f"see AKIA{'EXAMPLE0' * 2} here", "en", f"owner{i}", None, "x", 1) for i in range(6)]
    rows += [(10, f'é API_KEY = "{live}" and {"0af1" * 8}', "en", "one", None, "x", 1), (11, f"copied {live} again", "en", "one", None, "x", 1),
             (12, None, None, None, None, "x", 1), (13, "", "en", "one", None, "x", 1), (14, "token: short", "en", "one", None, "x", 1)]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in find_secrets(documents).collect()}
    assert [found[10][c] for c in ("n_assign", "n_access", "n_hex")] == [1, 0, 1]
    written = "assign:2:33,hex:39:71"
    assert found[10].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
    assert all(s.widespread for i in range(6) for s in found[i].spans)
    assert [(s.start, s.end, s.kind) for s in found[11].spans] == [(7, 27, 3)]
    assert not found[12].spans and not found[13].spans and not found[14].spans
    masked = {r.doc_id: r.text for r in without_live_secrets(documents).collect()}
    assert live not in masked[10] + masked[11] and "0af1" not in masked[10]
    assert all(masked[i] == text for i, text, *_ in rows if i not in (10, 11))
    assert find_secrets(empty).count() == 0


def test_opaque_spans_stay_clear_of_known_ones():
    rng = random.Random(3)
    for _ in range(50):
        text = " ".join(rng.choice(["x", "".join(rng.choices("abcXYZ0189", k=24))]) for _ in range(30))
        known = sorted((start, start + rng.randint(1, 60), 0, start) for start in rng.choices(range(len(text)), k=5))
        free = [s for s in opaque_spans(text, []) if not any(a < s[1] and s[0] < b for a, b, *_ in known)]
        assert opaque_spans(text, known) == free


def test_masking_overlapping_secrets(spark):
    text = "token=" + "0af1" * 8 + " end"  # made-up credential, found as an assignment and as a hex value
    rows = [(1, text, "en", "one", None, "x", 1)]
    assert without_live_secrets(spark.createDataFrame(rows, SCHEMA)).first().text == "token=" + "*" * 32 + " end"


def test_source_targets():
    assert source_targets({"a": 100, "b": 100, None: 100}) == pytest.approx({"a": 187.5, "b": 75, None: 37.5})
    assert source_targets({"a": 10, "b": 100, "c": 100}) == pytest.approx({"a": 30, "b": 120, "c": 60})
    assert source_targets({"a": 0}) == {"a": 0} and source_targets({}) == {}


def test_mix_meets_targets(spark, empty):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.randint(0, 20)), "en", None if i % 4 == 3 else f"s{i % 4}", None, "x", 1) for i in range(3000)]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(documents).collect()
    assert sorted(got) == sorted(mix_sources(documents.repartition(5)).collect())
    assert all(r.size == len(words(rows[r.doc_id][1])) and r.taken <= 3 * r.size for r in got)
    for source in (0, 1, 2, 3):
        own = [r for r in got if r.doc_id % 4 == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=21)
    assert mix_sources(empty).count() == 0


def test_mix_with_sources_without_words(spark):
    rows = [(i, "one two three" if i < 50 else [None, "", " \t"][i % 3], "en", "full" if i < 50 else "void", None, "x", 1) for i in range(80)]
    got = {r.doc_id: r for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 80 and all((got[i].size, got[i].taken, got[i].target) == (0, 0, 0.0) for i in range(50, 80))
    assert sum(got[i].taken for i in range(50)) == pytest.approx(150, abs=3)
    void = spark.createDataFrame(rows[50:], SCHEMA)
    assert [r.taken for r in mix_sources(void).collect()] == [0] * 30 and mixed_documents(void).count() == 30


def vectors(spark, count):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=16).tolist(), "x") for i in range(count)]
    rows[3:8] = [(3, None, "x"), (4, [math.nan] * 16, "x"), (5, [None] * 16, "x"), (6, [0.0] * 16, "x"), (7, rows[8][1], "x")]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")


def best(rows, scale, zeros):
    usable = [(i, [math.floor(scale * x) for x in v] if scale else v) for i, v, _ in rows
              if v and all(x is not None and math.isfinite(x) for x in v) and (zeros or any(v))]
    for q, own in usable:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in usable if i != q)
            yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1))


def test_highest_scores_are_exact(spark):
    rows, embeddings = vectors(spark, 1500)
    got = {tuple(r) for r in highest_scores(embeddings, F.col("vec_id") % 20 == 0).collect()}
    assert got == set(best(rows, 64, True))
    assert highest_scores(embeddings.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_nearest_vectors_are_mostly_found(spark):
    rows, embeddings = vectors(spark, 1500)
    got = nearest_vectors(embeddings, F.col("vec_id") % 20 == 0).collect()
    expected = {(q, i): score for q, _, i, score in best(rows, None, False)}
    found = [r for r in got if (r.query_id, r.vec_id) in expected]
    assert len(got) == len(expected) and len(found) >= 0.9 * len(expected)
    assert all(r.score == pytest.approx(expected[r.query_id, r.vec_id]) for r in found)
    assert nearest_vectors(embeddings.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_main_text(spark):
    pages = [
        (1, "u", "<html><nav><a>Home</a></nav><article><h1>T &amp; U</h1><p>One\n two<b>!</b><p>Three</article><footer>f</footer>"),
        (2, "u", "<body><div class='sidebar'><p>Popular now</p></div><div class='post'><p>The text of the post.</p>"
                 "<div class='comments'><p>A reader says so.</p></div></div><script>var a='<p>x</p>'</script></body>"),
        (3, None, None), (4, "u", ""), (5, "u", "only text"), (6, "u", "<article><p>cut off &lt"), (6, "u", "<<<>"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = sorted((r.page_id, r.text) for r in extract_main_text(frame).collect())
    assert got[:6] == [(1, "T & U\nOne two!\nThree"), (2, "The text of the post."), (3, ""), (4, ""), (5, "only text"), (6, "<<<>")]
    assert got[6] == (6, "cut off <")


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><article><p>The text.</p></article></body></html>",
    "<html><head><title>T</title><noscript><img src=x>off</noscript><article><p>The text.</p></article></html>",
    "<head><noscript><style>p {}</style><body><article><p>The text.",
    "<head><title>T</title>The text.",
    "<html><head><title>T</title></head><body><article><p>The text.</p></article></body></html>",
])
def test_main_text_of_pages_that_leave_out_the_end_of_the_head(page):
    assert main_text(page, trained_model()) == "The text."


def test_table_sections_end_one_another():
    tree = PageTree("<table><caption>a<thead><tr><th>b<tbody><tr><td>c<tr><td>d<tfoot><tr><td>e</table>")
    assert [tree.nodes[n.parent].tag for n in tree.nodes if n.tag in ("thead", "tbody", "tfoot")] == ["table"] * 3


def test_quality_keeps_good_and_drops_bad_documents(spark, empty):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 80) if i % 4 else sentence(rng, 80).upper().replace(" ", "!! "), "en", "s", None, "x", 1) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 800, 3)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in resample_documents(spark.createDataFrame(rows + [(900, None, "en", "s", None, "x", 1)], SCHEMA), labels).collect()}
    unlabelled = [i for i in range(800) if i % 3]
    assert sum(i in kept for i in unlabelled if i % 4) >= 0.98 * sum(1 for i in unlabelled if i % 4)
    assert sum(i in kept for i in unlabelled if not i % 4) <= 0.05 * len(unlabelled)
    assert resample_documents(empty, labels.limit(0)).count() == 0


def test_unlike_texts_under_one_id_stay(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 40) for _ in range(3)]
    rows = [(i, text, "en", "s", None, "x", 1) for i, text in [(1, texts[0]), (1, texts[1]), (2, texts[1]), (None, texts[2]), (None, texts[2]), (3, None)]]
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.text or "" for r in kept) == ["", *sorted(texts)]


def test_pipeline_stages_with_clashing_columns(spark, documents, scratch):
    spark.createDataFrame([(0, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    names = ["_good", "_quality", "_id", "_dropped", "_live", "_copy", "document", "size", "row", "live", "target", "copies", "text_hash", "score", "key"]
    wide = documents.limit(12).select("*", *[F.lit(7).alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, wide, scratch)
        assert result.columns == wide.columns and all(r[name] == 7 for r in result.collect() for name in names)
    assert corpus_pipeline.pack(spark, wide, scratch).count() > 0


def test_pipeline_stages_keep_the_columns(spark, documents, rows, scratch):
    spark.createDataFrame([(0, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, documents, scratch)
        assert result.columns == documents.columns and 0 < result.count() <= 3 * len(rows)
    documents.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() > 0
