"""Fingerprints, fill-in-the-middle examples and phrases against plain Python versions.

Texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.fingerprints import compare_with_edited, fingerprint_documents, fingerprints_within
from skyledger.llm.infilling import BoundaryIndex, fill_in_middle, restored_text
from skyledger.llm.phrases import mine_phrases
from skyledger.llm.words import text_bytes

SCHEMA = "doc_id long, text string, lang string, fingerprint int, part string, words int, form string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdéfgh", k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [sentence(rng, rng.randint(20, 90)) for _ in range(40)]
    texts += [None, "", " \n", "x", "日本語のテキスト。" * 30, "🙂é" * 9, texts[3], texts[3], "holds <M> a mark", sentence(rng, 9000)]
    return [(3 * i, text, ["en", "fr", None][i % 3], 1, "p", 2, "f") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fingerprints_of_edited_texts(spark, documents, rows, empty):
    got = {r.doc_id: r for r in compare_with_edited(documents).collect()}
    order = sorted(rows, key=lambda row: -row[0])
    assert len(got) == len(rows)
    for row, following in zip(order, order[1:] + order[:1]):
        text, after, found = row[1] or "", following[1] or "", got[row[0]]
        replaced = len(text) // 3
        edited = text[:len(text) - replaced] + after[:replaced]
        assert (found.n_chars, found.edited_sha256) == (len(text), sha(edited))
        assert 0 <= found.near_next <= 1 and 0 <= found.near_edited <= 1
        assert (found.near_next == 1) == (found.fingerprint == got[following[0]].fingerprint)
        if len(text.split()) > 20 and text != after:
            assert found.near_edited > 0.4 > found.near_next
    alone = compare_with_edited(documents.where("doc_id = 9")).collect()
    assert [(r.doc_id, r.near_next) for r in alone] == [(9, 1.0)]
    assert compare_with_edited(empty).count() == 0


def test_repeated_and_missing_ids_are_compared(spark):
    rows = [(None, "a b", "en", 1, "p", 2, "f"), (None, "c d", "en", 1, "p", 2, "f"), (1, "e f", "en", 1, "p", 2, "f"), (1, "e f", "en", 1, "p", 2, "f")]
    got = compare_with_edited(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "None", "None"]


@pytest.mark.parametrize("shared", [1, 2])
def test_all_fingerprints_within_the_radius_are_found(spark, shared):
    rng = random.Random(2)
    made = [rng.getrandbits(256) for _ in range(15)]
    for one in list(made):
        for bits in range(1, 12):
            made.append(one ^ sum(1 << bit for bit in rng.sample(range(256), bits)))
    frame = spark.createDataFrame([(f"{x:064x}",) for x in made + made[:9]] + [(None,)], "fingerprint string")
    queries = made[::4]
    got = fingerprints_within(spark.createDataFrame([(f"{x:064x}",) for x in queries], "fingerprint string"), frame, shared_blocks=shared).collect()
    expected = {(f"{q:064x}", f"{x:064x}", (q ^ x).bit_count()) for q in queries for x in made if (q ^ x).bit_count() <= 6}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_equal_texts_have_equal_fingerprints(documents, rows):
    got = {r.doc_id: r.fingerprint for r in fingerprint_documents(documents).collect()}
    assert got[9] == got[3 * 46] == got[3 * 47] and got[120] == got[123] == "0" * 64


def test_boundary_index_is_exact():
    rng = random.Random(4)
    texts = ["a" * 3000 + "🙂" * 3000 + "é" * 2000, "", "日", "".join(rng.choices("aé日🙂", k=5000)), "plain"]
    index = BoundaryIndex(*text_bytes(pa.array(texts)))
    assert len(index.ranks) > len(texts)
    for i, text in enumerate(texts):
        cuts = np.arange(len(text) + 1)
        start = sum(len(t.encode()) for t in texts[:i])
        expected = start + np.cumsum([0] + [len(c.encode()) for c in text])
        assert index.offsets(np.full(len(cuts), i), cuts).tolist() == expected.tolist()


def test_fill_in_middle(documents, rows, empty):
    restored = restored_text(F.col("output"), F.col("form")).alias("restored")
    got = {r.doc_id: r for r in fill_in_middle(documents).select("*", restored).collect()}
    forms = Counter()
    for doc_id, text, *_ in rows:
        text, found = text or "", got[doc_id]
        digits = sha(f"1:{doc_id}")
        one, two, three, four = (int(digits[k:k + 8], 16) for k in range(0, 32, 8))
        low, high = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        form = "spm" if four % 100 < 20 else "psm"
        if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
            form = "plain"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        chars = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (found.n, found.form, found.output, found.restored) == (len(text), form, output, text)
        assert (found.prefix_chars, found.middle_chars) == chars
        forms[form] += 1
    assert len(forms) == 3
    assert fill_in_middle(empty).count() == 0


def brute_force_phrases(rows, least, reported):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(own)
            for k in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(own[i:i + k]) for i in range(len(own) - k + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if (q := p[i:i + k]) and a >= f[q]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                   for rank, (score, a, p, l, r) in enumerate(sorted(found)[:reported], 1)]
    return sorted(result)


def test_phrases(spark, empty):
    rng = random.Random(12)
    words = ["The", "of", "é", "Ab", "un", "x\xa0y", "z", "日本"]
    rows = []
    for i in range(500):
        text = "".join(rng.choices(words, weights=[8, 6, 5, 4, 3, 2, 1, 1])[0] + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(rng.randint(0, 60)))
        text += rng.choice(["", "all rights of the owner reserved", "un un un un un un un", " once upon a time there was one"])
        rows.append((i, text, ["en", "en", "fr", None][i % 4], 1, "p", 2, "f"))
    rows += [(900, None, "en", 1, "p", 2, "f"), (901, "", None, 1, "p", 2, "f"), (902, "the of " * 3000, "fr", 1, "p", 2, "f")] + rows[:40]
    got = sorted(tuple(r) for r in mine_phrases(spark.createDataFrame(rows, SCHEMA), 300, 20).collect())
    expected = brute_force_phrases(rows, 20, 300)
    assert len(expected) > 150 and got == expected
    assert mine_phrases(empty).count() == 0
