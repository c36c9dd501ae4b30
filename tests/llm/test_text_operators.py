import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
from corpus_rows import documents, folder_with, odd_texts, prose
from pyspark.sql import functions as F

import corpus_pipeline
from gridwatch.llm import content_chunks, language, licenses, quality, text_rules


def labelled(spark, path):
    """Prose in two languages, and junk made of signs; labels say which is which."""
    texts = [prose(i, 60, "de" if i % 3 == 1 else "en") if i % 4 else f"{'### $$$' if i % 8 else 'AA!! BB!!'} {i} " * 40 for i in range(240)]
    docs = documents(spark, texts).where("doc_id is not null")
    return docs, folder_with(spark, path, docs, [(i, int(i % 4 > 0), 0) for i in range(240)])


def test_quality_tells_held_out_junk_from_prose(spark, tmp_path):
    docs, folder = labelled(spark, tmp_path)
    rows = [r for r in quality.quality_scores(spark, folder).collect() if r.held_out]
    assert len(rows) > 20 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == (r.doc_id % 4 > 0) for r in rows) >= 0.95 * len(rows)
    kept = quality.keep_good_documents(spark, docs, folder)
    assert kept.columns == docs.columns and 170 <= kept.count() <= 190


def test_quality_scores_odd_texts_without_any_label(spark, tmp_path):
    folder = folder_with(spark, tmp_path, documents(spark))
    assert quality.quality_scores(spark, folder).count() == len(odd_texts()) + 3


def test_language_of_held_out_texts(spark, tmp_path):
    docs, folder = labelled(spark, tmp_path)
    docs = docs.where("doc_id % 4 > 0")
    model = language.train_language_model(docs.selectExpr("doc_id", "text", "if(doc_id % 3 = 1, 'de', 'en') as lang").where("doc_id < 120"))
    rows = language.identify_language(docs.where("doc_id >= 120"), model).collect()
    assert all(r.lang_pred == ("de" if r.doc_id % 3 == 1 else "en") for r in rows)


def test_language_of_odd_texts(spark, tmp_path):
    folder = folder_with(spark, tmp_path, documents(spark))
    texts = odd_texts()
    for r in language.predicted_languages(spark, folder).collect():
        assert 0 <= r.score <= 1
        if r.doc_id is not None:
            assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or ""))


def test_text_vectors_equal_sums_run_by_run(monkeypatch):
    """Also for a text of many different letters, whose run vectors come in several batches."""
    monkeypatch.setattr(language, "RUN_VECTORS", 100)
    draw = np.random.default_rng(1)
    wide = "".join(map(chr, draw.integers(0x4E00, 0x9FA0, 400)))  # random signs made up for the test
    texts = [None, "", "123", "Ab", "word", prose(1), prose(2, lang="de"), wide, prose(1) + wide[:50]]
    letters = np.random.default_rng(language.SEED).choice(np.array([-1, 1]), (language.LETTER_VECTORS, language.DIMENSIONS))
    other = np.where(np.arange(language.DIMENSIONS) % 2, 1, -1)
    vector = lambda c: letters[1 + ord(c) % (language.LETTER_VECTORS - 1)] if c.isalpha() else other
    for text, got in zip(texts, language._text_vectors()(texts), strict=True):
        signs = [c if c.isalpha() else " " for c in f" {(text or '').lower()} "]
        runs = [r for r in zip([" ", *signs], signs, [*signs[1:], " "]) if not (r[1] == " " and " " in (r[0], r[2]))]
        total = sum((np.roll(vector(a), 2) * np.roll(vector(b), 1) * vector(c) for a, b, c in runs), np.zeros(language.DIMENSIONS))
        length = np.linalg.norm(total) if any(map(str.isalpha, text or "")) else 0
        assert np.allclose(got, total / length if length else 0, atol=1e-5)


def test_filters_keep_columns_of_any_name(spark, tmp_path):
    docs, folder = labelled(spark, tmp_path)
    docs = docs.withColumn("_keep", F.lit("own"))
    for stage in (quality.keep_good_documents, language.keep_known_languages):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and {r._keep for r in kept.collect()} == {"own"}


def test_license_phrases_equal_a_search_word_by_word(spark):
    texts = [*odd_texts(), "cc by nc cc by-NC", "Under the MIT license", "x under the mit licenses", "Apache License, Version 2.0 CC BY NC"]
    rows = licenses.find_phrases(spark.createDataFrame(list(enumerate(texts)), "key int, text string")).collect()
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.key] or "").lower())
        found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        want = len(words), len(found), min(places, default=None), max(places, default=None), sorted({label for _, label in found})
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want


def test_notices_equal_a_comparison_of_all_blocks(spark):
    filler = prose(3, 50)
    texts = [f"{filler} {text.upper()} {filler}" for _, text in licenses.NOTICES]
    texts += [f"{prose(9, 17)} {' '.join(text.split()[1:])}, {filler}" for _, text in licenses.NOTICES] + odd_texts()
    got = {(r.key, r.label) for r in licenses.match_notices(spark.createDataFrame(list(enumerate(texts)), "key int, text string")).collect()}
    want = set()
    for key, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        found = []
        for block, at in enumerate(range(0, max(len(words), 1), 18)):
            own = set(words[at : at + 36])
            for label, notice in licenses.NOTICES:
                part = len(own & set(notice.split())) / len(set(notice.split()))
                if part >= 0.9 - 1e-9:
                    found.append((block, label, part, own & set(notice.split()), set(notice.split())))
        want |= {
            (key, label)
            for block, label, part, own, _ in found
            if not any(abs(b - block) <= 1 and other != label and p > part and own <= notice for b, other, p, _, notice in found)
        }
    assert got == want and {(i, label) for i, (label, _) in enumerate(licenses.NOTICES)} <= got


def test_notices_side_by_side_are_all_found(spark):
    notices = dict(reversed(licenses.NOTICES))  # the first one of each license
    mit, gpl_2, gpl_3 = notices["mit"].replace("hereby", "herewith"), notices["gpl-2"], notices["gpl-3"]
    texts = {
        f"{mit} {gpl_3}": {"mit", "gpl-3"},
        f"{gpl_3} {prose(1, 9)} {mit}": {"mit", "gpl-3"},
        f"{gpl_2.replace('work', 'program')} {gpl_3}": {"gpl-2", "gpl-3"},
        f"{prose(2, 30)} {gpl_3} {prose(3, 30)}": {"gpl-3"},
        f"{prose(2, 30)} {gpl_2} {prose(3, 30)}": {"gpl-2"},
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "key int, text string")
    rows = licenses.match_notices(docs).collect()
    assert [{r.label for r in rows if r.key == key} for key in range(len(texts))] == list(texts.values())
    assert len({(r.key, r.block, r.label) for r in rows}) == len(rows)


def test_license_scan_judges_each_row_by_its_text(spark, tmp_path):
    """Null and repeated ids, and a text of a million words."""
    gpl_3 = dict(licenses.NOTICES)["gpl-3"]
    texts = {1: "plain text", 2: None, 3: f"{prose(1, 1_000_000)} {gpl_3} {prose(2, 40)}"}
    rows = [*texts.items(), (1, f"x {gpl_3}"), (None, f"{gpl_3} y"), (None, "under the MIT license"), (None, "plain"), (1, "plain text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.n_words, r.labels) for r in licenses.scan_licenses(spark, folder_with(spark, tmp_path, docs)).collect()]
    n = len(gpl_3.split())
    want = [(1, 2, ""), (1, 2, ""), (2, 0, ""), (3, 1_000_040 + n, "gpl-3"), (1, n + 1, "gpl-3"), (None, n + 1, "gpl-3"), (None, 4, "mit"), (None, 1, "")]
    assert sorted(got, key=str) == sorted(want, key=str)
    empty = folder_with(spark, tmp_path / "empty", docs.limit(0))
    assert licenses.scan_licenses(spark, empty).count() == 0


def test_text_rules_equal_plain_counts(spark, tmp_path):
    texts = odd_texts()
    for r in text_rules.text_rules(spark, folder_with(spark, tmp_path, documents(spark))).collect():
        text = texts[r.doc_id] or "" if r.doc_id is not None else None
        if text is None:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def varied_prose(seed: int, size: int) -> str:
    """Text of ``size`` characters from 4000 invented words, which compresses like real prose."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("bdfklmnprstv") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(4000)]
    return " ".join(draw.choice(words) for _ in range(size))[:size]


def kept_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "key int, text string")
    return [r.kept for r in sorted(text_rules.check_texts(docs).collect(), key=lambda r: r.key)]


def test_encoded_data_is_rejected_at_any_length(spark):
    draw = random.Random(4)

    def encoded(size):  # random bytes made up for the test, in lines of 48 signs
        return re.sub("(.{48})", r"\1\n", base64.b64encode(draw.randbytes(size)).decode())[:size]

    sizes = (600, 1000, 1100, 2100, 2500, 4096, 8000, 8200, 70_000)
    assert kept_texts(spark, [varied_prose(size, size) for size in (*sizes, 200_000)]) == [True] * 10
    assert kept_texts(spark, [encoded(size) for size in sizes]) == [False] * 9
    assert kept_texts(spark, [varied_prose(1, 100_000) + "\n" + encoded(100_000)]) == [False]


def test_noise_at_the_end_of_a_text_is_rejected(spark):
    draw = random.Random(5)
    noise = "".join(chr(draw.randrange(33, 127)) for _ in range(2047))  # made up for the test
    head = varied_prose(6, 2048)
    assert kept_texts(spark, [head + varied_prose(7, 2047), head + noise, head + "ab " * 682]) == [True, False, False]


def test_fingerprints_of_edited_copies(spark, tmp_path):
    rows = {r.doc_id: r.text or "" for r in documents(spark).where("doc_id is not null").collect()}
    docs = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    order = sorted(rows, reverse=True)
    found = content_chunks.document_fingerprints(spark, folder_with(spark, tmp_path, docs)).collect()
    assert sorted(r.doc_id for r in found) == sorted(rows)
    for r in found:
        text, after = rows[r.doc_id], rows[order[(order.index(r.doc_id) + 1) % len(order)]]
        third = len(text) // 3
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - third] + after[:third]).encode()).hexdigest()
        assert r.n_chars == len(text) and 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if len(text) > 500:
            assert r.near_edited > 0.5
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[8] == prints[9] != prints[10]
    assert content_chunks.compare_with_edits(docs.limit(0)).count() == 0


def test_chunk_ends_do_not_depend_on_what_stands_before():
    ends, text = content_chunks.chunker(), prose(5, 2000).encode()
    own = {text[a:b] for a, b in zip([0, *ends(text)], ends(text), strict=False)}
    moved = b"other words before it " + text
    shared = sum(len(moved[a:b]) for a, b in zip([0, *ends(moved)], ends(moved), strict=False) if moved[a:b] in own)
    assert shared > 0.95 * len(text)


def test_pipeline_ends_in_full_sequences(spark, tmp_path):
    _, folder = labelled(spark, tmp_path)
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r.doc_id % 4 > 0 for r in rows if r.doc_id not in (None,))
    assert max(r.offset + r.length for r in rows) <= 4096
    assert all(len(r.ids) == 4 * r.length for r in rows)
