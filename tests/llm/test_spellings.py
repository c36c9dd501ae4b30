import random

from gridwatch.llm import spellings as S


def edits(word, letters):
    """Everything one inserted, deleted or replaced letter away from ``word``."""
    shorter = {word[:i] + word[i + 1 :] for i in range(len(word))}
    replaced = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    longer = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (shorter | replaced | longer) - {word}


def expected(times):
    kept = {w: n for w, n in times.items() if len(w) >= 6 and n >= 5}
    letters = {c for w in kept for c in w}
    near = {w: [x for x in edits(w, letters) if x in kept] for w in kept}
    best = {w: min(found, key=lambda x: (-kept[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if kept[x] >= 5 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted(((w, n, len(near[w]), form.get(w), kept.get(form.get(w)), root(w)) for w, n in kept.items()), key=str)


def grouped(spark, times):
    counted = spark.createDataFrame(list(times.items()), "word string, n int")
    occurrences = counted.selectExpr("word", "explode(sequence(1, n)) as doc_id")  # an extra column is ignored
    return sorted((tuple(r) for r in S.group_spellings(occurrences).collect()), key=str)


def test_variants_equal_brute_force(spark):
    draw = random.Random(1)
    # Few letters, so that most words have near ones and repeated letters; made up for the test.
    times = {"".join(draw.choice("abé") for _ in range(draw.randrange(5, 9))): draw.choice([4, 5, 6, 30, 160]) for _ in range(900)}
    assert grouped(spark, times) == expected(times)


def test_forms_are_followed_to_the_last(spark):
    times = {"abcdef" + "g" * i: 5 ** (i + 1) for i in range(6)} | {"öööööö": 5, "aaaaaa": 5, "aaaaaaa": 25}
    got = grouped(spark, times)
    assert got == expected(times)
    assert {root for word, *_, root in got if word.startswith("abc")} == {"abcdefggggg"}


def test_odd_words_and_empty_table(spark):
    rows = [(w,) for w in [None, "", "short", "with\x00mark", "with\x00marks", "abcdef"] for _ in range(5)]
    got = S.group_spellings(spark.createDataFrame(rows, "word string"))
    assert sorted(tuple(r) for r in got.collect()) == [(w, 5, 0, None, None, w) for w in ("abcdef", "with\x00mark", "with\x00marks")]
    assert S.group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    text = "Straße ÄB-cd\nx1Y é́"
    got = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(S.latin_runs("text")).collect()
    assert [r[0] for r in got] == [["straße", "Äb", "cd", "x", "y", "é"], [], []]
