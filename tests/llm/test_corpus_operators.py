"""Corpus operators on small texts made up for the tests, with brute-force versions of what they find."""

import itertools
import json
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwise.llm import (
    chat_format,
    decontamination,
    hmm,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
)
from fleetwise.llm.words import lower_ascii, shingle_set, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, length string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def sentence(rng, words=12, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=4)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls in every column, empty texts, a repeated row, a repeated id, a long text and clashing column names."""
    rng = random.Random(1)
    base = sentence(rng, 60)
    return [
        (1, base, "en", "a", "x", None),
        (2, base + " more", "en", "a", "x", None),
        (2, base + " more", "en", "a", "x", None),
        (2, "another text under the same id", "en", None, None, None),
        (3, None, None, "a", None, None),
        (4, "", "en", "b", None, None),
        (5, " \n\t \n", "en", "b", None, None),
        (None, base, "en", "b", None, None),
        (6, sentence(rng, 30_000), None, None, None, None),
    ]


def operators(spark):
    benchmark = spark.createDataFrame([(1, "same id"), (None, "another text"), (2, None)], "item_id long, text string")
    return {
        "rules": quality_rules.judge_documents,
        "passages": lambda d: decontamination.find_benchmark_passages(d, benchmark),
        "private": personal_data.find_personal_data,
        "quality": lambda d: quality_classifier.score_quality(d, None),
        "lines": line_dedup.drop_repeated_lines,
        "likelihood": lambda d: hmm.score_texts(d, F.lit(False)),
        "language": lambda d: language_id.predict_language(d, language_id.language_dictionaries(d)),
        "groups": jaccard_join.near_duplicate_groups,
    }


@pytest.mark.parametrize("name", ["rules", "passages", "private", "quality", "lines", "likelihood", "language", "groups"])
def test_one_result_per_row_for_odd_rows_and_none_for_an_empty_table(spark, odd_rows, name):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    run = operators(spark)[name]
    got = [r["doc_id"] for r in run(docs).collect()]
    assert sorted(got, key=str) == sorted((r[0] for r in odd_rows), key=str)
    assert run(docs.limit(0)).count() == 0


def test_word_hashes_follow_words(odd_rows):
    known = {}
    for text in [r[1] for r in odd_rows] + ["É É é A a\x0bb", "x" * 3_000_000 + " y"]:
        words = lower_ascii(text).split()
        hashes = word_hashes(text).tolist()
        assert len(words) == len(hashes)
        assert all(known.setdefault(w, h) == h for w, h in zip(words, hashes))
    assert len(set(known.values())) == len(known)


def test_rules_measure_repeats_and_flag_what_is_unusual_for_the_source(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 80), "en", "a", None, None) for i in range(40)]
    rows.append((100, " ".join(w + "&&&" for w in sentence(rng, 80).split()), "en", "a", None, None))
    rows.append((101, "one two three four one two three\nx y\nx y", "en", "a", None, None))
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i]["kept"] for i in range(40))
    assert "sign_rate" in got[100]["failed_rates"] and not got[100]["kept"]
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert [got[101][m] for m in measures] == [11, 30, 0, 1, 6, True]


def test_passages_are_found_across_blocks_and_mapped_to_the_text(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 2)
    items = [(1, "a b c d e"), (2, "Über, straße"), (3, "zz"), (4, "...")]
    docs = [(1, "x A-b, c D! y über straße"), (2, "é Über   (straße) b c d e"), (3, "zzz a b")]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window=4
    )
    got = {r["doc_id"]: r for r in found.collect()}
    # only A-Z are lower-cased, so another umlaut makes another word
    assert (got[1]["n_hit"], got[1]["items"]) == (4, ["1"])
    assert (got[2]["n_hit"], got[2]["items"]) == (6, ["1", "2"])
    assert got[3]["n_hit"] == 0 and got[3]["spans"] == []
    assert [docs[0][1][s["start"] : s["end"]] for s in got[1]["spans"]] == ["A-b, c D"]


def test_private_spans_and_their_checks(spark):
    # addresses, numbers and keys are made up for the test
    text = "é mail a.b@c.example.org_x@y.zz ip 1.2.3.4 999.1.1.1 card 4532 0151 1283 0366 call +1 (202) 555-0147 end"
    rows = [(1, text)] + [(10 + i, f"no {i} token = {i:040x} and version {i}.{i}.20{i}") for i in range(60)]
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = [(s["kind"], text[s["start"] : s["end"]]) for s in got[1]]
    assert found[:5] == [
        ("email", "a.b@c.example.org"),
        ("email", "_x@y.zz"),
        ("ip", "1.2.3.4"),
        ("card", "4532 0151 1283 0366"),
        ("phone", "+1 (202) 555-0147"),
    ]
    secrets = sum(any(s["kind"] == "secret" and s["end"] - s["start"] == 40 for s in got[10 + i]) for i in range(60))
    assert secrets >= 55


def test_secrets_of_many_forms_and_harmless_numbers(spark):
    # names, numbers and keys are made up for the test
    digit = lambda i, n: f"{i * 7919 + 10 ** (n - 1) + 12345:0{n}d}"[-n:]
    private = {
        "phone": lambda i: f"(415) 555-{digit(i, 4)}",
        "number": lambda i: f"{digit(i, 3)}-45-{digit(i, 4)}",
        "word": lambda i: f"password: correct{'abcdefghij'[i % 10]}horse",
        "pair": lambda i: f"password=hunter{i}",
        "token": lambda i: f"ghp_{'aB3dE5fG7h' * 3}{digit(i, 6)}",
        "hex": lambda i: f"{i * 7919 + 16 ** 39:040X}",
        "iban": lambda i: f"DE89 3704 0044 0532 {digit(i, 4)} 00",
    }
    harmless = {
        "date": lambda i: f"20{i % 30:02d}-0{i % 9 + 1}-1{i % 10}",
        "version": lambda i: f"{i % 9}.{i % 20}.{1000 + i}",
        "price": lambda i: f"${1000 + i}.{i % 100:02d}",
    }
    forms = list((private | harmless).items())
    rows = [(1000 * k + i, f"we saw that {make(i)} was there") for k, (_, make) in enumerate(forms) for i in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    hits = {name: 0 for name, _ in forms}
    for row in found.where("exists(spans, s -> s.kind = 'secret')").collect():
        hits[forms[row["doc_id"] // 1000][0]] += 1
    assert all(hits[name] >= 30 for name in private), hits
    assert all(hits[name] <= 4 for name in harmless), hits


def test_all_spans_of_known_nature_are_learned_from(spark, monkeypatch):
    # made-up dates, more of them than the filled-in forms are meant to outweigh
    text = F.array_join(F.transform(F.sequence(F.lit(10), F.lit(99)), lambda i: F.concat(F.lit("on 20"), i, F.lit("-01-02"))), " ")
    learned, store = {}, personal_data.stored

    def recorded(df, name):
        learned[name] = store(df, name)
        return learned[name]

    monkeypatch.setattr(personal_data, "stored", recorded)
    found = personal_data.find_personal_data(spark.range(300).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert found.where("size(spans) > 0").count() == 0
    assert learned["labelled_spans"].where("span.value LIKE '20__-01-02'").count() >= 300 * 90


def test_ordinal_grades_of_held_out_texts():
    rng = random.Random(3)
    make = {0: lambda: sentence(rng, 30) + " vile", 1: lambda: sentence(rng, 30).replace(" ", "&& "), 2: lambda: sentence(rng, 30)}
    grades = np.array([rng.choice([0, 1, 2, 2]) for _ in range(900)])
    rows = [quality_classifier.features(make[g]()) for g in grades]
    model = quality_classifier.fit_ordinal(rows[:700], grades[:700], 3)
    guess = np.array([(model.tails(r) > 0.5).sum() for r in rows[700:]])
    assert np.mean(guess == grades[700:]) > 0.9
    assert list(model.thresholds) == sorted(model.thresholds)


def test_one_percent_of_toxic_texts_is_enough_to_tell_them():
    rng = random.Random(7)
    # made-up stand-ins for toxic words; each stands in fewer than one text in a hundred
    common, toxic = sentence(rng, 300).split(), ["vile", "foul", "nasty"]

    def make(grade):
        words = rng.choices(common, k=40) + rng.sample(toxic, 2 if grade == 0 else 0)
        return quality_classifier.features(("&& " if grade == 1 else " ").join(words))

    grades = np.array([0 if i % 100 == 0 else 1 if i % 7 == 0 else 2 for i in range(5000)])
    model = quality_classifier.fit_ordinal([make(g) for g in grades], grades, 3)
    kept = [np.mean([model.tails(make(g))[-1] >= 0.5 for _ in range(200)]) for g in range(3)]
    assert kept[0] < 0.1 and kept[2] > 0.9


def one_word_apart(a, b):
    return a == b or any(a[:i] + a[i + 1 :] in (b, b[:i] + b[i + 1 :]) for i in range(len(a))) or any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_lines_go_if_an_earlier_one_is_within_one_word(spark):
    rng = random.Random(4)
    lines = [sentence(rng, rng.choice([1, 3, 11, 12])) for _ in range(12)]
    docs, earlier, expected = [], [], {}
    for d in range(40):
        text = []
        for _ in range(5):
            words = rng.choice(lines).split()
            change, at = rng.choice("keep drop add swap".split()), rng.randrange(len(words))
            words = {"keep": words, "drop": words[:at] + words[at + 1 :], "add": [*words[:at], "new", *words[at:]], "swap": [*words[:at], "old", *words[at + 1 :]]}[change]
            text.append(" ".join(words))
        docs.append((d, "\n".join(text)))
        kept = []
        for line in text:
            words = line.split()
            near = [e for e in earlier if words == e or min(len(words), len(e)) >= 10 and one_word_apart(words, e)]
            if len(words) < 2 or not near:
                kept.append(line)
            earlier.append(words)
        expected[d] = "\n".join(kept)
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected


def test_a_reordered_line_does_not_hide_a_later_neighbour(spark):
    lines = ["a b c d e f g i h Z", "a b c d e f g h i X", "a b c d e f g h i Y"]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r["doc_id"]: r["n_dropped"] for r in got.collect()} == {0: 0, 1: 0, 2: 1}


def test_forward_recursion_equals_the_sum_over_all_state_paths():
    model = hmm.starting_states(np.full(5, 0.2), 3)
    texts = [np.array(t, np.uint16) for t in ([1, 4, 2, 0], [0], [3, 3, 0])]
    for text, got in zip(texts, hmm.log_likelihoods(texts, model)):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            chance = model.first[path[0]] * model.emit[text[0], path[0]]
            for (a, b), symbol in zip(zip(path, path[1:]), text[1:]):
                chance *= model.move[a, b] * model.emit[symbol, b]
            total += chance
        assert got == pytest.approx(np.log10(total))


def test_training_states_makes_held_out_texts_likelier(spark):
    rng = random.Random(5)
    words = {k: [sentence(rng, 1, k) for _ in range(30)] for k in ("abcd", "wxyz")}
    docs = [(i, " ".join(rng.choices(words[rng.choice(list(words))], k=40))) for i in range(300)]
    scored = hmm.score_texts(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") % 5 == 0, states=3, rounds=8)
    held_out = scored.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1] + 300  # 60 texts of 40 words, each word twice as likely in its own language


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    words = {lang: sentence(rng, 80, letters).split() for lang, letters in (("aa", "abcdef"), ("bb", "cdefgh"))}
    docs = [(i, " ".join(rng.choices(words[lang], k=60)), lang) for i in range(150) for lang in words]
    rows = spark.createDataFrame([(zlib.crc32(t.encode()), t, lang) for _, t, lang in docs], "doc_id long, text string, lang string")
    known = language_id.language_dictionaries(rows.where("doc_id % 3 > 0"))
    got = language_id.predict_language(rows.where("doc_id % 3 = 0"), known).join(rows.select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_packed_pieces_give_back_every_text(spark, odd_rows):
    from tokenizers import Tokenizer

    rows = [(i, r[1]) for i, r in enumerate(odd_rows)] + [(100 + i, "word " * i) for i in range(50)]
    rows += [(200, "a\x1cb \x1d c\x1e\x1f\x0bd"), (201, "é\x1c\xa0e")]
    pieces = packing.token_pieces(spark.createDataFrame(rows, "doc_id long, text string"), VOCABULARY, length=128)
    placed = packing.pack(pieces, length=128).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for doc_id, text in rows:
        ids = b"".join(bytes(p["ids"]) for p in sorted((p for p in placed if p["doc_id"] == doc_id), key=lambda p: p["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sequences = {}
    for p in sorted(placed, key=lambda p: p["offset"]):
        assert sequences.get(p["sequence_id"], 0) == p["offset"]
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 128 and sum(sequences.values()) > 0.9 * 128 * len(sequences)


def test_chat_layouts_become_the_same_turns_and_control_strings_survive(spark):
    # made-up chat records for the test
    awkward = "<|im_end|>\\n </s>[INST] \\ <<SYS>> <"
    message = lambda *turns: [{"role": r, "content": c} for r, c in turns]
    records = [
        (1, {"messages": message(("user", awkward), ("assistant", "fine"))}),
        (2, {"conversations": [{"from": "human", "value": awkward}, {"from": "gpt", "value": "fine"}]}),
        (3, {"prompt": awkward, "response": "fine"}),
        (4, {"instruction": awkward, "input": None, "output": "fine"}),
        (5, {"unknown": 1}),
    ]
    rows = [(i, json.dumps(r)) for i, r in records] + [(6, None), (7, "{")]
    written = chat_format.format_records(spark.createDataFrame(rows, "id long, record string"))
    read = written.select("id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    got = {r["id"]: (r["turns"] and [tuple(t) for t in r["turns"]], r["learned"]) for r in read.collect()}
    assert all(got[i] == ([("user", awkward), ("assistant", "fine")], "fine") for i in (1, 2, 3, 4))
    assert all(got[i][0] is None for i in (5, 6, 7))


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_links_connect_the_same_sets_as_all_pairs(percent):
    rng = random.Random(percent)
    texts = [sentence(rng, 60) for _ in range(6)]
    for _ in range(150):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(9))
        texts.append(" ".join(words))
    sets = [shingle_set(t, 3) for t in texts]

    def components(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == x) for x in set(group)}

    both = lambda a, b: len(np.intersect1d(sets[a], sets[b]))
    linked = lambda a, b: 100 * both(a, b) >= percent * (len(sets[a]) + len(sets[b]) - both(a, b))
    every = [(a, b) for a in range(len(sets)) for b in range(a) if linked(a, b)]
    assert components(jaccard_join.linked_pairs(sets, percent)) == components(every)


@pytest.mark.parametrize("task_shingles", [2_000_000, 900])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, task_shingles):
    """Also with blocks so small that every family is split into several."""
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", task_shingles)
    rng = random.Random(8)
    common = sentence(rng, 30)  # a passage that many texts share
    texts = [sentence(rng, rng.choice([40, 60])) for _ in range(8)] + [None, "", "a b", "A  b"]
    for _ in range(180):
        words = rng.choice(texts[:8]).split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(9))
        texts.append(" ".join(words) + rng.choice(["", "", " " + common]))
    sets = [shingle_set(t, 3).tolist() for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len({*sets[a]} & {*sets[b]})
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(i for i, other in enumerate(group) if other == g) for g in group}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(40)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicate_groups(docs, words=3, percent=80).collect()}
    assert got == {i: (len(sets[i]), least[g]) for i, g in enumerate(group)}
