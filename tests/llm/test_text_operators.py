"""Each operator against a plain computation of the same result on rows made for the test."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from mendtab.llm import byte_pairs, chat, credentials, fingerprints, language, line_dedup, near_duplicates, packing
from mendtab.llm import quality_rules, url_rules
from mendtab.llm.cuckoo import CuckooFilter

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi pi rho".split()
ODD = [None, "", " ", "\n", "é", "x" * 70_000, "\n\n a", "a\tb"]


def texts(n=60, seed=1):
    """Made-up texts, some of them near copies of others, and odd ones."""
    rng = random.Random(seed)
    out = [" ".join(rng.choices(WORDS, k=60)) for _ in range(n)]
    for i in range(0, n, 3):
        own = out[i].split(" ")
        own[rng.randrange(60)] = "other"
        out.append(" ".join(own))
    return out + out[:3] + ODD


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_common_lines_go_and_come_back(spark, none):
    rows = [(i, f"Shared \nown {i}\n") for i in range(9)] + [(9, None), (9, ""), (None, " shared\t\nlast")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = line_dedup.build_index(docs, 10)
    before = sorted(line_dedup.drop_common_lines(docs, index).collect(), key=str)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in before}[3] == (3, 1, "own 3\n")
    assert before == sorted(line_dedup.drop_common_lines(docs, index, max_sent_bytes=-1).collect(), key=str)
    part = docs.where("doc_id = 3")
    smaller = line_dedup.change_index(index, removed=part)
    assert {r.n_dropped for r in line_dedup.drop_common_lines(docs, smaller).collect()} == {0}
    again = line_dedup.change_index(smaller, added=part)
    assert before == sorted(line_dedup.drop_common_lines(docs, again).collect(), key=str)
    assert line_dedup.dedup_lines(none).count() == 0


def test_one_copy_of_a_common_text_stays(spark):
    copied = "one line\n\nand another"
    rows = [(i, copied) for i in range(20, 5, -1)] + [(2, "AND another \nown"), (1, "alone"), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for most in (line_dedup.MAX_SENT_BYTES, -1):
        got = line_dedup.dedup_lines_but_first(docs, 10, most)
        assert got.columns == ["doc_id", "n_lines", "n_dropped", "text"]
        texts = {r.doc_id: r.text for r in got.collect()}
        assert len(texts) == len(rows) and texts[1] == "alone" and texts[2] == "AND another \nown"
        assert texts[6] == "one line\n" and {texts[i] for i in [None, *range(7, 21)]} == {""}
    line = spark.createDataFrame([(i, "a text of one line") for i in range(30)], "doc_id long, text string")
    kept = corpus_pipeline.drop_repeated_lines(spark, line, "").collect()
    assert [tuple(r) for r in kept] == [(0, "a text of one line")]


def test_cuckoo_filter():
    keys = np.random.default_rng(0).integers(1, 2**63, 5000).astype(np.uint64)
    made = CuckooFilter.of(keys[:4000])
    assert made.contains(keys[:4000]).all() and not made.contains(keys[4000:]).any()
    made.delete(keys[:2000])
    assert not made.contains(keys[:2000]).any() and made.contains(keys[2000:4000]).all()


def test_near_duplicates_match_all_pairs(spark, docs, none):
    sets = {}
    for i, text in enumerate(texts()):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = set(zip(own, own[1:])) or ({tuple(own)} if own else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.group_near_duplicates(docs, 2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}
    assert near_duplicates.drop_near_duplicates(docs, 2).count() == len(set(root.values()))
    assert near_duplicates.group_near_duplicates(none).count() == 0


def test_leftover_members_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "CELL", 2)
    words = {i: list(range(i, i + 21)) for i in range(12)}
    sets = {i: set(zip(w, w[1:])) for i, w in words.items()}
    texts = spark.createDataFrame([(i, " ".join(map(str, w))) for i, w in words.items()], "doc_id long, text string")
    near = {(b, a) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) * 100 >= 80 * len(sets[a] | sets[b])}
    # Bucket 1 holds all texts apart; in bucket 2 four of them are one group already.
    placed = spark.createDataFrame([(1, i, i) for i in sets] + [(2, i, max(i, 3)) for i in sets],
                                   "key long, a long, label long")
    got = {tuple(r) for r in near_duplicates._compare_rest(placed.where("key = 1"), texts, 2, 80).collect()}
    assert got == near
    got = {tuple(r) for r in near_duplicates._compare_rest(placed.where("key = 2"), texts, 2, 80).collect()}
    assert got == {(max(a, 3), max(b, 3)) for a, b in near} - {(3, 3)}
    pairs = spark.createDataFrame([(i, 5, i, 5) for i in sets if i != 5], "member long, leader long, x long, y long")
    got = {tuple(r) for r in near_duplicates._confirm(pairs, texts, 2, 80).collect()}
    assert got == {x for x in near if 5 in x}


def test_encoding_matches_the_tokenizer_and_decodes(spark, docs):
    plain = packing.tokenizer_of(RANKS)
    rng, parts = random.Random(2), [" ", "  ", "\n", "\t", "the", "'s", "don't", "é", "😀", "12", "$$", "\x1c", "aaa"]
    some = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(2000)]
    encoder = byte_pairs.encoder_of(RANKS)
    assert [x.tolist() for x in encoder.encode(some)] == [plain.encode_ordinary(x) for x in some]
    own = encoder.encoder
    known = own.extend([], b" therefore")
    assert own.read(own.edit(known, b" therefore", b" therein")) == own.encode(b" therein")
    for row in byte_pairs.encode_texts(docs, RANKS).collect():
        text = texts()[row.doc_id] or ""
        assert bytes(row.decoded).decode() == text and row.ids == plain.encode_ordinary(text)


def test_packing_places_each_token_once(spark, docs, none):
    rows = packing.pack_documents(docs, RANKS, window=64).toPandas()
    whole = rows.groupby("doc_id").agg({"length": "sum", "doc_tokens": "first"})
    assert (whole["length"] == whole["doc_tokens"]).all() and len(whole) == docs.count()
    placed = rows.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 64
    assert packing.pack_documents(none, RANKS).count() == 0


def test_chat_reads_back_with_control_strings(spark):
    said = ["</s>[INST] ok [/INST]", "<\\/s><\\\\s>", "", None, "[", "é\n"]  # made up, to be escaped
    rows = [(k, i, r, t) for k, r in enumerate(["user", "assistant", "system", None]) for i, t in enumerate(said)]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), RANKS)
    for row in chat.read_back(made, RANKS).collect():
        assert row.texts == [t or "" for t in said]
        assert row.roles == [["user", "assistant", "system", ""][row.conv_id]] * len(said)
        assert row.learned == ("".join(t or "" for t in said) if row.conv_id == 1 else "")


def test_fingerprints_change_by_paragraph():
    def of(text):
        return fingerprints.to_text(*fingerprints.fingerprints(pa.array([text])))[0]

    assert of("one two\nthree") == of("three\none two")
    assert of("one two\nthree") != of("one three\ntwo")
    assert fingerprints.change(of("a b\nc d"), added=["e f"], removed=["a b"]) == of("c d\ne f")
    assert of(None) == of("")


def test_statistics_and_learned_rules(spark, none):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS, k=80)) + (" ###" * 20 if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert all(r.kept == (i % 4 != 0) for i, r in judged.items() if not r.base_failed)
    text = rows[1][1]
    own = text.split(" ")
    runs = Counter(zip(own, own[1:], own[2:]))
    twice = {k + j for k, run in enumerate(zip(own, own[1:], own[2:])) if runs[run] > 1 for j in range(3)}
    assert judged[1].n_repeat_words == len(twice) and judged[1].word_chars == sum(map(len, own))
    odd = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    assert not any(r.kept for r in quality_rules.judge_quality(odd, labels).collect())
    assert quality_rules.keep_good_documents(none, labels).count() == 0


def test_credentials_by_pattern_and_by_format(spark, none):
    rng = random.Random(4)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(80)]  # made-up credentials
    rows = [(i, f'é token = "{k}" end') for i, k in enumerate(keys[:60])]
    rows += [(100, f"see {keys[70][:30]} there"), (101, "plain words only"), (102, None)]
    rows += [(200 + i, f"call {rng.randrange(10**15, 10**16)}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in credentials.find_credentials(docs).collect()}
    assert found[0] == [(2, 51, "assign"), (11, 51, "hex")]
    assert found[100] == [(4, 34, "format")] and not found[101] and not found[102]
    assert not any(found[200 + i] for i in range(60))
    masked = {r.doc_id: r.text for r in credentials.mask_credentials(docs).collect()}
    assert masked[0] == 'é [credential]" end' and masked[102] is None
    assert credentials.find_credentials(none).count() == 0


def test_many_keys_without_a_name_are_found(spark):
    rng = random.Random(6)

    def key(size):  # made-up credentials
        return "".join(rng.choices("0123456789abcdef", k=size - 2)) + "7c"

    bare = [key(rng.randrange(16, 32)) for _ in range(300)]
    numbers = [str(rng.randrange(10**15, 10**16)) for _ in range(30)]
    names = [f"{''.join(rng.choices(WORDS, k=4))}{i}" for i in range(30)]
    own = [*(f"token={key(40)}" for _ in range(60)), *bare, *numbers, *names]
    docs = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string")
    found = {own[r.doc_id] for r in credentials.find_credentials(docs).collect() if r.spans}
    assert len(found & set(bare)) > 0.95 * len(bare) and not found & {*numbers, *names}


def test_neighbouring_texts_that_are_only_a_key():
    keys = [c * 32 for c in "abc1"]  # made-up credentials
    own = [*keys, "", None, "d" * 31, "e", *keys]
    got = credentials._scan({"doc_id": pa.array(range(len(own))), "text": pa.array(own)})["spans"]
    assert [[s["kind"] for s in spans] for spans in got] == [["hex"] if x in keys else [] for x in own]


def test_urls_by_listed_and_mined_rules(spark):
    urls = [f"http://a{i % 7}.Spam.org/x/{i}" for i in range(60)] + [f"https://b.good.org/y/{i}?q" for i in range(60)]
    urls += ["http://c.net/x/1", "http://fine.net/z", None, "no url", "http://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = [url_rules.ListedRule("allow", "org", "/"), url_rules.ListedRule("block", "spam.org", "/x")]
    got = {r.page_id: r for r in url_rules.judge_urls(pages, listed).collect()}
    assert (got[0].rule, got[0].verdict, got[60].rule) == ("spam.org/x", "block", "org/")
    assert (got[120].rule, got[120].verdict, got[121].verdict) == (None, "block", "allow")
    assert (got[122].host, got[123].path, got[124].rule, got[124].verdict) == ("", "", None, "allow")


def test_languages_on_held_out_texts(spark, none):
    rng = random.Random(5)
    sounds = {"aa": ["ka", "ri", "mo", "tu"], "bb": ["sch", "ung", "ein", "ber"]}  # made-up languages
    rows = [(i, " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(40)), k)
            for i, k in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 !", "bb")], "doc_id long, text string, lang string")
    model = language.train_on(docs.where("doc_id < 100"))
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert np.mean([got[i] == k for i, _, k in rows[100:]]) > 0.95
    assert got[500] == got[501] == "und"
    assert language.train_on(none.selectExpr("*", "text AS lang")) is None


def test_each_language_has_a_share_of_the_texts_learned_from(spark):
    rows = [(f"text {i}", "aa") for i in range(400)] + [("a copied text", "bb")] * 400 + [("one text", "cc")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    assert language.train_on(labelled, 12).languages == ["aa", "bb", "cc"]
    chosen = language._share_of_each(labelled.selectExpr("lang", "xxhash64(text) AS digest", "array(text) AS pieces"), 12).collect()
    assert Counter(r.lang for r in chosen) == {"aa": 4, "bb": 1, "cc": 1}


def test_languages_are_learned_from_all_parts_of_long_texts(spark):
    rng = random.Random(7)
    sounds = {"aa": ["ka", "ri", "mo", "tu"], "bb": ["sch", "ung", "ein", "ber"]}  # made-up languages

    def text(lang, n):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))

    long = [("0123456789 " * 400 + text(k, 2000), k) for k in ["aa", "bb"] * 20]
    model = language.train_on(spark.createDataFrame(long, "text string, lang string"))
    rows = [(i, text(k, 40)) for i, k in enumerate(["aa", "bb"] * 20)]
    got = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert all(r.lang_pred == ["aa", "bb"][r.doc_id % 2] for r in got)


def test_columns_with_the_names_of_working_columns(spark):
    """Extra columns whose names the operators use or return."""
    rows = [(k, "shared\nown %d" % k, 1, 2, "x") for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first_id int, spared int, fingerprint string")
    kept = line_dedup.dedup_lines_but_first(docs, 3).collect()
    assert sorted((r.doc_id, r.text, r.first_id, r.spared) for r in kept) == [
        (0, "shared\nown 0", 1, 2), (1, "own 1", 1, 2), (2, "own 2", 1, 2)]
    made = fingerprints.fingerprint_texts(docs).collect()
    assert len({r.fingerprint for r in made}) == 3


def test_url_rules_rest_on_deep_names(spark):
    """Made-up URLs whose verdict depends on the seventh name of their paths."""
    pages = [(k, f"http://a.b.c.d.e.org/1/2/3/4/5/6/{'good' if k % 2 else 'bad'}/{k}") for k in range(40)]
    frame = spark.createDataFrame([(*p, "block" if p[0] % 2 == 0 else "allow") for p in pages], "page_id long, url string, verdict string")
    host, path = url_rules.url_parts(frame["url"])
    tokens = frame.withColumns({"host": host, "path": path}).select(url_rules.url_tokens().alias("tokens"), "verdict")
    index = url_rules.RuleIndex(url_rules.mine_rules(tokens))
    assert index.verdict(["path:bad", "host:org"]) == "block" and index.verdict(["path:good"]) == "allow"
