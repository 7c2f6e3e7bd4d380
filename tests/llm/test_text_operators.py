"""Operators on texts, held against plain Python over small rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditmart.llm import decontamination, personal_data, simhash_dedup, substring_dedup, token_counts, token_shards
from creditmart.sources.stores import new_workspace

VOCABULARY = [a + b for a in ("ka", "lo", "mi", "su", "te", "ro") for b in ("n", "r", "st", "x", "é", "p")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=n)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: copies, near copies, shared passages, no words, NULL, odd white space, extra columns."""
    long, passage = prose(1, 400), prose(2, 70)
    texts = [
        " ".join(long), " ".join(long), " ".join(long[:200] + ["new"] + long[201:]), " ".join(prose(3, 90) + passage + prose(4, 30)),
        "\n".join(prose(5, 20) + passage), " ".join(passage[:49]), " ".join(["same"] * 130), " ".join(["same"] * 60), None, "", " \t\n ",
        "one two", "a   b <|endoftext|> c  \n\n d\xa0 e  ", "it's WE'LL 12 34\r\n É ﬁ ΟΔΟΣ 漢字 😀!!",
    ]
    rows = [(i, t, "clash", "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, bits string, source string")


def plain(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


def simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs):
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    prints = {i: simhash(t) for i, t in plain(docs).items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            near = [group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
            group[a] = min(near)
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_close_pairs_find_every_pair(spark):
    rng = random.Random(7)
    base = [rng.getrandbits(64) for _ in range(5)]
    bits = {b ^ sum(1 << x for x in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(40)}
    table = spark.createDataFrame([(int(np.uint64(b).astype(np.int64)),) for b in bits], "bits long")
    got = {frozenset((a % 2**64, b % 2**64)) for a, b in simhash_dedup.close_pairs(table).collect()}
    assert got == {frozenset((a, b)) for a in bits for b in bits if a != b and (a ^ b).bit_count() <= 3}


def test_close_pairs_send_no_probes_to_every_executor(spark):
    table = spark.range(100).select(F.xxhash64("id").alias("bits")).localCheckpoint()
    assert "BroadcastExchange" not in simhash_dedup.close_pairs(table)._jdf.queryExecution().executedPlan().toString()


def test_dropping_near_duplicates_keeps_one_row_and_all_columns(docs):
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert 0 in ids and 1 not in ids


def test_unlike_texts_stay_whatever_their_ids(spark):
    rows = [(None, " ".join(prose(20, 30))), (None, " ".join(prose(21, 30))), (5, " ".join(prose(22, 30))), (5, " ".join(prose(23, 30))), (6, " ".join(prose(24, 30)))]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string")
    assert sorted(simhash_dedup.drop_near_duplicates(docs).collect(), key=str) == sorted(docs.limit(5).collect(), key=str)


def test_repeated_passages_equal_brute_force(docs):
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    first: dict[bytes, int] = {}
    for i, text in sorted(plain(docs).items()):
        words = text.encode().split()
        keep = [True] * len(words)
        for a in range(len(words) - 49):
            if first.setdefault(b" ".join(words[a : a + 50]), i) < i:
                keep[a : a + 50] = [False] * 50
        kept = b" ".join(w for w, k in zip(words, keep, strict=True) if k).decode()
        assert got[i] == (len(words), keep.count(False), kept), i
    assert got[1][1] == 400


def test_shards_give_back_what_the_tokenizer_says(spark, docs, tokenizers_dir):
    file, path = f"{tokenizers_dir}/byte_bpe_50k.json", new_workspace(spark, "shards")
    extra = spark.createDataFrame([(None, "no key"), (3, "second of its key")], "doc_id long, text string")
    token_shards.write_shards(docs.select("doc_id", "text").union(extra), path, file, end_id=2)
    got = {r["start"]: (r["key"], r["n_tokens"], r["ids_crc32"]) for r in token_shards.read_documents(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0

    def encode(text: str) -> list[int]:
        return [*tokenizer.encode(text, add_special_tokens=False).ids, 2]

    texts = plain(docs)
    for key in [None, *sorted(texts)]:
        if key == 3:  # two documents, in either order
            start += sum(len(encode(t)) for t in (texts[3], "second of its key"))
            continue
        ids = encode("no key" if key is None else texts[key])
        assert got[start] == (key, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_shards.look_up(spark, path, [3, 11, 999]).collect()
    assert sorted((r["key"], r["ids"]) for r in found) == sorted([(3, encode(texts[3])), (3, encode("second of its key")), (11, encode(texts[11]))])


def test_token_counts_equal_the_tokenizer(docs, tokenizers_dir):
    file = f"{tokenizers_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(file)
    for row in token_counts.count_tokens(docs, file, limit=100).collect():
        text = plain(docs)[row["doc_id"]]
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 100)


def test_leaks_are_found_when_changed_and_clean_texts_are_left(spark, docs):
    item = prose(50, 40)
    near = item[:20] + ["changed"] + item[21:]
    rows = [(100, " ".join(prose(51, 60) + item + prose(52, 9))), (101, " ".join(near * 1).upper()), (102, " ".join(item[:20])), (103, " ".join(item[1:] + prose(53, 5)))]
    more = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.leaked_items(docs.select("doc_id", "text").union(more), benchmark).collect()}
    # One changed word of 40 changes 5 of 36 shingles: 31 shared of 41 is below 0.8.
    assert set(found) == {100, 103}
    assert (found[100]["word"], found[100]["similarity"]) == (60, 1.0)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.count() == docs.count() and clean.columns == docs.columns


def test_leaks_with_parts_in_another_order_equal_brute_force(spark):
    items = {i: prose(60 + i, n) for i, n in enumerate((50, 41, 14, 50))}
    edits = [lambda w: w[25:] + w[:25], lambda w: w[9:] + w[:9], lambda w: w[1:], lambda w: w[:20] + w[21:], lambda w: w[:-1] + ["new"], lambda w: w]
    texts = [prose(70, before) + edit(item) + prose(71, after) for item in items.values() for edit in edits for before, after in ((30, 30), (0, 0), (3, 1))]

    def shingles(words: list[str]) -> list[tuple[str, ...]]:
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    wanted = {}
    for doc, text in enumerate(texts):
        for item, words in items.items():
            own, those = shingles(text), shingles(words)
            for at in range(max(len(own) - len(those), 0) + 1):
                window = own[at : at + len(those)]
                shared = (Counter(window) & Counter(those)).total()
                similarity = shared / (len(window) + len(those) - shared)
                if similarity >= 0.8:
                    wanted[doc, item] = max(similarity, wanted.get((doc, item), 0))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.leaked_items(docs, benchmark).collect()}
    assert got == wanted and (0, 0) in got


def test_personal_data_by_pattern_and_by_context(spark):
    # Made-up identifiers; numbers 5 and 6 lack the plus sign that the fixed pattern needs.
    rows = [(i, f"text {i} reach me under +1 ({200 + i}) 555-01{i}{i} any day") for i in range(5)]
    rows += [(5, "you can reach me under 0301 555 0199 at night"), (6, None), (7, "mail a.b@c.org, 10.0.0.1 or 300.1.1.1; card 4111 1111 1111 1111")]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["n_phone"] for i in range(8)] == [1] * 5 + [0] * 3
    assert got[5]["base"] == "" and got[5]["spans"] == "phone:23:36"
    assert got[7]["base"] == "email:5:14,ip:16:24,card:44:63" and got[6]["spans"] == ""


def test_a_context_gives_as_many_new_identifiers_as_it_has_known_ones(spark):
    # Made-up identifiers; those from 5 to 9 lack the plus sign, and the last one is too long for the phone numbers it stands among.
    rows = [(i, f"reach me under {'+1 ' * (i < 5)}(20{i}) 555-01{i}{i} any day") for i in range(10)]
    rows += [(10 + i, f"see also number +1 (30{i}) 555-01{i}{i} or") for i in range(3)]
    rows += [(13, "see also number 0301 555 0199 or"), (14, "see also number 123456789012345678 or")]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["spans"] != "" for i in range(15)] == [True] * 13 + [False] * 2
    assert all(got[i]["base"] == "" and got[i]["spans"].startswith("phone:15:") for i in range(5, 10))


def test_identifiers_are_followed_through_any_number_of_contexts(spark):
    # Made-up phone numbers: only those of step 0 have a plus sign, and each step shares its words with the next.
    rows = []
    for step in range(7):
        for i in range(3):
            number = f"{'+' * (step == 0)}49 30 555 {step}{i}{i}{step}"
            rows += [(len(rows) + k, f"ring a{place} b{place} {number} c{place}") for k, place in enumerate((step, step + 1))]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["doc_id"] for r in got if not r["spans"].startswith("phone:")] == []


def test_base_spans_equal_the_plain_patterns():
    # Random characters, of which some happen to form addresses and numbers.
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(8)
    found = 0
    for alphabet in ("a@._b", "10.", "0123456789 -", "+12 (.", "a1@.+- _"):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 45)))
            want = [(i, *m.span()) for i, (kind, p) in enumerate(plain.items()) for m in re.finditer(p, text) if personal_data._holds(kind, m[0])]
            assert personal_data.base_spans(text) == want, text
            found += len(want)
    assert found > 1000


@pytest.mark.parametrize("text", ["0" * 1_000_000 + ".1.1.1", "7" * 1_000_000 + "x", "a" * 1_000_000 + " @", "(" * 1_000_000 + "@", "+1 " * 300_000], ids=["zeros", "digits", "letters", "brackets", "plus"])
def test_very_long_rows_of_characters_are_read_once(text):
    personal_data._mentions(text, personal_data.base_spans(text))  # takes hours if read again from every character


def test_learned_identifiers_stay_with_their_text(spark):
    # Made-up phone numbers; one id is repeated and one is NULL.
    rows = [(i, f"ring me at +49 30 555 1{i}{i}1 today") for i in range(4)]
    rows += [(7, "ring me at 030 555 0199 today"), (7, "x"), (None, "and ring me at 030 555 0188 today")]
    got = [(r["doc_id"], r["spans"]) for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("base = ''").collect()]
    assert sorted(got, key=str) == [(7, ""), (7, "phone:11:23"), (None, "phone:15:27")]


@pytest.mark.parametrize("text", ["", "no words of note"])
def test_empty_tables(spark, text):
    empty = spark.createDataFrame([(1, text)], "doc_id long, text string").where("doc_id = 0")
    assert simhash_dedup.near_duplicate_groups(empty).count() == 0
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0


def test_digest_of_kept_text_is_stable():
    assert substring_dedup._digest([b"a", b"b", b"c"], 1, 2) == hashlib.blake2b(b"b c", digest_size=16).digest()
