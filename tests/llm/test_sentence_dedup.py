"""Passage removal against a plain version that keeps all runs in a dictionary."""

import random
import re

from cinegrain.llm import sentence_dedup


def plain_sentences(text):
    """Sentences as lists of words with the text that follows each."""
    found, open_ = [], False
    matches = list(re.finditer(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text or ""))
    for i, m in enumerate(matches):
        if not open_:
            found.append([])
        found[-1].append(i)
        open_ = m[1][-1] not in ".!?,;:" and "\n" not in m[2]
    places = sentence_dedup._places(sentence_dedup.words(text.encode())[0]) if matches else []
    pieces = []
    for sentence in found:
        for i in sentence:
            if i == sentence[0] or len(sentence) > 16 and (places[i] or len(pieces[-1]) == 8):
                pieces.append([])
            pieces[-1].append(i)
    return [([matches[i][1].lower() for i in p], "".join(matches[i][0] for i in p)) for p in pieces]


def expected(rows):
    """Texts after removal; rows have distinct ids."""
    runs = {}
    for doc_id, text in rows:
        own = plain_sentences(text)
        for i in range(len(own)):
            for j in range(i + 2, len(own)):
                run = tuple(w for s, _ in own[i:j + 1] for w in s)
                if len(run) >= 12:
                    runs.setdefault(run, []).append((doc_id, i, j))
                    break
    covered = {(d, k) for places in runs.values() for d, i, j in sorted(places)[1:] for k in range(i, j + 1)}
    result = {}
    for doc_id, text in rows:
        own = plain_sentences(text)
        kept = "".join(t for k, (_, t) in enumerate(own) if (doc_id, k) not in covered)
        lead = re.match(r"[\x20\x09-\x0D]*", text or "")[0]
        result[doc_id] = None if text is None else lead + kept
    return result


def test_equals_plain_version(spark):
    rng = random.Random(2)
    def prose(n):
        return "".join("".join(rng.choices("abcdé", k=4)) + rng.choice([" ", " ", " ", ". ", ", ", "\n", "  \n "])
                       for _ in range(n))
    passages = [prose(60) for _ in range(5)]
    texts = [None, "", "  \n", "a", prose(3000), "x y, " * 50, *passages[:2]]
    texts += [re.sub(r"[.,\n]", "", t) for t in texts[5:] + passages] + ["w " * 300]
    texts += [f"{prose(rng.randint(0, 60))}\n{rng.choice(passages)}\n{prose(rng.randint(0, 60))}" for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "z", 5) for i, t in rows], "doc_id long, text string, row_id string, run int")
    found = sentence_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: r.text for r in found} == expected(rows)
    out = sentence_dedup.remove_repeats(docs)
    assert out.columns == docs.columns and {r.doc_id: r.text for r in out.collect()} == expected(rows)


def test_passages_without_punctuation_are_found_wherever_they_begin(spark):
    rng = random.Random(3)
    def speech(n):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    def ideographs(n):
        return "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(n))
    spoken, written = speech(200), ideographs(200)
    texts = [f"{speech(n)} {spoken} {speech(9)}" for n in range(1, 17)]
    texts += [f"{ideographs(n)}{written}{ideographs(9)}" for n in range(1, 17)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in sentence_dedup.remove_repeated_passages(docs).collect()}
    assert found[0] == texts[0] and found[16] == texts[16]
    for i in range(1, 16):
        assert spoken[200:-200] not in found[i] and len(found[i].split()) < i + 60
        assert written[40:-40] not in found[16 + i] and len(found[16 + i]) < i + 60


def test_full_width_marks_end_sentences():
    text = "你好。Hello世界，สวัสดี ok".encode()
    _, first, starts = sentence_dedup.sentences(text)
    assert [text[starts[i]:].decode()[:2] for i in first] == ["你好", "He", "สว"]


def test_repeated_rows_shared_and_missing_ids(spark):
    passage = "one two three four five. six seven eight, nine ten eleven twelve. thirteen fourteen."
    rows = [(1, passage), (1, passage), (None, passage), (1, "another text of the same id"), (2, passage + " End.")]
    found = sentence_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = [r.text for r in found.collect()]
    assert len(texts) == 5 and "another text of the same id" in texts
    assert sum(passage in t for t in texts) in (1, 2, 3)


def test_query_and_empty_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = sentence_dedup.documents_without_repeats(spark, odd_dir)
    assert out.count() == docs.count() and out.where("n_removed > 0").count() > 0
    assert sentence_dedup.remove_repeats(docs.limit(0)).count() == 0
