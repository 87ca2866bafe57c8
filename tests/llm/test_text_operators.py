"""Operators on texts against small examples; all personal data and secrets are made up."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from finlake.llm import credentials, decontamination, fingerprints, quality, surrogates, templates, warc

PROSE = [" ".join(f"word{(i * 37 + k * k) % 911}x" for k in range(60)) for i in range(12)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "s%d" % (i % 5)) for i, t in enumerate(texts)], "doc_id long, text string, source string")


def test_recurring_lines_go_and_copies_stay(spark):
    notice = "Generated on 2024-01-{:02d} by the archive service.\n"
    texts = [f"{p}.\n{notice.format(i + 1)}" for i, p in enumerate(PROSE[:5])] + [PROSE[9]] * 4 + [None, "", "short"]
    got = {r.doc_id: r.text for r in templates.drop_recurring(frame(spark, texts)).collect()}
    assert got == {i: f"{PROSE[i]}.\n" if i < 5 else t for i, t in enumerate(texts)}


def test_boilerplate_goes_from_documents_that_hardly_have_more(spark):
    prose = [p.translate(str.maketrans("0123456789", "abcdefghij")).split() for p in PROSE]
    passage = "".join(f"{' '.join(prose[11][k : k + 12])}.\n" for k in range(0, 60, 12))
    own = [f"{' '.join(p[:20])}.\n" for p in prose[:5]]
    lines = [f"{' '.join(p[20:32])}.\n" for p in prose[:10]]
    copies = ["".join([*lines[:k], f"{' '.join(prose[k][40:52])}.\n", *lines[k + 1 :]]) for k in (2, 4, 6, 8)]  # one line changed in each
    kept = [*own, *copies, *["".join(lines)] * 3]
    texts = [t + passage if i < 9 else t for i, t in enumerate(kept)]
    got = {r.doc_id: r.text for r in templates.drop_recurring(frame(spark, texts)).collect()}
    assert got == dict(enumerate(kept))


def test_secrets_have_places_and_owners(spark):
    example, live = "abcdef123456", "zyxwvu987654"
    texts = [f"é token={example} end" for _ in range(4)] + [f'API_KEY: "{live}"', "token=abc", None]
    rows = {r.doc_id: r.secrets for r in credentials.scan(frame(spark, texts), "doc_id", "source").collect()}
    assert [(s.start, s.end, s.kind, s.owners, s.live) for s in rows[0]] == [(2, 20, "assign", 4, False)]
    assert [(s.kind, s.live) for s in rows[4]] == [("assign", True)]
    assert rows[5] == rows[6] == []


def test_surrogates_are_consistent_distinct_and_alike(spark):
    texts = ["Mail anna.b1@home.example.org or +1 (212) 555-0101", "anna.b1@home.example.org, carl@x.example.org", "Frau Schmidt met Anna Schmidt", None, "no data"]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(frame(spark, texts), b"key").collect()}
    first = got[0].text.split()[1]
    assert first in got[1].text and "anna.b1" not in got[0].text and got[0].text.count("(") == 1
    a, b = got[2].text.split()[1], got[2].text.split()[-1]
    assert a == b != "Schmidt"
    assert [got[i].n_replaced for i in range(5)] == [2, 2, 3, 0, 0] and got[3].text is None and got[4].text == "no data"


def test_names_beside_punctuation_are_replaced(spark):
    texts = ["Thanks, Anna.", "(Mr Smith)", "Anna-Lena", "Ask Ольга!", "nothing here"]  # made-up people
    got = {r.doc_id: r for r in surrogates.replace_personal_data(frame(spark, texts), b"key").collect()}
    assert [got[i].n_replaced for i in range(5)] == [1, 1, 2, 1, 0]
    assert "Anna" not in got[0].text and "Smith" not in got[1].text and "Ольга" not in got[3].text
    assert got[0].text[8:-1] == got[2].text.split("-")[0]


def test_people_are_replaced_wherever_they_are_named(spark):
    texts = [  # made-up people
        "Schmidt rang. Anna Schmidt called. Schmidt's car left.", "Robert Miller wrote.", "My name is Zebulon Pikeson.",
        "Dr. Anna Maria Schmidt and Robert J. van Miller", "Elena Martin spoke. Martin left.", "Mark the date. The Baker shop",
    ]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(frame(spark, texts), b"key").collect()}
    assert [got[i].n_replaced for i in range(6)] == [4, 2, 2, 5, 2 + 1, 0]
    new = got[0].text.split()[0]
    assert got[0].text.count(new) == 3 and new in got[3].text and "Schmidt" not in got[0].text + got[3].text
    assert got[1].text.split()[1] == got[3].text.split()[-1] != "Miller"
    assert "Zebulon" not in got[2].text and "Pikeson" not in got[2].text
    assert got[4].text.split()[1] == got[4].text.split()[3] != "Martin"
    names = [n for group in surrogates.GIVEN_NAMES.values() for n in group.split()]
    assert len(names) == len(set(names))


def test_edited_copies_are_found_beside_verbatim_ones(spark):
    words = PROSE[3].split()[:38]
    edited = " ".join("changed" if k % 6 == 5 else w for k, w in enumerate(words))
    texts = [f"{PROSE[6]} {' '.join(words)} {PROSE[7]}", f"{PROSE[8]} {edited} {PROSE[9]}", PROSE[10]]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    scores = {r.doc_id: r.score for r in decontamination.find_items(frame(spark, texts), items).collect()}
    assert scores.keys() == {0, 1} and scores[0] == 1 and 0.7 < scores[1] < 0.8


def test_edited_benchmark_items_are_found(spark):
    words = PROSE[3].split()[:30]
    edited = " ".join("changed" if k % 9 == 4 else w for k, w in enumerate(words))
    texts = [f"{PROSE[6]} {edited} {PROSE[7]}", PROSE[8], None, ""]
    items = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "two words")], "item_id long, text string")
    found = decontamination.find_items(frame(spark, texts), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 1)] and 0.6 < found[0].score < 1
    assert decontamination.drop_contaminated(frame(spark, texts), items).count() == 3
    assert decontamination.find_items(frame(spark, texts), items.limit(0)).count() == 0


def test_quality_is_learnt_from_labels(spark):
    texts = [p if i % 2 else p.upper().replace(" ", "!! ") for i, p in enumerate(PROSE * 10)] + [None]
    docs = frame(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).where("doc_id < 80")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(80, 120)) and 0 <= scores[120] <= 1
    assert quality.train(docs, labels.limit(0)) is None


def test_fingerprints_follow_the_next_document(spark):
    texts = [PROSE[0], None, PROSE[0], PROSE[1], "", "x"]
    pairs = fingerprints.with_next(frame(spark, texts))
    assert {r.doc_id: r.next_text for r in pairs.collect()} == {i: texts[(i + 1) % 6] or "" for i in range(6)}
    got = {r.doc_id: r for r in fingerprints.compare_texts(pairs, "text", ["next_text"]).collect()}
    assert got[0].text == got[2].text != got[3].text
    assert got[1].near_next_text == 0 and got[2].near_next_text < 0.3


def test_fingerprints_of_long_texts_find_short_passages():
    draw = random.Random(3)
    long, other, passage = (" ".join(f"{draw.getrandbits(40):x}" for _ in range(n)) for n in (60_000, 60_000, 150))
    texts = [long + passage, passage + other, long, other, "", None, "tiny"]
    a, b, c, d, *small = fingerprints.fingerprints(pa.array(texts))
    assert fingerprints.likeness(a, b) > fingerprints.likeness(c, d) == 0
    assert fingerprints.likeness(a, c) > 0.99 and len(a) > 5000
    assert [fingerprints.likeness(small[0], x) for x in (*small, a)] == [1, 1, 0, 0]
    for share in (0.25, 0.5, 0.75):
        start = other[: 3000]
        cut = int(3000 * share)
        x, y = fingerprints.fingerprints(pa.array([start, start[:cut] + long[: 3000 - cut]]))
        assert abs(fingerprints.likeness(x, y) - share) < 0.12


def test_archives_round_trip(spark, tmp_path):
    warc.register(spark)
    bodies = ["<p>" + "é" * 90, "tiny", "tiny", "<p>" + "é" * 90, None]
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    warc.capture_records(pages, "page_id", "url", "html").write.format("warc").mode("append").save(f"file://{tmp_path}/w")
    read = spark.read.format("warc").load(f"file://{tmp_path}/w")
    rows = {r.record_id: r for r in read.collect()}
    assert [rows[f"<urn:page:{i}>"].record_type for i in range(5)] == ["response"] * 3 + ["revisit", "response"]
    assert rows["<urn:page:3>"].refers_to == "<urn:page:0>" and rows["<urn:page:3>"].payload is None
    assert all(hashlib.sha256((b or "").encode()).hexdigest() == rows[f"<urn:page:{i}>"].payload_digest for i, b in enumerate(bodies))
    assert [r.record_id for r in read.where("record_type = 'revisit'").collect()] == ["<urn:page:3>"]


def test_repeated_rows_have_the_same_secrets(spark):
    docs = frame(spark, ["token=abcdef123456 and password: qwerty99"])  # made up
    once, *both = [[(s.start, s.end) for s in r.secrets] for d in (docs, docs.unionAll(docs)) for r in credentials.scan(d, "doc_id", "source").collect()]
    assert once == both[0] == both[1] and len(once) == 2 and len(both) == 2


def test_short_addresses_never_run_out():
    drawn = [surrogates.surrogate("ip", "1.2.3.4", b"key", attempt) for attempt in range(200)]
    assert all(len(a) == 7 for a in drawn[:6]) and max(map(len, drawn[6:18])) > 11
    assert len(set(drawn[24:])) == 176
