"""Near-duplicate groups and repeated lines against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from corpus_samples import components, no_docs, odd_docs, odd_texts, prose
from churnwatch.llm import lines, simhash
from churnwatch.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_shingle_bits(odd_texts):
    for text in [*odd_texts, "A b", "one two three", prose(3, 200)]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_any_radius_of_positions_is_left_out_of_some_mask():
    masks = simhash.covering_masks(list(range(64)), 3)
    draw = random.Random(4)
    for _ in range(3000):
        differing = sum(1 << p for p in draw.sample(range(64), 3))
        assert any(mask & differing == 0 for mask in masks)
    assert all(mask.bit_count() > 30 for mask in masks)


@pytest.mark.parametrize("group", [512, 130])
def test_groups_match_all_pairs(spark, monkeypatch, group):
    """Clouds of close fingerprints; the small group size makes them split further."""
    monkeypatch.setattr(simhash, "GROUP", group)
    draw, found = random.Random(9), set()
    for _ in range(3):
        centre = draw.getrandbits(64)
        for _ in range(300):
            flips = sum(1 << p for p in draw.sample(range(64), draw.randint(0, 5)))
            found.add((centre ^ flips) - (1 << 64) if (centre ^ flips) >> 63 else centre ^ flips)
    fps = sorted(found)
    bits = np.array(fps, np.int64).view(np.uint64)
    pairs = [(fps[i], fps[j]) for i in range(len(fps))
             for j in np.flatnonzero(np.bitwise_count(bits[i] ^ bits) <= 3)]
    want = components(fps, pairs)
    links = simhash.links(spark.createDataFrame([(f,) for f in fps], "fp long"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {f: got.get(f, f) for f in fps} == want


def test_copies_and_wordless_texts_form_groups(odd_docs, no_docs):
    rows = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()}
    assert len(rows) == odd_docs.count()
    assert {rows[i] for i in range(4)} == {0}      # null, empty and blank texts
    assert rows[11] == rows[10]                    # exact copies
    assert simhash.near_duplicates(no_docs).count() == 0


def test_long_chains_reach_their_smallest_node(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r["component"] for r in connected_components(chain).collect()} == {0}


def repeated(rows: list[tuple[int, str | None]], least: int) -> dict[int, set[int]]:
    """Lines to remove, by comparing every run with all earlier ones."""
    seen, cut = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        full = [(n, " ".join(line.split())) for n, line in enumerate((text or "").split("\n"))
                if line.split()]
        for a in range(len(full)):
            for b in range(a + 1, len(full) + 1):
                run = tuple(line for _, line in full[a:b])
                if sum(len(line.split()) for line in run) >= least:
                    if run in seen:
                        cut.setdefault(doc, set()).update(range(full[a][0], full[b - 1][0] + 1))
                    seen.add(run)
    return cut


def test_repeated_runs_match_brute_force(spark):
    draw = random.Random(6)
    stock = [prose(100 + i, draw.choice([1, 2, 4, 9])) for i in range(12)]
    rows = [(doc, "\n".join(draw.choice([*stock, ""]) for _ in range(draw.randint(0, 14))))
            for doc in range(60)] + [(60, None), (61, "")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in lines.drop_repeated_lines(docs, min_words=8).collect()}
    cut = repeated(rows, 8)
    assert cut and len(got) == len(rows)
    for doc, text in rows:
        if doc not in cut:
            assert got[doc]["text"] == text and got[doc]["lines_removed"] == 0
            continue
        # Blank lines between two removed stretches may stay.
        want = [line for n, line in enumerate(text.split("\n")) if line and n not in cut[doc]]
        assert [line for line in got[doc]["text"].split("\n") if line] == want
        assert got[doc]["runs"] == "kept"


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    passage, clean = prose(1, 35), prose(2, 40)
    rows = [(1, passage), (5, f"{passage}\n{prose(3, 5)}"), (5, f"{clean}\n{prose(4, 5)}"),
            (None, f"{prose(5, 9)}\n{clean}"), (None, None), (9, passage)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, runs int, left int")
    got = {(r["doc_id"], r["text"], r["lines_removed"]) for r in lines.drop_repeated_lines(docs).collect()}
    # Null is the smallest id, so the row without one has the first copy of the clean passage.
    assert got == {(1, passage, 0), (5, prose(3, 5), 1), (5, prose(4, 5), 1), (None, rows[3][1], 0),
                   (None, None, 0), (9, "", 1)}


def test_repeated_passages_without_blanks_between_words(spark):
    chinese = "山水有清音何必絲與竹\n明月松間照清泉石上流\n空山不見人但聞人語響返景入深林"
    thai = "ภาษาไทยไม่มีช่องว่างระหว่างคำ" * 5
    texts = [f"{chinese}\n一", f"二\n{chinese}", thai, f"{thai}\nก", "山水\n三", "山水\n四"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "二", 2: thai, 3: "ก", 4: texts[4], 5: texts[5]}


def test_lines_of_no_documents(no_docs):
    assert lines.drop_repeated_lines(no_docs).count() == 0
