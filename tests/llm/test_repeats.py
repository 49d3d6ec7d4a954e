import numpy as np

from rollstat.llm import repeats
from tests.llm.made_up import ODD_ROWS, documents, prose


def brute_force(rows, length):
    """Bytes left of each text and the number of removed runs."""
    seen, left = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for start in range(len(data) - length + 1):
            window = data[start:start + length]
            gone[start:start + length] |= window in seen
            seen.add(window)
        runs = int((gone[1:] > gone[:-1]).sum() + gone[0])
        left[i] = (bytes(b for b, g in zip(data, gone) if not g), int(gone.sum()), runs)
    return left


def test_matches_brute_force(spark):
    shared = " ".join(prose(50, 12))
    rows = [(i, " ".join(prose(i, 20)) + (shared[i:] if i % 3 else "") + " ".join(prose(i % 4, 9))) for i in range(30)]
    rows += [(40, "ka " * 60), (41, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"), (42, rows[3][1])]
    for length in (20, 45):
        found = repeats.without_repeats(documents(spark, rows), length).collect()
        assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == brute_force(rows, length)


def test_odd_rows(spark):
    found = repeats.without_repeats(documents(spark, ODD_ROWS), 8).collect()
    assert len(found) == len(ODD_ROWS)
    kept = {r.doc_id: bytes(r.kept).decode() for r in found}
    assert kept[1] == kept[2] == "" and kept[None] == kept[5] == "ka lo mi" and kept[6] == ""
    assert repeats.without_repeats(documents(spark, []), 8).count() == 0


def test_whole_characters_are_kept():
    text = "aéöüb"
    left, spans = repeats.cut_text(text, np.array([[2, 6]]), whole_characters=True)
    assert left.decode() == "aéüb" and spans.tolist() == [[3, 5]]
    left, spans = repeats.cut_text(text, np.array([[2, 3]]), whole_characters=True)
    assert left.decode() == text and not len(spans)


def test_chunks_cover_every_window(monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_WINDOWS", 37)
    text = " ".join(prose(3, 100))
    _, _, first, windows = repeats.all_blocks(text, 50)
    covered = np.concatenate([np.arange(a, a + n) for a, n in zip(first, windows)])
    assert covered.tolist() == list(range(len(text.encode()) - 49))


def test_an_id_of_several_texts_loses_nothing(spark):
    once, shared = " ".join(prose(70, 40)), " ".join(prose(71, 40))
    found = repeats.without_repeats(documents(spark, [(1, shared), (5, once), (5, shared), (9, once + shared)]), 50).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (5, 0), (5, 0), (9, len(shared.encode()))]


def test_repeats_inside_a_batch_are_found_before_the_shuffle():
    # Columns anchor, content, first; the same block at four places and others beside it.
    columns = np.array([[7, 7, 7, 7, 7, 8], [1, 1, 1, 2, 1, 1], [30, 10, 20, 5, 10, 10]])
    assert repeats.came_earlier(np.array([3, 3, 4, 0, 2, 0]), columns).tolist() == [True, True, True, False, False, False]
