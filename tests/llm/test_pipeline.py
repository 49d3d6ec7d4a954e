import numpy as np

import corpus_pipeline
from tests.llm.made_up import ODD_ROWS, documents, prose


def test_stages_take_effect(spark, scratch):
    shared = " ".join(prose(77, 60))
    rows = [(i, " ".join(prose(i, 150))) for i in range(10, 20)]
    rows += [(30, rows[0][1] + " tail"), (31, " ".join(prose(31, 90)) + " " + shared), (32, shared + " " + " ".join(prose(32, 90))),
             (33, "#### 42 ----")]
    docs = documents(spark, rows, "xx").unionByName(documents(spark, ODD_ROWS))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents(spark, []).columns
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {1, 2, 3, 4, 33} & left["language_id"].keys() and left["language_id"].keys() >= set(range(10, 20))
    assert not {30, 6} & left["near_duplicates"].keys() and {5, 10, 31, 32, None} <= left["near_duplicates"].keys()
    assert shared in left["repeated_passages"][31] and shared[5:-5] not in left["repeated_passages"][32]
    assert left["repeated_passages"][15] == dict(rows)[15]
    assert corpus_pipeline.pack_sequences(spark, docs, scratch).count() >= docs.count()


def test_scripts_decide_which_languages_are_unknown(spark, scratch):
    # Made-up words: random letters of scripts that no labelled document uses, and rare words of one that some do.
    rng = np.random.default_rng(3)
    starts = {"greek": 0x3B1, "cyrillic": 0x430, "armenian": 0x561, "hebrew": 0x5D0, "georgian": 0x10D0, "hangul": 0xAC00, "cjk": 0x4E00}
    foreign = [(100 + i, " ".join("".join(map(chr, start + rng.integers(0, 17, 5))) for _ in range(n)))
               for i, (start, n) in enumerate((start, n) for start in starts.values() for n in (5, 50, 500))]
    short = [(200 + i, "".join(map(chr, 0x61 + rng.integers(0, 26, 6)))) for i in range(100)] + [(300, "\u03c0 = 3.14")]
    labelled = documents(spark, [(i, " ".join(prose(i, 150)) + " \u03b1\u03b2") for i in range(20)], "xx")
    docs = labelled.unionByName(documents(spark, foreign + short, None))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()}
    assert kept == {*range(20), *(i for i, _ in short)}


def test_run_on_an_empty_table(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
