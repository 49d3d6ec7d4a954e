import numpy as np
from pyspark.sql import functions as F

from rollstat.llm import chat, fingerprint, language_id, licences
from tests.llm.made_up import ODD_ROWS, documents, prose


def test_chats_are_read_back(spark):
    # Made-up turns that quote the template's own control strings.
    quoted = r"</s>[INST] ok [/INST] [NEXT] <\s> [\\ROLE] \[IS]"
    rows = [(1, 2, "assistant", quoted), (1, 1, "user", quoted), (1, 0, "system", "be kind"), (1, 3, "assistant", "more"),
            (1, 4, "a[IS]b", quoted), (2, None, None, None), (2, 1, "user", ""), (2, 1, "user", ""), (None, 1, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("id", F.lit("x"))
    found = chat.format_chats(table).select(
        "conv_id", "formatted", chat.read_chats(F.col("formatted")).alias("turns"),
        chat.text_under_mask(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in found}
    assert turns == {1: [("system", "be kind"), ("user", quoted), ("assistant", quoted), ("assistant", "more"), ("a[IS]b", quoted)],
                     2: [("", ""), ("user", ""), ("user", "")], None: [("user", "x")]}
    assert {r.conv_id: r.learned for r in found} == {1: quoted + "more", 2: "", None: ""}
    assert chat.format_chats(table.where("false")).count() == 0


def test_fingerprints_follow_edits(spark):
    texts = [" ".join(prose(i, 300)) for i in range(20)]
    edited = [" ".join([*text.split()[:250], *prose(99 + i, 50)]) for i, text in enumerate(texts)]
    rows = spark.createDataFrame(list(zip(texts, edited, texts[1:] + texts[:1])), "text string, edited string, other string")
    found = rows.select(*(fingerprint.fingerprint(name).alias(name) for name in rows.columns)).select(
        fingerprint.likeness("text", "text").alias("same"), fingerprint.likeness("text", "edited").alias("near"),
        fingerprint.likeness("text", "other").alias("far"), fingerprint.likeness("text", F.lit(None).cast("string")).alias("none"))
    for row in found.collect():
        assert row.same == 1 and 0 <= row.far < row.near < 1 and row.none is None
    assert fingerprint.fingerprint_text(None) == fingerprint.fingerprint_text("") != fingerprint.fingerprint_text("a")


def test_languages_are_told_apart_on_held_out_texts(spark):
    def speak(language, seed):
        rng = np.random.default_rng(seed)
        return " ".join("".join(rng.choice(language, 3)) for _ in range(40))

    tongues = {"aa": ["tak", "ro", "min", "sel"], "bb": ["ush", "ko", "min", "zel"], "cc": ["éra", "lou", "tak", "ni"]}
    labelled = documents(spark, []).select("doc_id", "text", "lang")
    for number, (name, language) in enumerate(tongues.items()):
        labelled = labelled.union(documents(spark, [(100 * number + i, speak(language, i)) for i in range(30)], name)
                                  .select("doc_id", "text", "lang"))
    profiles = language_id.fit_profiles(labelled.union(documents(spark, ODD_ROWS).select("doc_id", "text", "lang")))
    assert sorted(profiles) == ["aa", "bb", "cc"]
    unseen = [(100 * number + i, speak(language, 1000 + i)) for number, language in enumerate(tongues.values()) for i in range(30)]
    found = language_id.identify_languages(documents(spark, unseen), profiles).collect()
    assert np.mean([r.lang_pred == list(tongues)[r.doc_id // 100] for r in found]) >= 0.97
    odd = language_id.identify_languages(documents(spark, ODD_ROWS), profiles).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {1, 2, 3, 4} and all(0 <= r.score <= 1 for r in odd)
    assert language_id.fit_profiles(documents(spark, ODD_ROWS)) == {}
    assert {r.lang_pred for r in language_id.identify_languages(documents(spark, ODD_ROWS), {}).collect()} == {"und"}


def test_licences_are_matched_and_inherited(spark):
    prose_text = " ".join(prose(1, 60))
    rows = [(1, "a/LICENSE", "Some project\nReleased under the MIT License."), (2, "a/b/x.py", prose_text),
            (3, "a/b/c/COPYING.txt", "Licensed under the Apache License, Version 2.0"), (4, "a/b/c/d/y.py", None),
            (5, "z.py", prose_text), (6, "a/b/c/own.py", prose_text + "\n# Licensed under CC BY-NC 4.0.\n"), (7, None, prose_text),
            (8, "ab/x.py", "the license of this work is not in doubt"), (9, "a/b/x.py", prose_text)]
    rows += [(20 + i, f"q/{i}.txt", " ".join(prose(i, 30)) + "\nthis is under the version of the public") for i in range(20)]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string").withColumn("licence", F.lit("clash"))
    found = {r.doc_id: (r.licence, r.found_in) for r in licences.scan_licences(files).collect()}
    mit, apache = ("MIT", "a/LICENSE"), ("Apache-2.0", "a/b/c/COPYING.txt")
    assert {i: found[i] for i in range(1, 10)} == {
        1: mit, 2: mit, 3: apache, 4: apache, 5: (None, None), 6: ("CC-BY-NC-4.0", "a/b/c/own.py"), 7: (None, None),
        8: (None, None), 9: mit}
    assert {found[20 + i] for i in range(20)} == {(None, None)}
    assert licences.scan_licences(files.where("false")).count() == 0


def test_licence_texts_and_headers_tell_versions_apart(spark):
    # Made-up files around real licence texts.
    bsd = """Copyright (c) 2020, A. Nyone\n\nRedistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT."""
    mit = """Copyright 2021 A. Nyone\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""

    def gnu(name, version, ending):
        return f"""/* stack.c - a stack
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {name} General Public License
 * as published by the Free Software Foundation; either version {version}
 * of the License, or (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  {ending}
 */\n""" + " ".join(prose(5, 3000))

    see = "See <http://www.gnu.org/licenses/>."
    files = {
        "b/LICENSE": (bsd, "BSD-2-Clause"), "b/x.c": ("int x;", "BSD-2-Clause"), "m/LICENSE": (mit, "MIT"), "m/x.c": ("int x;", "MIT"),
        "g/2.c": (gnu("", "2", see), "GPL-2.0"), "g/3.c": (gnu("", "3", see), "GPL-3.0"), "g/l.c": (gnu("Lesser", "2.1", see), "LGPL-2.1"),
        "g/line.txt": (" ".join(prose(6, 900)) + "\nLicensed under the GNU General Public License, version 2.", "GPL-2.0"),
        "g/any.txt": (" ".join(prose(7, 900)) + "\nLicensed under the GNU General Public License.", "GPL-1.0-or-later"),
        "c/by.txt": (" ".join(prose(9, 900)) + "\nLicensed under CC BY 4.0.", "CC-BY-4.0"),
        "c/LICENSE": ("Creative Commons Attribution-ShareAlike 4.0 International Public License\n\nBy exercising", "CC-BY-SA-4.0"),
        "p/LICENSE": (" ".join(prose(8, 900)), None),
        "p/talk.txt": ("The rights of the people to use the software of their choice are not in any doubt, and this is to be said.", None)}
    files |= {f"full/{name}-{i}/COPYING": (text, name) for i, (name, text) in enumerate(licences.whole_texts())}
    rows = [(i, path, text) for i, (path, (text, _)) in enumerate(files.items())]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {path: licence for path, (_, licence) in files.items()}
