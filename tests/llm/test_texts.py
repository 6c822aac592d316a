"""Operators on pages, chats, vectors, licences and personal data."""

import os

import duckdb
import numpy as np
from pyspark.sql import functions as F

from waymark.llm import conversations, licenses, neighbours, pages, pseudonyms


def test_main_text_of_an_unseen_page():
    # A made-up page with parts in another order than those the model learns from.
    page = (
        '<body><div class="cookie-bar"><p>We use cookies.</p></div><nav><a href="/">Home</a></nav><div class="layout"><article>'
        '<h1>Salt &amp; sea</h1><p>First   <b>para</b>graph,<br>whole.<div class="ad-slot">Buy this</div><p>Second one.</p></article>'
        '<section id="comments"><p>Nice text, thank you.</p></section></div><aside><p>Read on</p></aside><footer>Rights</footer>'
    )
    assert pages.learn(pages.labelled_pages()).text(page) == "Salt & sea\nFirst paragraph, whole.\nSecond one."


def test_pages_without_content(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<nav><a href='/'>Home</a></nav>", "x")], "page_id int, html string, text string")
    assert [(r.page_id, r.text) for r in pages.with_main_text(rows).collect()] == [(1, ""), (2, ""), (3, "")]


def test_only_the_longest_log_of_a_conversation_stays(spark):
    # Made-up chats: 2 continues 1, 3 repeats 2, 4 only shares its first turn.
    chats = {1: "ab", 2: "abc", 3: "abc", 4: "ax"}
    rows = [(k, n, None if n % 2 else "user", t) for k, turns in chats.items() for n, t in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost")]
    found = conversations.longest_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert sorted((r.conv_id, r.n_turns) for r in found.collect()) == [(2, 3), (4, 2)]


def test_chat_texts_equal_their_statement(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    db = duckdb.connect()
    db.execute(f"CREATE VIEW conversations AS SELECT * FROM '{folder}/conversations.parquet'")
    with open(os.path.join(os.path.dirname(conversations.__file__), "chat_texts.sql")) as statement:
        expected = db.execute(statement.read()).fetchall()
    assert sorted(map(tuple, conversations.chat_texts(spark, folder).collect())) == sorted(expected)


def test_neighbours_recall_and_scores(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    place, hits = {k: n for n, k in enumerate(ids)}, 0
    found = neighbours.embedding_neighbours(spark, folder).collect()
    for query in ids[ids % 20 == 0]:
        scores = (vectors * vectors[place[query]]).sum(1)
        best = [k for k in ids[np.lexsort((ids, -scores))] if k != query][:20]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 21)) and all(abs(s - scores[place[k]]) < 1e-12 for _, k, s in own)
        hits += len(set(best) & {k for _, k, _ in own})
    assert hits >= 0.9 * 20 * (ids % 20 == 0).sum()


def test_odd_vectors(spark):
    rows = [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [2.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == [(20, 1, 7, 2.0), (20, 2, 1, 1.0), (20, 3, 2, 1.0)]
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).isEmpty()


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.py", "x = 1"), ("a/b/d.py", "# Licensed under CC BY-SA 4.0.\nx = 2"),
            ("COPYING", "Licensed under the Apache License, Version 2.0."), ("z.py", None), (None, "text")]
    found = {r.path: (r.licence, r.inherited_from) for r in licenses.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/c.py": ("MIT", "a"), "a/b/d.py": ("CC-BY-SA-4.0", None),
                     "COPYING": ("Apache-2.0", None), "z.py": ("Apache-2.0", ""), None: (None, None)}


def test_licence_files_with_full_texts_or_a_notice_at_their_end(spark):
    full = {file.stem: file.read_text("utf-8") for file in licenses.TEXTS.glob("*.txt")}
    rows = [(f"{k}/LICENSE", f"Copyright 2020 The {k} Authors\n\n{v}") for k, v in full.items()] + [(f"{k}/a.py", "x = 1") for k in full]
    prose = "\n".join(f"Line {n} tells of harbour {n * 7} and its boats." for n in range(200))
    rows += [("long/COPYING", f"{prose}\nLicensed under CC BY-SA 4.0."), ("long/a.py", "x = 1")]
    found = licenses.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    wanted = {**{k: k for k in full}, "long": "CC-BY-SA-4.0"}
    assert {r.path: r.licence for r in found} == {p: wanted[p.split("/")[0]] for p, _ in rows}


def test_notices_of_related_licences_and_spdx_lines(spark):
    gnu = "# This {} is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} General Public License as published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.\nx = 1"
    texts = {
        "LGPL-2.1-or-later": gnu.format("library", ";", "Lesser", ";", "2.1"), "LGPL-3.0-or-later": gnu.format("library", ":", "Lesser", ",", "3"),
        "AGPL-3.0-or-later": gnu.format("program", ":", "Affero", ",", "3"), "GPL-3.0-or-later": gnu.format("program", ":", "", ",", "3"),
        "BSD-2-Clause": "// Use of this source code is governed by a BSD 2-Clause license.", "ISC": "// Released under the ISC License.",
        "BSD-3-Clause": "// Use of this source code is governed by a BSD-style license.",
        "MIT": "// SPDX-License-Identifier: MIT\nint x;", "Apache-2.0": "/* SPDX-License-Identifier: Apache-2.0 */", "Zlib": "# Copyright 2020 A\n# SPDX-License-Identifier: Zlib",
        "(MIT OR Apache-2.0) AND ISC": "<!-- SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC -->",
    }
    found = licenses.file_licences(spark.createDataFrame(list(texts.items()), "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {k: k for k in texts}


def test_pseudonyms_keep_form_and_links_and_can_be_undone(spark):
    # Made-up personal data; the last line holds none.
    texts = ["Card 4111 1111 1111 1111, born 1980-02-29.", "born 29.02.1980, call +1 (073) 555-8658 or write jo.9@mail.example",
             "GB82 WEST 1234 5698 7654 32 from 10.0.0.1", None, "", "Version 2.0.1 of 12345678901234, 31.02.2020"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    hidden = pseudonyms.pseudonymised(frame, "key")
    rows = [r.text for r in hidden.orderBy("doc_id").collect()]
    assert rows[3:] == texts[3:] and all(a != b and len(a) - len(b) in range(-9, 10) for a, b in zip(rows[:3], texts))
    year, month, day = rows[0].rstrip(".").split()[-1].split("-")
    assert f"{day}.{month}.{year}" in rows[1]
    assert [r.text for r in pseudonyms.pseudonymised(hidden, "key", undo=True).orderBy("doc_id").collect()] == texts


def test_values_beside_other_digits_and_words_are_hidden():
    # Made-up personal data.
    names = pseudonyms.Pseudonyms(b"key")
    for value, text in [("4111 1111 1111 1111", "{} 12/27"), ("4111 1111 1111 1111", "no 12 {}"), ("2024-01-31", "{}T10:00:00Z"),
                        ("DE89 3704 0044 0532 0130 00", "{}"), ("AD12 0001 2030 2003 5910 0100", "{} BANK")]:
        own = names.replace(value)[0]
        assert own != value and names.replace(text.format(value)) == (text.format(own), 1)


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(pseudonyms.permute(n, size, b"k", "f") for n in range(size)) == list(range(size))
