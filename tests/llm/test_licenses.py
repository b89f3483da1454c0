import re

from kiln.llm.licenses import KNOWN, document_licenses, find_licenses, known_licenses, license_texts


def test_copies_of_a_license_are_recognised(spark):
    # made-up copies with other names, spellings and line breaks
    mit = KNOWN[0][1]
    texts = {
        1: (mit, "MIT", []),
        2: (mit.replace("<year> <copyright holders>", "2031 A. N. Author\n(c) 2032 Others").upper().replace("SUBLICENSE", "Sub-license"), "MIT", []),
        3: (re.sub(r" (?=\w+ing\b)", "\n * ", mit.replace("License", "Licence", 1)), "MIT", []),
        4: (mit + " Not for use on Mondays.", None, []),
        5: ("text\n  licensed under cc-by-nc 4.0\nReleased under the MIT licence!\nReleased under the MIT License.", None, ["CC-BY-NC-4.0", "MIT"]),
        6: ("Released under the MIT License.", "MIT", ["MIT"]),
        7: ("We talked about what is released under the MIT License.", None, []),
        8: (None, None, []), 9: ("", None, []), 10: ("\n\n.", None, []), 11: ("word " * 60_000, None, []),
        None: ("Released under the MIT License.", "MIT", ["MIT"]),
    }
    df = spark.createDataFrame([("x", i, t[0]) for i, t in texts.items()] * 2, "license string, doc_id bigint, text string")
    rows = find_licenses(df, known_licenses(spark)).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        assert (r.license, r.notices) == texts[r.doc_id][1:], r.doc_id
    assert find_licenses(df.limit(0), known_licenses(spark)).collect() == []
    assert not any(r.notices for r in find_licenses(df, known_licenses(spark).limit(0)).collect())


def test_full_texts_are_recognised(spark):
    # made-up copies: holders named in the terms, an older address, other marks before the clauses, terms without the appendix, one line per paragraph
    texts = license_texts()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(texts)
    bsd, apache, gpl = texts["BSD-3-Clause"], texts["Apache-2.0"], texts["GPL-2.0"]
    copies = [(name, text) for name, text in texts.items()] + [
        ("BSD-3-Clause", "Copyright (c) 2031, Example Labs\nAll rights reserved.\n\n" + re.sub(r"(?m)^\d\.", " *", bsd).replace("the copyright holder nor", "Example Labs nor").replace("THE COPYRIGHT HOLDER OR", "EXAMPLE LABS OR")),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2031 Example Labs")),
        ("Apache-2.0", apache[: apache.index("APPENDIX")]),
        ("Apache-2.0", re.sub(r"(?<=\S)\n +(?=\S)", " ", apache[: apache.index("APPENDIX")])),
        ("GPL-2.0", re.sub("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307", gpl)),
        ("MIT", "The MIT License (MIT)\n\n" + KNOWN[1][1]),
        (None, apache.replace("perpetual", "temporary")), (None, bsd.replace("with or without", "without")),
    ]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(copies)], "doc_id bigint, text string")
    assert {r.doc_id: r.license for r in find_licenses(df, known_licenses(spark)).collect()} == {i: name for i, (name, _) in enumerate(copies)}


def test_notices_in_documents(spark, sf0001):
    lines = {"Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_licenses(spark, sf0001).collect()
    assert len(rows) == len(docs) and any(r.notices for r in rows)
    for r in rows:
        assert r.notices == sorted({lines[x] for x in (docs[r.doc_id] or "").split("\n") if x in lines})
