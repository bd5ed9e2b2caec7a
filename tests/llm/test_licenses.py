import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tallyhouse.llm.license_templates import ALL_RIGHTS_RESERVED, TEXTS, get_full_texts
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
)
from tests.support import to_multiset, create_dataframe

FILE_SCHEMA = "path string, text string"


def test_files_use_own_license_or_inherit_nearest(spark):
    apache_header = textwrap.indent(
        f"Copyright 2020 Someone. All rights reserved.\n{TEXTS['Apache-2.0']}", "# "
    )
    # Each row is (path, text, expected license, expected license_path).
    files = [
        (
            "a/LICENSE",
            f"Copyright (c) 2020 Someone\n\n{TEXTS['MIT']}",
            "MIT",
            "a/LICENSE",
        ),
        ("a/src/deep/x.py", "print(1)", "MIT", "a/LICENSE"),
        ("a/src/own.py", f"{apache_header}\nimport os", "Apache-2.0", "a/src/own.py"),
        ("a/src/LICENSE.txt", "Ask us about a license.", "MIT", "a/LICENSE"),
        (
            "a/lib/COPYING",
            f"{generate_text(1, 900)}\n\n{TEXTS['GPL-2.0']}",
            "GPL-2.0",
            "a/lib/COPYING",
        ),
        ("/a//lib/y.c", None, "GPL-2.0", "a/lib/COPYING"),
        (
            "a/lib/z.c",
            f"/*\n{TEXTS['BSD-3-Clause']}\n*/ int z;",
            "BSD-3-Clause",
            "a/lib/z.c",
        ),
        ("a/library.c", "", "MIT", "a/LICENSE"),
        ("ab/x.py", "My driving license was issued under a new law.", None, None),
        ("ab/license.py", "# SPDX-License-Identifier: ISC", "ISC", "ab/license.py"),
        ("b/LICENSE-2", "Released under the ISC License.", "ISC", "b/LICENSE-2"),
        ("b/LICENSE-1", "Released under the MIT License.", "MIT", "b/LICENSE-1"),
        *[("b/tied", "x", "ISC", "b/LICENSE-2")] * 2,
        ("b/tied", "All rights reserved.", ALL_RIGHTS_RESERVED, "b/tied"),
        (
            "c/long",
            f"All rights reserved.\n{generate_text(2, 50_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "c/long",
        ),
        ("c/comments", "# no license\n" * 20_000, None, None),
        (None, "Licenced under CC BY 4.0", "CC-BY-4.0", None),
        (None, None, None, None),
    ]
    result = scan_licenses(
        documents(spark, [row[:2] for row in files], f"{FILE_SCHEMA}, license int")
    )
    assert to_multiset(result.select("path", "license", "license_path")) == to_multiset(
        (row[0], *row[2:]) for row in files
    )
    assert_conflicting_columns_preserved(result)


def test_detects_wrapped_and_inline_notices_regardless_of_filename(spark):
    before, after = (textwrap.fill(generate_text(seed, 900), 78) for seed in (3, 4))
    layouts = {
        "paragraphs.txt": lambda notice: "\n\n".join(
            [before, *map(textwrap.fill, notice.split(": ")), after]
        ),
        "unbroken.txt": lambda notice: f"{before}\n{textwrap.fill(notice, 78)}\n{after}",
        "docstring.py": lambda notice: f'{before}\n"""{textwrap.fill(notice, 78)}"""\n{after}',
        "comment.html": lambda notice: f"{before}<!-- {textwrap.fill(notice, 40)} -->{after}",
        "inline.txt": lambda notice: f"{generate_text(5, 900)}. {notice} {generate_text(6, 900)}",
    }
    notices = {name: " ".join(text.split()) for name, text in TEXTS.items()}
    notices["CC-BY-NC-4.0"] = "Licensed under CC BY-NC 4.0."
    files = [
        (f"{name}/{filename}", render(notice))
        for name, notice in notices.items()
        for filename, render in layouts.items()
    ]
    detected = dict(
        scan_licenses(create_dataframe(spark, FILE_SCHEMA, files))
        .select("path", "license")
        .collect()
    )
    mismatches = {
        path: detected[path]
        for path, _ in files
        if detected[path] != path.split("/")[0]
    }
    assert not mismatches, f"{len(mismatches)} of {len(files)}: {mismatches}"


def test_full_license_texts_match_correct_version_and_apply_to_directory(spark):
    full_texts = get_full_texts()
    # Synthetic cases: the title of one license combined with the body of the most similar license.
    affero = (
        full_texts["GPL-3.0"]
        .replace("GNU GENERAL", "GNU AFFERO GENERAL")
        .replace("29 June", "19 November")
    )
    variants = {
        "CC-BY-4.0": "",
        "CC-BY-NC-4.0": "-NonCommercial",
        "CC-BY-ND-4.0": "-NoDerivatives",
    }
    retitled = [
        (name, full_texts["CC-BY-SA-4.0"].replace("-ShareAlike", terms))
        for name, terms in variants.items()
    ]
    texts = [
        *full_texts.items(),
        ("LGPL-3.0", full_texts["GPL-3.0"] + full_texts["LGPL-3.0"]),
        ("AGPL-3.0", affero),
        *retitled,
    ]
    files = [
        (f"{name}/{n}/LICENSE", f"Copyright 2020 Someone\n\n{text}")
        for n, (name, text) in enumerate(texts)
    ]
    files += [(path.replace("LICENSE", "src/x.c"), "int x;") for path, _ in files]
    rows = scan_licenses(create_dataframe(spark, FILE_SCHEMA, files)).collect()
    assert {"CC0-1.0", "GPL-2.0", "LGPL-2.1"} < set(full_texts)
    assert {row.path: row.license for row in rows} == {
        path: path.split("/")[0] for path, _ in files
    }
    assert min(row.similarity for row in rows) > 0.9


def test_similarity_is_tf_idf_cosine_and_root_license_is_inherited(spark):
    templates = [
        ("X", "use under the x license"),
        ("Y", "the y license lets you use it"),
    ]
    files = [
        ("LICENSE", "you use it under the y license license"),
        ("p/q", "the x license"),
        ("p/r", "nothing"),
    ]
    texts = [text for _, text in templates + files[:2]]
    term_counts = {
        text: Counter([*(words := re.findall(r"\w+", text)), *pairwise(words)])
        for text in texts
    }
    doc_freq = Counter(term for terms in term_counts.values() for term in terms)

    def cosine_similarity(a: str, b: str) -> float:
        x, y = (
            {
                term: (1 + math.log(n)) * (1 + math.log(5 / (doc_freq[term] + 1)))
                for term, n in term_counts[text].items()
            }
            for text in (a, b)
        )
        return (
            sum(x[term] * y.get(term, 0) for term in x)
            / math.hypot(*x.values())
            / math.hypot(*y.values())
        )

    result = scan_licenses(
        create_dataframe(spark, FILE_SCHEMA, files),
        create_dataframe(spark, "license string, text string", templates),
    )
    inherited_score, direct_score = (
        pytest.approx(cosine_similarity(*pair), abs=1e-6)
        for pair in (texts[1:3], texts[::3])
    )
    assert sorted(map(tuple, result.collect())) == [
        ("LICENSE", "Y", inherited_score, "LICENSE"),
        ("p/q", "X", direct_score, "p/q"),
        ("p/r", "Y", inherited_score, "LICENSE"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [], FILE_SCHEMA)).isEmpty()
