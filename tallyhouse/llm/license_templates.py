"""Text templates for detecting common licences. Callers can supply their own template table instead."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import string_literal

# Maps SPDX identifiers to the licence names used in one-line notices.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ],
    "Unlicense": ["the Unlicense"],
}
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
    "This work is licensed under",
]

# Licence grants and standard headers, as officially published.
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General
Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for
more details."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {0} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED."""
_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_NO_ENDORSEMENT),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU.format("", "2"),
    "GPL-3.0": _GNU.format("", "3"),
    "LGPL-2.1": _GNU.format("Lesser ", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser ", "3"),
    "AGPL-3.0": _GNU.format("Affero ", "3"),
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means.""",
}

# These licences are not in `license_texts` but closely match one that is, so they are distinguished by title.
_TITLES = [
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    (
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    ),
    (
        "CC-BY-ND-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International Public License",
    ),
]

# Identifier for files that grant no rights. Many licensed files also use this phrase, so other matches take precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def get_full_texts() -> dict[str, str]:
    """Return the full licence texts, including title and version lines, keyed by SPDX identifier."""
    license_files = sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in license_files
    }


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Build a (`license`, `text`) DataFrame of full texts, titles, headers, SPDX tags and one-line notices."""
    full_texts = get_full_texts()
    templates = [
        *full_texts.items(),
        *_TITLES,
        *TEXTS.items(),
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]
    # LGPL-3.0 only supplements GPL-3.0, and the two often appear in the same file.
    templates.append(("LGPL-3.0", full_texts["LGPL-3.0"] + full_texts["GPL-3.0"]))
    for spdx_id, names in NAMES.items():
        templates.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        templates += [
            (spdx_id, f"{prefix} {name}.")
            for prefix in _NOTICE_PREFIXES
            for name in names
        ]
    values = ", ".join(
        f"({string_literal(spdx_id)}, {string_literal(text)})"
        for spdx_id, text in templates
    )
    return spark.sql(f"SELECT * FROM VALUES {values} AS templates (license, text)")
