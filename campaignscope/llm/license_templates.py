"""Wording by which licenses are recognised: the notices put on works, and the texts themselves.

Only words that all versions share stand in a template. What tells versions and relatives apart is
read from the document by the template's pattern.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Template(NamedTuple):
    """Wording of a license.

    ``license`` is an SPDX identifier, with {} for each group of ``pattern``. A document names
    another license if ``pattern`` isn't found in the matched wording; a space in it stands for
    any separators.
    """

    license: str
    text: str
    pattern: str = ""

    def name(self, wording: str, within: int) -> tuple[str, int] | None:
        """The license that a document's wording names, and where its name ends; it must start before ``within``."""
        found = re.search(self.pattern.replace(" ", r"[\W_]+"), wording, re.IGNORECASE | re.DOTALL)
        if not found or found.start() >= within:
            return None
        return self.license.format(*map(_spelled, found.groups())), found.end()


# How identifiers spell what notices say in words.
SPELLED = {
    "general": "GPL", "lesser general": "LGPL", "library general": "LGPL", "affero general": "AGPL",
    "attribution": "BY", "attribution sharealike": "BY-SA", "attribution noderivatives": "BY-ND", "attribution noncommercial": "BY-NC",
    "attribution noncommercial sharealike": "BY-NC-SA", "attribution noncommercial noderivatives": "BY-NC-ND",
    "by": "BY", "by sa": "BY-SA", "by nd": "BY-ND", "by nc": "BY-NC", "by nc sa": "BY-NC-SA", "by nc nd": "BY-NC-ND",
}


def _spelled(part: str) -> str:
    if re.fullmatch(r"\d", part):
        return f"{part}.0"
    return SPELLED.get(" ".join(re.findall("[a-z]+", part.lower())), part)


VERSION = r"(?: v(?:ersion)?)?[\W_]*(\d(?:\.\d)?)\b"
GNU = r"gnu ((?:lesser |library |affero )?general) public license\b.*?\bv(?:ersion)?[\W_]*(\d(?:\.\d)?)\b"
APACHE = "apache (?:software )?license" + VERSION
MOZILLA = "mozilla public license" + VERSION
CREATIVE_COMMONS = "creative commons (attribution(?: noncommercial)?(?: sharealike| noderivatives)?)" + VERSION

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software"""
MIT_REST = """, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
ISC_REST = """ THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:"""
BSD_TWO = """ 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
BSD_THIRD = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""
BSD_DISCLAIMER = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published
by the Free Software Foundation, either version of the License, or (at your option) any later version."""
APACHE_TERMS = """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

TEMPLATES = (
    Template("{}", "SPDX-License-Identifier:", r"identifier:\s*([A-Za-z0-9.+-]*[A-Za-z0-9+])"),
    Template("MIT", "Released under the MIT License.", "mit license"),
    Template("MIT", "Licensed under the MIT License.", "mit license"),
    Template("MIT", MIT_GRANT, "deal in the software"),
    Template("MIT", MIT_GRANT + MIT_REST, "deal in the software"),
    Template("ISC", "Licensed under the ISC License.", "isc license"),
    Template("ISC", ISC_GRANT + ISC_CONDITION, "this permission notice appear"),
    Template("ISC", ISC_GRANT + ISC_CONDITION + ISC_REST, "this permission notice appear"),
    Template("0BSD", ISC_GRANT + "." + ISC_REST, r"hereby granted\W+the software is provided"),
    Template("BSD", BSD_OPENING),
    Template("BSD-2-Clause", BSD_OPENING + BSD_TWO + BSD_DISCLAIMER, r"with the distribution\W+this software is provided"),
    Template("BSD-3-Clause", BSD_OPENING + BSD_TWO + BSD_THIRD, "endorse or promote"),
    Template("Apache-{}", "Licensed under the Apache License, Version", APACHE),
    Template("Apache-{}", "The Apache Software License, Version", APACHE),
    Template("Apache-{}", "Apache License Version January http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", APACHE),
    Template("Apache-2.0", APACHE_TERMS),
    Template("Apache-{}", """Licensed under the Apache License, Version (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE """ + APACHE_TERMS, APACHE),
    Template("{}-{}", "This work is licensed under the GNU General Public License, version", GNU),
    Template("{}-{}", "Licensed under the GNU General Public License, version", GNU),
    Template("{}-{}", "under the terms of the GNU General Public License version as published by the Free Software Foundation", GNU),
    Template("{}-{}", GNU_NOTICE, GNU),
    Template("{}-{}", "GNU GENERAL PUBLIC LICENSE Version June Copyright (C) Free Software Foundation, Inc.", GNU),
    Template("MPL-{}", "Licensed under the Mozilla Public License, Version", MOZILLA),
    Template("MPL-{}", "Mozilla Public License Version 1. Definitions", MOZILLA),
    Template("MPL-{}", """This Source Code Form is subject to the terms of the Mozilla Public License, v. If a copy of the MPL was not distributed with this
        file, You can obtain one at http://mozilla.org/MPL/""", MOZILLA),
    Template("MPL-{}", """The contents of this file are subject to the Mozilla Public License Version (the "License"); you may not use this file except in
        compliance with the License.""", MOZILLA),
    Template("EPL-{}", "made available under the terms of the Eclipse Public License", "eclipse public license" + VERSION),
    Template("BSL-{}", "Distributed under the Boost Software License, Version", "boost software license" + VERSION),
    Template("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages
        arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions:"""),
    Template("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell,
        or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
    Template("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    Template("CC-{}-{}", "Licensed under CC BY", "cc (by(?: nc)?(?: sa| nd)?)" + VERSION),
    Template("CC-{}-{}", "This work is licensed under a Creative Commons Attribution International License.", CREATIVE_COMMONS),
    Template("CC-{}-{}", "Licensed under a Creative Commons Attribution License", CREATIVE_COMMONS),
)
