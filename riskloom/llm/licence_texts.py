"""Known licence texts and the notices by which works refer to a licence."""

from importlib.resources import files

WARRANTY_MIT = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

WARRANTY_ISC = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR
BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

WARRANTY_BSD = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

CONDITIONS_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

NAMES_BSD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

GRANT_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software."""

# Whole licences, by SPDX identifier; some are met with and without their title.
LICENCES = {
    "MIT": [f"MIT License\n\n{GRANT_MIT}\n\n{WARRANTY_MIT}", f"{GRANT_MIT}\n\n{WARRANTY_MIT}"],
    "ISC": [title + "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission notice "
            "appear in all copies.\n\n" + WARRANTY_ISC for title in ("", "ISC License\n\n")],
    "0BSD": [title + "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
             "without fee is hereby granted.\n\n" + WARRANTY_ISC for title in ("", "Zero-Clause BSD\n\n")],
    "BSD-2-Clause": [f"{title}{CONDITIONS_BSD}\n\n{WARRANTY_BSD}" for title in ("", "BSD 2-Clause License\n\n")],
    "BSD-3-Clause": [f"{title}{CONDITIONS_BSD}\n\n{NAMES_BSD}\n\n{WARRANTY_BSD}"
                     for title in ("", "BSD 3-Clause License\n\n")],
}

END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _from_file(text: str) -> list[str]:
    """A licence as published, and without the advice on its use that follows the terms."""
    terms, end, _ = text.partition(END_OF_TERMS)
    return [text, terms, terms + end] if end else [text]


LICENCES |= {file.name.removesuffix(".txt"): _from_file(file.read_text("utf-8"))
             for file in (files("riskloom.llm") / "licence_files").iterdir() if file.name.endswith(".txt")}

# Headers of source files: the paragraph that names the licence, and those that may follow it.
APACHE = """the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at"""
APACHE_URL = "http://www.apache.org/licenses/LICENSE-2.0"
APACHE_REST = """Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
License for the specific language governing permissions and limitations under the License."""
APACHE_FOUNDATION = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.
See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF
licenses this file to you under """


def _gnu_headers(name: str, version: str) -> list[str]:
    headers = []
    for work in ("program", "library", "file"):
        grant = (f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
                 "Public License as published by the Free Software Foundation; ")
        rest = (f"\n\nThis {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
                "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
                f"{name} Public License for more details.")
        copy = f"\n\nYou should have received a copy of the GNU {name} Public License along with this {work}; if not, "
        for terms in (f"either version {version} of the License, or (at your option) any later version.",
                      f"version {version} of the License.", f"version {version}."):
            headers += [grant + terms + more for more in (
                "", rest, f"{rest}{copy}see <http://www.gnu.org/licenses/>.",
                f"{rest}{copy}write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, "
                "MA 02110-1301 USA")]
    return headers


HEADERS = {
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License");',
                   *[f"{start}{APACHE}{more}" for start in ("Licensed under ", APACHE_FOUNDATION)
                     for more in ("", f" {APACHE_URL}", f" {APACHE_URL} {APACHE_REST}")]],
    "GPL-2.0": _gnu_headers("General", "2"),
    "GPL-3.0": _gnu_headers("General", "3"),
    "LGPL-2.0": _gnu_headers("Library General", "2"),
    "LGPL-2.1": _gnu_headers("Lesser General", "2.1"),
    "LGPL-3.0": _gnu_headers("Lesser General", "3"),
    "AGPL-3.0": _gnu_headers("Affero General", "3"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "CC0-1.0": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
                "rights to this software to the public domain worldwide. This software is distributed without any "
                "warranty." + more for more in ("", " You should have received a copy of the CC0 Public Domain Dedication "
                "along with this software. If not, see <http://creativecommons.org/publicdomain/zero/1.0/>.")],
}

# Names that follow "licensed under (the)" and the like, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPL-3.0", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0",
                        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

# What stands before a name in a notice.
NOTICES = ("Licensed under", "Released under", "Distributed under", "Available under", "Published under",
           "This work is licensed under", "This software is licensed under", "This project is licensed under",
           "This program is licensed under", "This text is licensed under", "SPDX-License-Identifier:", "License:")
