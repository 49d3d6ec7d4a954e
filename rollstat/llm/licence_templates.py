"""Texts, file headers and one-line notices of common licences, by SPDX identifier."""

from __future__ import annotations

from importlib import resources

GNU_LICENCES = [
    ("GPL", "GNU General Public License", ["1.0", "2.0", "3.0"]),
    ("LGPL", "GNU Library General Public License", ["2.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
]
GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should
have received a copy of the {name} along with this program; if not, """
# Every version comes with every ending, so that only the version's number tells them apart.
GNU_ENDINGS = [
    "see <https://www.gnu.org/licenses/>.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
]
OTHER_HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("Apache-2.0", """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.
See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF
licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MPL-1.1", """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/ Software distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY
OF ANY KIND, either express or implied. See the License for the specific language governing rights and limitations
under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
]

CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
CREATIVE_COMMONS_NOTICES = [
    "Licensed under CC {short} 4.0.",
    "This work is licensed under a Creative Commons {name} 4.0 International License.",
    "Creative Commons {name} 4.0 International Public License",
]

# A GNU notice without a version leaves the choice of the version to the reader.
NOTICES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("GPL-1.0-or-later", "This work is licensed under the GNU General Public License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.0-or-later", "This work is licensed under the GNU Lesser General Public License."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    *((f"CC-{short}-4.0", notice.format(short=short, name=name))
      for short, name in CREATIVE_COMMONS for notice in CREATIVE_COMMONS_NOTICES),
]


def whole_texts() -> list[tuple[str, str]]:
    """Full texts and standard file headers."""
    files = sorted(resources.files("rollstat.llm").joinpath("licence_texts").iterdir(), key=lambda file: file.name)
    texts = [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in files]
    headers = [(f"{short}-{version}", GNU_HEADER.format(name=name, version=version.removesuffix(".0")) + ending)
               for short, name, versions in GNU_LICENCES for version in versions for ending in GNU_ENDINGS]
    return texts + headers + OTHER_HEADERS
