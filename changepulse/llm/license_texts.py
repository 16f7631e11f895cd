"""Texts by which licences are recognised: whole short licences, titles of long ones, usual headers and names."""

from __future__ import annotations

_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_FREE = """{what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} as published by the
Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
_NO_WARRANTY = """{what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} for more details. You should have received a copy of the
GNU {kind} along with this program. If not, see http://www.gnu.org/licenses/"""


def _gnu(kind: str, version: str, date: str, what: str = "This program") -> list[str]:
    """Title, header and names of a licence of the GNU family."""
    header = _FREE.format(what=what, kind=kind, version=version)
    return [f"GNU {kind} Version {version}, {date}", header, header + _NO_WARRANTY.format(what=what, kind=kind),
            f"GNU {kind} version {version}", f"Licensed under the GNU {kind}, version {version}",
            f"This work is licensed under the GNU {kind}, version {version}",
            f"This library is licensed under the GNU {kind}, version {version}"]


def _creative_commons(terms: str, short: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0", f"This work is licensed under a Creative Commons {terms} 4.0 International License",
            f"Creative Commons {terms} 4.0 International Public License", f"CC {short} 4.0"]


_TEXTS = {
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", _APACHE,
        _APACHE + """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
        "Licensed under the Apache License, Version 2.0", "Apache License 2.0"],
    "MIT": [
        "MIT License Copyright (c)" + _MIT + """The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
        BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
        _MIT, "MIT License", "The MIT License (MIT)", "Released under the MIT License", "Licensed under the MIT License",
        "This project is released under the MIT License. See the LICENSE file for details."],
    "BSD-2-Clause": ["BSD 2-Clause License Copyright (c) All rights reserved." + _BSD + _AS_IS, _BSD + _AS_IS, "BSD 2-Clause License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License Copyright (c) All rights reserved." + _BSD + """3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
        + _AS_IS, "BSD 3-Clause License", "Use of this source code is governed by a BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "ISC": ["ISC License Copyright (c)" + _ISC, _ISC, "ISC License", "Licensed under the ISC License"],
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999", "This library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007", "This library"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with
        this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        "This file is subject to the terms of the Mozilla Public License, version 2.0"],
    "CC-BY-4.0": _creative_commons("Attribution", "BY"),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial", "BY-NC"),
}


def identifier_lines(name: str) -> list[str]:
    """The lines by which a file names the licence ``name`` for machines."""
    ends = ("", "-only", "-or-later") if "GPL" in name else ("",)
    return [f"SPDX-License-Identifier: {name}{end}" for end in ends]


NOTICES = {name: [*texts, *identifier_lines(name)] for name, texts in _TEXTS.items()}
