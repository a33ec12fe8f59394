"""Wordings by which documents name or hold a licence, by SPDX identifier.

Short licences stand here in full, without the lines that name their holders. Long ones
stand with their title and opening, and with the header they ask to be put on files.
"""

from __future__ import annotations

#: Names that follow "under the" in a notice.
NAMES = (
    ("0BSD", "BSD Zero Clause License"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "GNU AGPL v3"),
    ("AGPL-3.0", "AGPL-3.0 license"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("Artistic-2.0", "Artistic License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "New BSD License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "GNU GPL v2"),
    ("GPL-2.0", "GPL-2.0 license"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "GNU GPL v3"),
    ("GPL-3.0", "GPL-3.0 license"),
    ("ISC", "ISC License"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU LGPL v3"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("Zlib", "zlib License"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission. """
_BSD_CLOSING = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_CLOSING = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

TEXTS = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", _BSD_OPENING + _BSD_CLOSING),
    ("BSD-3-Clause", _BSD_OPENING + _BSD_NAMES + _BSD_CLOSING),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. """
     + _ISC_CLOSING),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted. """ + _ISC_CLOSING),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote
the original software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any source
distribution."""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit
third-parties to whom the Software is furnished to do so, all subject to the following:"""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR
USE, REPRODUCTION, AND DISTRIBUTION"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal
entity that creates, contributes to the creation of, or owns Covered Software."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC0-1.0", "CC0 1.0 Universal"),
)

_COPIES = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
_GNU = (
    ("GPL-1.0", "General", "1", "February 1989", "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"),
    ("GPL-2.0", "General", "2", "June 1991", "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"),
    ("GPL-3.0", "General", "3", "29 June 2007", "<https://fsf.org/>"),
    ("LGPL-2.0", "Library General", "2", "June 1991", "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999", "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007", "<https://fsf.org/>"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007", "<https://fsf.org/>"),
)


def _gnu_texts():
    for license, kind, version, date, place in _GNU:
        year = date.split()[-1]
        yield license, (f"GNU {kind} Public License Version {version}, {date} Copyright (C) {year} "
                        f"Free Software Foundation, Inc. {place} {_COPIES}")
        for choice in (f"either version {version} of the License, or (at your option) any later version",
                       f"version {version} of the License"):
            yield license, (f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
                            f"as published by the Free Software Foundation, {choice}.")


def _creative_commons():
    for code, name in _CREATIVE_COMMONS:
        for version, reach in (("3.0", "Unported"), ("4.0", "International")):
            license = f"CC-{code}-{version}"
            yield license, f"Licensed under CC {code} {version}."
            yield license, f"under a Creative Commons {name} {version} {reach} License"
        yield f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International Public License"


#: (SPDX identifier, wording) of everything that counts as a notice.
TEMPLATES = (
    *((license, f"under the {name}") for license, name in NAMES),
    *((license, f"Licensed under the {name}.") for license, name in NAMES),
    ("MIT", "Released under the MIT License."),
    *((license, f"This work is licensed under the {name}.") for license, name in NAMES if " General " in name),
    *((license, f"SPDX-License-Identifier: {license}") for license in dict.fromkeys(license for license, _ in (*NAMES, *TEXTS))),
    *TEXTS,
    *_gnu_texts(),
    *_creative_commons(),
)
