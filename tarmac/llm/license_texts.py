"""Notices that point to licences, and paragraphs of licence texts, each with the licence's SPDX identifier.

A family's name without a version ("GPL", "BSD") stands for wording that several versions share.
"""

from __future__ import annotations

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_EDITIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}

# How notices name each licence.
NAMES = [
    ("MIT", "the MIT License"), ("MIT", "MIT"), ("MIT-0", "the MIT No Attribution License"),
    ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"), ("Apache-2.0", "the Apache 2.0 License"),
    ("Apache-2.0", "Apache 2.0"), ("Apache-1.1", "the Apache License, Version 1.1"), ("Apache", "the Apache License"),
    ("BSD", "the BSD License"), ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-2-Clause", "the 2-Clause BSD License"),
    ("BSD-2-Clause", "the Simplified BSD License"), ("BSD-3-Clause", "the BSD 3-Clause License"), ("BSD-3-Clause", "the 3-Clause BSD License"),
    ("BSD-3-Clause", "the New BSD License"), ("0BSD", "the Zero-Clause BSD License"),
    ("ISC", "the ISC License"), ("Zlib", "the zlib License"), ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("MPL-1.1", "the Mozilla Public License, version 1.1"), ("MPL-2.0", "the Mozilla Public License, version 2.0"), ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("EPL-1.0", "the Eclipse Public License 1.0"), ("EPL-2.0", "the Eclipse Public License 2.0"), ("EPL-2.0", "the Eclipse Public License, version 2.0"),
    ("CDDL-1.0", "the Common Development and Distribution License"), ("EUPL-1.2", "the European Union Public Licence, version 1.2"),
    ("Artistic-2.0", "the Artistic License 2.0"), ("WTFPL", "the Do What The Fuck You Want To Public License"), ("Unlicense", "the Unlicense"),
    ("PSF-2.0", "the Python Software Foundation License"), ("OFL-1.1", "the SIL Open Font License, Version 1.1"),
    ("ODbL-1.0", "the Open Database License"), ("ODC-By-1.0", "the Open Data Commons Attribution License"), ("GFDL", "the GNU Free Documentation License"),
    ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "the Creative Commons Zero License"), ("CC0-1.0", "the CC0 1.0 Universal License"),
    *((family, f"the {name}") for family, name in _GNU.items()),
    *((f"{family}-{v}", form.format(name=name, family=family, v=v)) for family, v in
      [("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")] for name in [_GNU[family]]
      for form in ("the {name}, version {v}", "the {name} v{v}", "the {family} v{v}", "{family}-{v}")),
    *((f"{family}-{v}.0", form.format(name=_GNU[family], family=family, v=v)) for family, v in [("GPL", 2), ("GPL", 3), ("LGPL", 3), ("AGPL", 3)]
      for form in ("the {name}, version {v}", "the {name} v{v}", "the {family} v{v}", "{family}v{v}")),
    *((f"CC-{short}-{v}", form.format(short=short, long=long, v=v)) for short, long in _CREATIVE_COMMONS.items() for v in _EDITIONS
      for form in ("CC {short} {v}", f"a Creative Commons {{long}} {{v}} {_EDITIONS[v]} License")),
]
NOTICES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This project is licensed under the terms of {}."]
# Identifiers that differ from those of NAMES, as SPDX lines have them.
_IDENTIFIERS = [(x, f"{x}-{end}") for x in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for end in ("only", "or-later")]

_GNU_GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the "
              "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_GNU_WARRANTY = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
                 "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {} for more details.")

TEXTS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MIT", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
            "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
            "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
            "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
                   "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
                   "specific language governing permissions and limitations under the License."),
    ("GPL-2.0", _GNU_GRANT.format(_GNU["GPL"], 2)), ("GPL-3.0", _GNU_GRANT.format(_GNU["GPL"], 3)),
    ("LGPL-2.1", _GNU_GRANT.format(_GNU["LGPL"], 2.1)), ("LGPL-3.0", _GNU_GRANT.format(_GNU["LGPL"], 3)), ("AGPL-3.0", _GNU_GRANT.format(_GNU["AGPL"], 3)),
    *((family, _GNU_WARRANTY.format(name)) for family, name in _GNU.items()),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met:"),
    ("BSD", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("BSD", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
            "in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission."),
    ("BSD", "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
            "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
                "available at https://www.eclipse.org/legal/epl-2.0/"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
                  "compiled binary, for any purpose, commercial or non-commercial, and by any means."),
]

TEMPLATES = list(dict.fromkeys([
    *TEXTS,
    *((license, notice.format(name)) for license, name in NAMES for notice in NOTICES),
    *((license, f"SPDX-License-Identifier: {identifier}") for license, identifier in [*dict.fromkeys((x, x) for x, _ in NAMES), *_IDENTIFIERS]),
]))
