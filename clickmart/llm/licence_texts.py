"""Wording of common licences and licence notices, as their publishers give it."""


def _gnu_notice(work: str, licence: str, version: str) -> str:
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {licence} "
        f"License as published by the Free Software Foundation, either version {version} of the License, or (at your "
        f"option) any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    )


#: Name, kind of work, licence and version of the GNU licences.
_GNU = [
    ("GPL-2.0", "program", "General Public", "2"),
    ("GPL-3.0", "program", "General Public", "3"),
    ("LGPL-2.0", "library", "Library General Public", "2"),
    ("LGPL-2.1", "library", "Lesser General Public", "2.1"),
    ("LGPL-3.0", "program", "Lesser General Public", "3"),
    ("AGPL-3.0", "program", "Affero General Public", "3"),
]
_CREATIVE_COMMONS = [(kind, version) for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")]

LICENCE_TEXTS = {
    "Apache-2.0 reference": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 notice": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License."
    ),
    "MIT reference": "Released under the MIT License.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
        "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution."
    ),
    "MPL-2.0 notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "CC0-1.0 notice": (
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and "
        "related or neighboring rights to this work."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
        "software for any purpose, including commercial applications, and to alter it and redistribute it freely"
    ),
}
LICENCE_TEXTS["BSD-3-Clause"] = LICENCE_TEXTS["BSD-2-Clause"] + (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
#: Words that must stand together in a match, since without them it is another licence.
TELLING_WORDS = {
    "Apache-2.0 reference": ["apache", "version 2"],
    "Apache-2.0 notice": ["apache", "version 2"],
    "BSD-3-Clause": ["endorse or promote"],
    "MPL-2.0 notice": ["mozilla public", "2 0"],
    "CC0-1.0 notice": ["has waived all copyright"],
}
for _name, _work, _licence, _version in _GNU:
    LICENCE_TEXTS[f"{_name} notice"] = _gnu_notice(_work, _licence, _version)
    LICENCE_TEXTS[f"{_name} reference"] = f"This work is licensed under the GNU {_licence} License, version {_version}."
    for _form in ("notice", "reference"):
        TELLING_WORDS[f"{_name} {_form}"] = [f"gnu {_licence.lower()}", f"version {_version.replace('.', ' ')}"]
for _kind, _version in _CREATIVE_COMMONS:
    LICENCE_TEXTS[f"CC-{_kind}-{_version} reference"] = f"Licensed under CC {_kind} {_version}."
    TELLING_WORDS[f"CC-{_kind}-{_version} reference"] = [f"cc {_kind} {_version}".lower().replace("-", " ").replace(".", " ")]
