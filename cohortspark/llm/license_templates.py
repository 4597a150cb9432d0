"""Usual licence notices, by SPDX identifier and form.

A licence with several versions also has a template that names none. Without
it, a notice of no or an unknown version would count for one of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

TEMPLATES = {
    "Apache": "Licensed under the Apache License.",
    "Apache-1.1": "Licensed under the Apache License, Version 1.1.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License."),
    "MIT": "Released under the MIT License.",
    "MIT-0": "Released under the MIT No Attribution License.",
    "MIT-0 short": "Released under the MIT-0 License.",
    "BSD": "Released under the BSD License.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-2-Clause simplified": "Released under the Simplified BSD License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "BSD-3-Clause new": "Released under the New BSD License.",
    "BSD-4-Clause": "Released under the BSD 4-Clause License.",
    "0BSD": "Released under the BSD Zero Clause License.",
    "ISC": "Released under the ISC License.",
    "Zlib": "Released under the zlib License.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "CC0-1.0": "Released under CC0 1.0.",
    "CC0-1.0 notice": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    "CC": "Licensed under CC.",
    "CC notice": "This work is licensed under a Creative Commons License.",
    "CDDL header": (
        "The contents of this file are subject to the terms of the Common Development and Distribution License (the "
        "\"License\"). You may not use this file except in compliance with the License."),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "EPL-1.0 header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    "EPL-2.0 header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/"),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "0BSD text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    "PostgreSQL text": (
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, "
        "and without a written agreement is hereby granted, provided that the above copyright notice and this paragraph and "
        "the following two paragraphs appear in all copies."),
    "Zlib text": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not "
        "be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, "
        "an acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source versions "
        "must be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may "
        "not be removed or altered from any source distribution."),
    "BSL-1.0 text": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
        "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to "
        "whom the Software is furnished to do so, all subject to the following:"),
    "Unlicense text": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."),
    "WTFPL text": (
        "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it "
        "is allowed as long as the name is changed. DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"),
}

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so")
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.")
TEMPLATES |= {
    "MIT text": (
        f"{_MIT}, subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software."),
    "MIT-0 text": f"{_MIT}. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND",
    "BSD-2-Clause text": _BSD,
    "BSD-3-Clause text": f"{_BSD} 3. {_NO_ENDORSEMENT}",
    "BSD-4-Clause text": (
        f"{_BSD} 3. All advertising materials mentioning features or use of this software must display the following "
        f"acknowledgement: This product includes software developed by the organization. 4. {_NO_ENDORSEMENT}"),
}


def _gnu() -> Iterator[tuple[str, str]]:
    for key, kind, work, versions in (
            ("GPL", "General", "program", {"1.0": "1", "2.0": "2", "3.0": "3"}), ("LGPL", "Lesser General", "library", {"2.1": "2.1", "3.0": "3"}),
            ("LGPL", "Library General", "library", {"2.0": "2"}), ("AGPL", "Affero General", "program", {"3.0": "3"})):
        name = f"GNU {kind} Public License"
        terms = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}"
        yield key, f"This work is licensed under the {name}."
        for number, version in versions.items():
            yield f"{key}-{number}", f"This work is licensed under the {name}, version {version}."
            yield f"{key}-{number} short", f"Released under the {key} version {version}."
            yield f"{key}-{number} header", (
                f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your "
                "option) any later version.")
            yield f"{key}-{number}-only header", f"{terms} version {version} as published by the Free Software Foundation."
            yield f"{key}-{number}-only header, version last", (
                f"{terms} as published by the Free Software Foundation; version {version} of the License.")
    for version in ("1.1", "1.2", "1.3"):
        yield f"GFDL-{version} header", (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            f"Documentation License, Version {version} or any later version published by the Free Software Foundation")


def _creative_commons() -> Iterator[tuple[str, str]]:
    scopes = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    parts = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(parts[p] for p in kind.split("-"))
        yield f"CC-{kind}", f"Licensed under CC {kind}."
        yield f"CC-{kind} notice", f"This work is licensed under a Creative Commons {name} License."
        for version, scope in scopes.items():
            own = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            yield f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."
            yield f"CC-{kind}-{version} notice", f"This work is licensed under a Creative Commons {own} {version} {scope} License."


def _others() -> Iterator[tuple[str, str]]:
    for key, name, versions in (("MPL", "Mozilla Public", ("1.0", "1.1", "2.0")), ("EPL", "Eclipse Public", ("1.0", "2.0")),
                                ("Artistic", "Artistic", ("1.0", "2.0"))):
        yield key, f"Released under the {name} License."
        for version in versions:
            yield f"{key}-{version}", f"Released under the {name} License, version {version}."
            yield f"{key}-{version} short", f"Released under the {name} License {version}."
    for version in ("1.0", "1.1"):
        yield f"MPL-{version} header", (
            f"The contents of this file are subject to the Mozilla Public License Version {version} (the \"License\"); you may "
            "not use this file except in compliance with the License. You may obtain a copy of the License at "
            "http://www.mozilla.org/MPL/")
    for version in ("1.1", "1.2"):
        yield f"EUPL-{version} header", (
            f"Licensed under the EUPL, Version {version} or - as soon they will be approved by the European Commission - "
            "subsequent versions of the EUPL (the \"Licence\"); You may not use this work except in compliance with the Licence.")


for _family in (_gnu, _creative_commons, _others):
    for _key, _text in _family():
        # The library licence changed its name with version 2.1; both names stand for it.
        TEMPLATES[_key if _key not in TEMPLATES else f"{_key} (other name)"] = _text
