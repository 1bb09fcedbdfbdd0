"""Templates for common licences, keyed by SPDX identifier: one-line notices, headers, titles and full texts."""

from pathlib import Path

_LICENSE_TEXTS_DIR = Path(__file__).with_name("license_texts")

# Names commonly used for each licence in notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "MPL-2.0": [
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "EPL-2.0": [
        "the Eclipse Public License, Version 2.0",
        "the Eclipse Public License 2.0",
    ],
    "Apache-1.1": ["the Apache License, Version 1.1"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "EPL-1.0": ["the Eclipse Public License, Version 1.0"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.0": [
        f"the GNU {kind} General Public License, version 2"
        for kind in ("Lesser", "Library")
    ],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_PORTS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
    "This software is released under",
)

# Text taken from the published licences.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details."""
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Lesser General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the
        authors be held liable for any damages arising from the use of this software. Permission is granted to
        anyone to use this software for any purpose, including commercial applications, and to alter it and
        redistribute it freely, subject to the following restrictions:""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    "BSD-2-Clause": _BSD_TEMPLATE.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}
# Title lines from the full texts of long licences.
_LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}


def build_standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (licence id, template text) pairs."""
    names = dict(_LICENSE_NAMES)
    for code, terms in _CREATIVE_COMMONS.items():
        for version, port in _CREATIVE_COMMONS_PORTS.items():
            full_name = f"a Creative Commons {terms} {version} {port} License"
            names[f"CC-{code}-{version}"] = [f"CC {code} {version}", full_name]
    notices = [
        (spdx_id, f"{prefix} {name}.")
        for spdx_id in names
        for name in names[spdx_id]
        for prefix in _NOTICE_PREFIXES
    ]
    notices += [(spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in names]
    headers = [
        (spdx_id, _GNU_HEADER.format(name=name, version=version))
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ]
    return [
        *_LICENSE_TEXTS.items(),
        *_LICENSE_TITLES.items(),
        *headers,
        *notices,
        *load_templates(_LICENSE_TEXTS_DIR),
    ]


def load_templates(template_dir: str | Path) -> list[tuple[str, str]]:
    """Load UTF-8 templates from a local directory. Files are named by licence id, as in the SPDX licence list."""
    files = sorted(file for file in Path(template_dir).iterdir() if file.is_file())
    return [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files]
