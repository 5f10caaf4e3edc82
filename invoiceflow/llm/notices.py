"""Wordings by which texts name their license: short notices, file headers and full texts.

Short notices are put together from the names of a license and the phrases
around them. ``bsd`` stands for all licenses of that family, and names without
a version (``gpl``, ``apache`` ...) for notices that give none.
"""

from __future__ import annotations

from pathlib import Path

#: Names of each license, with the version where there are several.
NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "apache": ["Apache License", "Apache Software License"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "mpl": ["Mozilla Public License", "MPL"],
    "agpl-3.0": ["GNU Affero General Public License version 3", "GNU Affero General Public License v3.0", "GNU Affero General Public License v3",
                 "GNU AGPL v3", "GNU AGPLv3", "AGPLv3", "AGPL v3", "AGPL-3.0"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache Software License 2.0",
                   "Apache Software License, Version 2.0"],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "New BSD License", "Modified BSD License",
            "Simplified BSD License", "BSD-style license"],
    "cc-by-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0", "Creative Commons Attribution-Non Commercial 4.0"],
    "cc-by-sa-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0", "Creative Commons Attribution-Share Alike 4.0"],
    "cc0-1.0": ["CC0 1.0", "CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "gpl-2.0": ["GNU General Public License version 2", "GNU General Public License v2.0", "GNU General Public License v2", "GNU GPL version 2",
                "GNU GPL v2", "GNU GPLv2", "GPL version 2", "GPLv2", "GPL v2", "GPL-2.0"],
    "gpl-3.0": ["GNU General Public License version 3", "GNU General Public License v3.0", "GNU General Public License v3", "GNU GPL version 3",
                "GNU GPL v3", "GNU GPLv3", "GPL version 3", "GPLv3", "GPL v3", "GPL-3.0"],
    "isc": ["ISC License"],
    "lgpl-2.1": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "GNU LGPLv2.1",
                 "LGPL version 2.1", "LGPLv2.1", "LGPL v2.1", "LGPL-2.1"],
    "lgpl-3.0": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0", "GNU Lesser General Public License v3",
                 "GNU LGPL v3", "GNU LGPLv3", "LGPL version 3", "LGPLv3", "LGPL v3", "LGPL-3.0"],
    "mit": ["MIT License", "Expat License"],
    "mpl-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "Mozilla Public License, v. 2.0",
                "MPL 2.0", "MPLv2"],
}
#: What stands around a name where a text states its own license. "Covered by" is
#: missing because the GPL says it of other software.
PHRASES = ["under {}", "under the {}", "under a {}", "under an {}", "terms of the {}", "conditions of the {}", "subject to the {}",
           "License: {}", "{} licensed"]

_GNU = ("{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version")
_GNU_ONLY = "under the terms of the GNU {} as published by the Free Software Foundation, version {}"
_CC = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
       "Creative Commons {} 4.0 International Public License")
#: Notices that are not a name with a phrase around it.
HEADERS = {
    "all-rights-reserved": ["All rights reserved."],
    "apache-2.0": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license"],
    "cc-by-4.0": [_CC.format("Attribution"), "creativecommons.org/licenses/by/4.0"],
    "cc-by-nc-4.0": [_CC.format("Attribution-NonCommercial"), "creativecommons.org/licenses/by-nc/4.0"],
    "cc-by-sa-4.0": [_CC.format("Attribution-ShareAlike"), "creativecommons.org/licenses/by-sa/4.0"],
    "cc0-1.0": ["creativecommons.org/publicdomain/zero/1.0", "has waived all copyright and related or neighboring rights to"],
    "isc": ["License: ISC", "ISC licensed", "licensed under ISC", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
    "mit": ["License: MIT", "MIT licensed", "licensed under MIT", "released under MIT", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "Use of this source code is governed by an MIT-style license"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
} | {
    license: [_GNU.format("This program", name, version), _GNU.format("This library", name, version), _GNU_ONLY.format(name, version)]
    for license, name, version in [
        ("agpl-3.0", "Affero General Public License", "3"), ("gpl-2.0", "General Public License", "2"), ("gpl-3.0", "General Public License", "3"),
        ("lgpl-2.1", "Lesser General Public License", "2.1"), ("lgpl-3.0", "Lesser General Public License", "3")]
}


def known_notices() -> dict[str, list[str]]:
    """All wordings of each license."""
    found = {name: list(texts) for name, texts in HEADERS.items()}
    for name, known in NAMES.items():
        found.setdefault(name, []).extend(phrase.format(x) for x in known for phrase in PHRASES)
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found[path.stem].append(path.read_text(encoding="utf-8"))
    return found
